"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. Most windows occur once, so a
count-min sketch finds out first which may repeat: every partition counts into a
sketch of its own, the sketches are merged, and only windows with an estimate of
two or more are grouped exactly. A sketch never counts too little, so no
repeated window is lost.

Neighbouring windows share a counter: a window is counted by the smallest hash
among its runs of five words. Equal windows have equal smallest runs, so the
estimate still never falls short, with a fifth of the entries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.llm.batches import slices, with_columns
from auditlens.llm.common import materialize, ship_package, shuffles_deleted
from auditlens.llm.wordhash import FACTOR, mix, run_hashes, run_starts, word_bounds, word_hashes

RUN = 5
CHUNK = 1 << 20
#: The merged sketch takes 2 rows of this many bits at most, 64 MB; larger corpora get more false alarms, which the exact pass sorts out.
MOST_CELLS = 1 << 28
#: A partition merges its counts whenever it holds this many.
COUNTS_HELD = 4_000_000


def window_counters(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, the smallest hash of its shorter runs."""
    runs = run_hashes(hashes, min(RUN, width))
    span, reached = width - min(RUN, width) + 1, 1
    while reached < span:
        step = min(reached, span - reached)
        runs = np.minimum(runs[:-step], runs[step:]) if len(runs) > step else runs[:0]
        reached += step
    return runs


def _cells(counters: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(cells - 1)
    return (counters & mask).astype(np.int64), (mix(counters + np.uint64(1)) & mask).astype(np.int64) + cells


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each cell once, in order, with its count, where two stands for any larger number."""
    cells, times = (np.concatenate(part) for part in zip(*parts))
    order = np.argsort(cells, kind="stable")
    cells, times = cells[order], times[order]
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[first], np.minimum(np.add.reduceat(times, first, dtype=np.int64), 2).astype(np.uint8)


def sketch_windows(df: DataFrame, text: str, width: int, cells: int) -> bytes:
    """Two rows of ``cells`` bits: whether a counter reached two in the merged sketches of all partitions."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the cells that occur are held, so a partition's memory depends on its texts and not on the sketch.
        counts, held = [], 0
        for batch in slices(batches):
            hashes, words = word_hashes(batch.column(0))
            starts = run_starts(words, width)
            if len(starts):
                counters = window_counters(hashes, width)[starts]
                # Windows in a row with the same smallest run count once.
                new = np.ones(len(starts), bool)
                new[1:] = (counters[1:] != counters[:-1]) | (np.diff(starts) > 1)
                for cell in _cells(counters[new], cells):
                    counts.append(_merged([(cell, np.ones(len(cell), np.uint8))]))
                    held += len(counts[-1][0])
                if held > COUNTS_HELD:
                    counts = [_merged(counts)]
                    held = 0
        if not counts:
            return
        found, times = _merged(counts)
        bounds = np.searchsorted(found, np.arange(0, 2 * cells + CHUNK, CHUNK))
        for number in np.flatnonzero(np.diff(bounds)):
            span = np.s_[bounds[number] : bounds[number + 1]]
            bits = np.zeros((2, min(CHUNK, 2 * cells)), bool)
            bits[0, found[span] - number * CHUNK] = True
            bits[1, found[span] - number * CHUNK] = times[span] > 1
            once, twice = (pa.array([zlib.compress(np.packbits(row).tobytes(), 4)]) for row in bits)
            yield pa.RecordBatch.from_arrays([pa.array([int(number) * CHUNK]), once, twice], ["at", "once", "twice"])

    def merge(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = None
        for batch in tables:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(zlib.decompress(row[name]), np.uint8) for name in ("once", "twice"))
                once, twice = (a, b) if once is None else (once | a, twice | b | (once & a))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([zlib.compress(twice.tobytes(), 1)])], ["at", "twice"])

    with shuffles_deleted(df.sparkSession):
        parts = df.select(text).mapInArrow(count, "at long, once binary, twice binary")
        merged = parts.groupBy("at").applyInArrow(merge, "at long, twice binary").collect()
    bits = np.zeros(2 * cells // 8, np.uint8)
    for row in merged:
        part = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        bits[row["at"] // 8 : row["at"] // 8 + len(part)] = part
    return bits.tobytes()


def suspected_windows(df: DataFrame, text: str, key: str, width: int, cells: int, sketch: bytes) -> DataFrame:
    """(window and check, key, first word) of every window that the sketch takes for repeated; the two hashes, 80 bits in all, stand for its words."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(sketch)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sent.value, np.uint8)
        seen_twice = lambda cell: (bits[cell >> 3] >> (7 - (cell & 7))) & 1
        for batch in slices(batches):
            hashes, words = word_hashes(batch.column(1))
            starts = run_starts(words, width)
            if len(starts):
                one, other = _cells(window_counters(hashes, width)[starts], cells)
                starts = starts[(seen_twice(one) & seen_twice(other)).astype(bool)]
            if len(starts):
                owner = np.searchsorted(np.cumsum(words), starts, side="right")
                first = starts - (np.cumsum(words) - words)[owner]
                windows = run_hashes(hashes, width)[starts].view(np.int64)
                checks = (run_hashes(mix(hashes ^ FACTOR), width)[starts] >> np.uint64(48)).astype(np.uint16).view(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows), pa.array(checks), batch.column(0).take(pa.array(owner)), pa.array(first.astype(np.int32))], ["_window", "_check", "_key", "_first"]
                )

    hashes = [T.StructField("_window", T.LongType()), T.StructField("_check", T.ShortType())]
    schema = T.StructType([*hashes, T.StructField("_key", df.schema[key].dataType), T.StructField("_first", T.IntegerType())])
    return df.select(key, text).where(F.col(key).isNotNull()).mapInArrow(find, schema)


def _cut(text: bytes, starts: list[int], width: int) -> tuple[bytes, int]:
    """The text without the words of the windows that start at these words, and how many they are."""
    _, begins, ends, counts = word_bounds(pa.array([text], pa.binary()))
    gone = np.zeros(counts[0] + 1, np.int64)
    np.add.at(gone, np.array(starts), 1)
    np.subtract.at(gone, np.minimum(np.array(starts) + width, counts[0]), 1)
    gone = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    kept, at = [], 0
    for first, last in edges.reshape(-1, 2):
        kept.append(text[at : begins[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = 13) -> DataFrame:
    """Cut each word covered by a window that also starts in a document with a smaller key.

    Windows are judged on the given texts, not on what is left of them. The text
    keeps its blanks and lines; ``n_removed`` counts the words cut. Null texts
    stay null, rows with a null key stay whole and take nothing from others, and
    rows that share a key are one document to each other. Columns other than
    ``text`` and ``n_removed`` are passed on.
    """
    df = df.drop("n_removed")
    letters = df.agg(F.sum(F.length(text))).first()[0] or 0
    cells = 1 << min(MOST_CELLS.bit_length() - 1, max(16, int(letters / 12).bit_length()))
    suspects = suspected_windows(df, text, key, width, cells, sketch_windows(df, text, width, cells))
    # Written, so that the join can split the rows of a window that very many documents have.
    repeated = materialize(
        suspects.groupBy("_window", "_check").agg(F.min("_key").alias("_owner"), F.max("_key").alias("_last")).where("_owner < _last").drop("_last")
    )
    starts = suspects.join(repeated, ["_window", "_check"]).where("_key > _owner").groupBy("_key").agg(F.collect_set("_first").alias("_starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = lambda name, batch=batch: batch.column(batch.schema.get_field_index(name))
            found = [
                (t, 0) if t is None or not s else _cut(t, s, width)
                for t, s in zip(column(text).cast(pa.binary()).to_pylist(), column("_starts").to_pylist(), strict=True)
            ]
            texts = pa.array([t for t, _ in found], pa.binary()).cast(pa.string())
            yield with_columns(batch, {"_starts"}, **{text: texts, "n_removed": pa.array([n for _, n in found], pa.int64())})

    joined = df.join(starts, df[key] == F.col("_key"), "left").drop("_key")
    fields = [f for f in df.schema.fields if f.name != text]
    return joined.mapInArrow(cut, T.StructType([*fields, df.schema[text], T.StructField("n_removed", T.LongType())])).select(*df.columns, "n_removed")
