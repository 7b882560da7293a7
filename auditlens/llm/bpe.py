"""Byte-pair encoding with a published vocabulary, and decoding.

A vocabulary file in the JSON format of the ``tokenizers`` library is read by
the session and sent to the tasks; texts are encoded in Arrow batches. Each
distinct piece of text is merged once per worker and then looked up.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from auditlens.llm.batches import slices, with_columns
from auditlens.llm.common import ship_package

#: Bytes that stand for themselves in vocabulary strings; the others, in order, are written as the characters from U+0100.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
PIECES_KEPT = 400_000


def byte_letters() -> list[str]:
    letters, extra = [chr(b) for b in range(256)], 0x100
    for b in sorted(set(range(256)) - set(PLAIN_BYTES)):
        letters[b], extra = chr(extra), extra + 1
    return letters


class Merged(dict):
    """Token ids of each piece of text met so far."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self[piece] = tuple(self.merge(piece))
        return ids


class Vocabulary:
    """A lower-casing, byte-level BPE vocabulary with an end-of-word suffix."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        split = next(step for step in content["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.letters = byte_letters()
        self.known = Merged(self.merge)
        names = {**{i: t for t, i in self.ids.items()}, **{i: t for t, i in self.added.items()}}
        self.strings = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def merge(self, piece: str) -> list[int]:
        """Merge a piece's bytes by rank.

        The symbols form a doubly linked list. A queue holds possible merges by
        rank and place; an entry whose symbols have changed since is skipped.
        """
        letters = [self.letters[b] for b in piece.encode()]
        letters[-1] += self.suffix
        symbols = [self.ids[letter] for letter in letters if letter in self.ids]
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        queue: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := self.merges.get((symbols[at], symbols[after[at]]))):
                heapq.heappush(queue, (found[0], at, found[1]))

        for at in range(len(symbols)):
            offer(at)
        while queue:
            rank, at, merged = heapq.heappop(queue)
            if symbols[at] < 0 or after[at] < 0 or self.merges.get((symbols[at], symbols[after[at]])) != (rank, merged):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = merged, -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [symbol for symbol in symbols if symbol >= 0]

    def _plain(self, text: str) -> Iterable[int]:
        # The final form of sigma is not used: characters are lower-cased one by one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return chain.from_iterable(map(self.known.__getitem__, self.pieces.findall(text)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; added tokens written in it are taken as such."""
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        found: list[int] = []
        at, text = 0, text or ""
        for special in self.specials.finditer(text) if self.specials else ():
            found += self._plain(text[at : special.start()])
            found.append(self.added[special.group()])
            at = special.end()
        found += self._plain(text[at:])
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Vocabulary strings joined by blanks, as a vocabulary without a decoder has it."""
        offsets = ids.offsets.to_numpy()
        tokens = self.strings.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), tokens), " ")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """One vocabulary for all tasks of a worker."""
    return Vocabulary(definition)


def encode(
    df: DataFrame, definition: str, text: str = "text", ids: str = "ids", keep_text: bool = False, decoded: str | None = None
) -> DataFrame:
    """Add the token ids of every whole text, an empty list for a null or empty one.

    ``definition`` is the content of the vocabulary file. The text is dropped
    unless ``keep_text``. With ``decoded``, a column of that name has what the
    ids decode to, which spares a second pass over them. Columns that already
    have one of the new names are replaced.
    """
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(definition)
    dropped = set() if keep_text else {text}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(sent.value)
        for batch in slices(batches):
            found = [encoder.encode(t) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.fromiter(chain.from_iterable(found), np.int32, offsets[-1])
            new = {ids: pa.ListArray.from_arrays(offsets, values)}
            if decoded:
                new[decoded] = encoder.decode(new[ids])
            yield with_columns(batch, dropped, **new)
        encoder.known.clear()  # the worker lives on and may do other work next

    new = [T.StructField(ids, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    fields = [f for f in df.schema.fields if f.name not in dropped | {f.name for f in new}]
    return df.mapInArrow(run, T.StructType([*fields, *new]))


def decode(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of token ids; empty for a null or empty list. A column already called ``text`` is replaced."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = vocabulary(sent.value)
        for batch in slices(batches):
            lists = batch.column(batch.schema.get_field_index(ids))
            if lists.null_count:
                lists = pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32()))
            yield with_columns(batch, set(), **{text: decoder.decode(lists)})

    fields = [f for f in df.schema.fields if f.name != text]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(text, T.StringType())]))
