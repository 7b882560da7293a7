"""Cross-entropy difference of two language models as a score for documents.

A target model is counted on documents of the wanted kind, a background model on
all of them. Both have the same form. The most frequent words of the corpus and
two classes, one of words of letters only and one of other words, take part in
bigrams, which fit in memory. Every further word has a share of its own in its
class: these words grow with the corpus, so they are counted, weighed and joined
to the documents as tables. A document's score is its mean loss per word under
the target model less that under the background model: the lower, the more it
reads like the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.batches import slices, with_columns
from auditlens.llm.common import materialize, ship_package
from auditlens.llm.wordhash import column_bytes, word_bounds, word_hashes

#: Frequent words with bigrams of their own. The models are two tables of this size squared, 32 MB together.
VOCABULARY = 2045
#: Then come the classes of further words (letters only, others) and the start of a text.
SIZE = VOCABULARY + 3
PRIOR = 20.0
#: Losses of further words are added up as whole numbers, so that a sum does not depend on the order.
PRECISION = 1_000_000


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code of every word of all texts, words of each text), A-Z read as a-z.

    A code is a hash whose lowest bit tells the word's class: 0 for letters only.
    """
    hashes, counts = word_hashes(texts, lower=True)
    data, starts, ends, _ = word_bounds(texts)
    letter = (data >= 0x80) | ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    others = np.concatenate([[0], np.cumsum(~letter)])
    mixed = (others[ends] > others[starts]).astype(np.uint64)
    return (hashes & ~np.uint64(1) | mixed).view(np.int64), counts


def frequent_words(df: DataFrame, text: str) -> np.ndarray:
    """Sorted codes of the most frequent words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, times = np.unique(word_codes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times.astype(np.int64))], ["word", "times"])

    counts = df.select(text).mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "word").limit(VOCABULARY).collect()
    return np.sort(np.array([row["word"] for row in top], np.int64))


def encode(df: DataFrame, text: str, known: np.ndarray) -> DataFrame:
    """The rows with two columns in place of ``text``, which take less room than it.

    ``numbers`` has two bytes for each word: its place in ``known`` or its class.
    ``further`` lists the codes of the words that are not in ``known``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts = word_codes(batch.column(batch.schema.get_field_index(text)))
            numbers = VOCABULARY + (codes & 1)
            if len(known):
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                numbers = np.where(known[place] == codes, place, numbers)
            ends = np.concatenate([[0], np.cumsum(counts)])
            further = numbers >= VOCABULARY
            further_ends = np.concatenate([[0], np.cumsum(further)])[ends]
            buffers = [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(numbers.astype(np.uint16))]
            yield with_columns(
                batch, {text}, numbers=pa.Array.from_buffers(pa.binary(), len(counts), buffers),
                further=pa.ListArray.from_arrays(pa.array(further_ends.astype(np.int32)), pa.array(codes[further])),
            )

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != text]
    return df.mapInArrow(run, ", ".join([*others, "numbers binary, further array<long>"]))


def word_pairs(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number before, number) of every word of all texts, and the words of each text."""
    data, offsets = column_bytes(encoded)
    numbers, counts = data.view(np.uint16).astype(np.int64), np.diff(offsets) // 2
    before = np.concatenate([[0], numbers[:-1]]) if len(numbers) else numbers
    before[(np.cumsum(counts) - counts)[counts > 0]] = SIZE - 1
    return before, numbers, counts


def count_pairs(encoded: DataFrame) -> DataFrame:
    """(before, word, target, background): how often each pair of numbers occurs in wanted and in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SIZE * SIZE), np.int32)
        for batch in slices(batches):
            before, numbers, counts = word_pairs(batch.column(0))
            pairs = before * SIZE + numbers
            good = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), counts)
            for total, chosen in zip(totals, (pairs[good], pairs), strict=True):
                found, times = np.unique(chosen, return_counts=True)
                total[found] += times.astype(np.int32)
        found = np.flatnonzero(totals[1])
        for at in range(0, len(found), 100_000):
            part = found[at : at + 100_000]
            columns = [part // SIZE, part % SIZE, totals[0][part], totals[1][part]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["before", "word", "target", "background"])

    parts = encoded.select("numbers", "wanted").mapInArrow(run, "before int, word int, target int, background int")
    return parts.groupBy("before", "word").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def fit_models(pairs: DataFrame) -> np.ndarray:
    """Loss of each word after each word under both models (model, before, word).

    A pair's count is smoothed with the word's own share, which is smoothed with
    the uniform one. Pairs are turned into rows of losses where they are counted.
    """
    single = np.ones((2, SIZE))
    for row in pairs.groupBy("word").agg(F.sum("target"), F.sum("background")).collect():
        single[:, row[0]] += row[1:]
    share = single / single.sum(1, keepdims=True)

    def losses(key: tuple, table: pa.Table) -> pa.Table:
        counts = np.zeros((2, SIZE))
        for k, name in enumerate(("target", "background")):
            counts[k, table.column("word").to_numpy()] = table.column(name).to_numpy()
        rows = -np.log((counts + PRIOR * share) / (counts.sum(1, keepdims=True) + PRIOR)).astype(np.float32)
        return pa.table({"before": pa.array([key[0].as_py()], pa.int32()), "losses": [rows.tobytes()]})

    models = np.repeat(-np.log(share).astype(np.float32)[:, None, :], SIZE, axis=1)
    for row in pairs.groupBy("before").applyInArrow(losses, "before int, losses binary").toLocalIterator():
        models[:, row["before"]] = np.frombuffer(row["losses"], np.float32).reshape(2, SIZE)
    return models


def further_losses(encoded: DataFrame) -> DataFrame:
    """(word, target_loss, background_loss) of every further word within its class, in units of 1 / PRECISION.

    The background model gives a word its share of the class. The target model
    tilts that share by how much more often than expected the word occurs in
    wanted texts, so a word that is too rare to tell stays near its share.
    """
    words = encoded.select(F.explode("further").alias("word"), F.col("wanted").cast("long").alias("wanted"))
    counts = materialize(words.groupBy("word").agg(F.sum("wanted").alias("target"), F.count("*").alias("background")))
    counts = counts.withColumn("class", F.col("word").bitwiseAND(F.lit(1)))
    sums = counts.groupBy("class").agg(F.sum("target").alias("targets"), F.sum("background").alias("backgrounds"))
    share = F.col("background") / F.col("backgrounds")
    tilted = counts.join(F.broadcast(sums), "class").withColumn("share", share).withColumn(
        "tilted", F.col("share") * (F.col("target") + PRIOR) / (F.col("targets") * F.col("share") + PRIOR)
    )
    whole = tilted.groupBy("class").agg(F.sum("tilted").alias("whole"))
    loss = lambda p: F.round(-F.log(p) * PRECISION).cast("long")
    return tilted.join(F.broadcast(whole), "class").select(
        "word", loss(F.col("tilted") / F.col("whole")).alias("target_loss"), loss(F.col("share")).alias("background_loss")
    )


def score_documents(df: DataFrame, wanted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, target_loss, background_loss, score) of every row.

    ``wanted`` holds the keys of the target documents; repeated and unknown keys
    do no harm. A null or blank text has no words and null losses. Without target
    documents the target model knows only uniform shares of frequent words and classes.
    """
    ship_package(df.sparkSession)
    df = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    encoded = encode(df, "text", frequent_words(df, "text"))
    keys = wanted.select(F.col(key).alias("key")).where(F.col(key).isNotNull()).distinct().withColumn("wanted", F.lit(True))
    marked = encoded.join(keys.hint("merge"), "key", "left").withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    # Keys may repeat, so each row gets a number, which stays the same once it is stored.
    encoded = materialize(marked.withColumn("row", F.monotonically_increasing_id()))
    sent = df.sparkSession.sparkContext.broadcast(fit_models(materialize(count_pairs(encoded))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            before, numbers, counts = word_pairs(batch.column(2))
            owner = np.repeat(np.arange(len(counts)), counts)
            target, background = (np.bincount(owner, model[before, numbers], len(counts)) for model in sent.value)
            yield with_columns(batch, {"numbers"}, n_words=pa.array(counts.astype(np.int64)), target=pa.array(target), background=pa.array(background))

    by_pairs = encoded.select("key", "row", "numbers").mapInArrow(
        run, f"key {df.schema['key'].dataType.simpleString()}, row long, n_words long, target double, background double"
    )
    by_words = (
        encoded.select("row", F.explode("further").alias("word")).join(further_losses(encoded).hint("merge"), "word")
        .groupBy("row").agg(F.sum("target_loss").alias("target_loss"), F.sum("background_loss").alias("background_loss"))
    )
    mean = lambda pairs, words: F.try_divide(F.col(pairs) + F.coalesce(words, F.lit(0)) / PRECISION, "n_words")
    return (
        by_pairs.join(by_words, "row", "left")
        .select(F.col("key").alias(key), "n_words", mean("target", "target_loss").alias("target_loss"), mean("background", "background_loss").alias("background_loss"))
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )
