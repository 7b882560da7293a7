"""Ranked lexical search of a set of queries over all documents.

Every task indexes blocks of its documents and answers all queries on them, term
by term, rarest first. A document gets an accumulator when a term is found in
it; once the terms that are left could not lift a new document to the k-th best
score, no accumulator is added, and those that exist are brought to their exact
score. The best of each task are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.llm.batches import slices
from auditlens.llm.common import materialize, ship_package
from auditlens.llm.terms import spell_terms, term_table
from auditlens.llm.wordhash import word_hashes

TERMS = term_table(digits=True)
#: Queries are sent to the tasks in blocks of about this many characters; each block reads the documents once.
QUERY_BLOCK = 4_000_000
#: Documents are indexed in blocks of about this many bytes.
INDEX_BYTES = 16 << 20
#: How much a long document is held back, in percent, and how fast repeats of a term stop to count, in thousandths.
LENGTH_SHARE, SATURATION = 75, 8
SCALE = 1_000_000_000


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every term of all texts in order, terms of each text)."""
    return word_hashes(spell_terms(texts, TERMS))


@dataclass
class Query:
    """A query's terms as places in the vocabulary, rarest first, with the weight of all their repeats."""

    row: int
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Postings:
    """The documents of a block by term: ``docs`` and ``impacts`` from ``first[t]`` to ``first[t + 1]`` are those of term t."""

    first: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray


def index_block(texts: pa.Array, vocabulary: np.ndarray, documents: int, words: int) -> Postings:
    """The impact of each vocabulary term on each text: its frequency, damped by repeats and by the text's length."""
    hashes, sizes = terms_of(texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    pairs, times = np.unique(place[known] * len(sizes) + owner[known], return_counts=True)
    term, doc = np.divmod(pairs, max(len(sizes), 1))
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes.astype(np.int64) * documents // max(words, 1)
    impacts = SCALE * times.astype(np.int64) // (1000 * times + SATURATION * length[doc])
    first = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    highest = np.zeros(len(vocabulary), np.int64)
    np.maximum.at(highest, term, impacts)
    return Postings(first, doc, impacts, highest)


def best_of_block(query: Query, index: Postings, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, exact scores) of all that may be among the k best; ``least`` is a score that k others have already.

    ``scores`` has a zero for each document of the block, and has them again afterwards.
    """
    bounds = query.weights * index.highest[query.terms]
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    survivors = None
    for at, (term, weight) in enumerate(zip(query.terms, query.weights)):
        if not bounds[at]:
            continue
        if survivors is None:
            if len(scores) > k and left[at] <= scores.max():
                least = max(least, int(np.partition(scores, -k)[-k]))
            if left[at] < least:
                survivors = np.flatnonzero(scores)
                survivors = survivors[scores[survivors] + left[at] >= least]
        docs = index.docs[index.first[term] : index.first[term + 1]]
        impacts = index.impacts[index.first[term] : index.first[term + 1]]
        if survivors is None:
            scores[docs] += weight * impacts
        elif len(survivors):
            place = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
            hit = docs[place] == survivors
            scores[survivors[hit]] += weight * impacts[place[hit]]
    found = np.flatnonzero(scores) if survivors is None else survivors
    exact = scores[found]
    scores[:] = 0
    keep = exact >= max(least, 1)
    return found[keep], exact[keep]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined until they hold INDEX_BYTES, as a larger block has higher scores to stop at."""
    waiting, size = [], 0
    for batch in slices(batches, 10_000, INDEX_BYTES):
        waiting, size = [*waiting, batch], size + batch.nbytes
        if size >= INDEX_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _term_statistics(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(documents with a term, terms of all documents, documents of each vocabulary term)."""
    ship_package(texts.sparkSession)
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        found = np.zeros(len(known) + 2, np.int64)
        for batch in slices(batches):
            hashes, sizes = terms_of(batch.column(0))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            pairs = np.unique(place[hit] * len(sizes) + owner[hit])
            found[:-2] += np.bincount(pairs // max(len(sizes), 1), minlength=len(known))
            found[-2:] += (sizes > 0).sum(), sizes.sum()
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[place])], ["place", "n"])

    rows = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(vocabulary) + 2, np.int64)
    for place, n in rows:
        found[place] = n
    return int(found[-2]), int(found[-1]), found[:-2]


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(row, doc, score): for each query of a block at least the k best documents of every task."""
    hashes, sizes = terms_of(pa.array(texts, pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "row int, doc long, score long")
    documents, words, frequency = _term_statistics(docs.select("text"), vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequency], np.int64)
    queries = []
    for row, own in enumerate(np.split(hashes, np.cumsum(sizes)[:-1])):
        terms, times = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        order = np.lexsort([terms, frequency[terms]])
        queries.append(Query(row, terms[order], weight[terms[order]] * times[order]))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries = sent.value
        none = np.zeros(0, np.int64)
        best = {query.row: (none, none) for query in queries}
        for block in _blocks(batches):
            ids = block.column(0).to_numpy(zero_copy_only=False)
            index = index_block(block.column(1), vocabulary, documents, words)
            scores = np.zeros(len(ids), np.int64)
            for query in queries:
                held, reached = best[query.row]
                found, exact = best_of_block(query, index, scores, k, int(reached[k - 1]) if len(reached) >= k else 0)
                if len(found):
                    held, reached = np.append(held, ids[found]), np.append(reached, exact)
                    order = np.lexsort([held, -reached])[:k]
                    best[query.row] = held[order], reached[order]
        rows = np.repeat([*best], [len(held) for held, _ in best.values()])
        columns = [np.concatenate(part) if part else none for part in zip(*best.values())]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *map(pa.array, columns)], ["row", "doc", "score"])

    return docs.where("doc is not null").mapInArrow(run, "row int, doc long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", query: str = "item_id") -> DataFrame:
    """The k best documents of every query: (query, rank, key, score), equal scores in order of ``key``.

    Terms are runs of ASCII letters, digits and all other characters; only A-Z
    are lower-cased. Both tables have their text in column ``text``; ``key`` is a
    whole number. A query without a term, or whose terms no document has, finds
    nothing, and only documents with a score above zero are returned. Rows
    without a key are counted but never found; repeated rows of either table are
    documents and queries of their own, so a repeated query id has its results
    once for each row. Queries are sent to the tasks in blocks of bounded size.
    """
    searched = docs.select(F.col(key).cast("long").alias("doc"), text).withColumnRenamed(text, "text")
    results, waiting, size = [], [], 0

    def answer() -> None:
        found = _search_block(searched, [row["text"] for row in waiting], k)
        # Ranked in groups of documents first, so that no task gets the best of all tasks.
        for keys in (["row", F.pmod(F.hash("doc"), F.lit(64))], ["row"]):
            order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("asked", queries.schema[query].dataType)])
        asked = docs.sparkSession.createDataFrame([(n, row[query]) for n, row in enumerate(waiting)], schema)
        found = found.join(F.broadcast(asked), "row")
        results.append(found.select(F.col("asked").alias(query), "rank", F.col("doc").alias(key), "score"))

    for row in queries.select(query, F.col("text")).toLocalIterator():
        waiting, size = [*waiting, row], size + len(row["text"] or "") + 1
        if size >= QUERY_BLOCK:
            answer()
            results[-1], waiting, size = materialize(results[-1]), [], 0
    if waiting or not results:
        answer()
    union = results[0]
    for part in results[1:]:
        union = union.unionByName(part)
    return union
