"""How far the sources of each language differ in their vocabulary.

Copies of a text would be read again and again, so texts are collapsed first:
one row for each distinct text of a language, with the number of documents that
each source has of it. Its terms are then counted once and weighted by these
numbers. Sources are compared over the terms that both have; what all other
terms add follows from totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.batches import slices
from auditlens.llm.common import materialize, ship_package
from auditlens.llm.terms import spell_terms, term_table, words_at
from auditlens.llm.wordhash import word_hashes

#: Added to every count, so that a term that a source lacks is rare there, not impossible.
SMOOTHING = 5
#: Probabilities are whole numbers of this fraction, which keeps every sum exact.
UNIT = 1_000_000_000
SLICE_BYTES = 8 << 20
TERMS = term_table(digits=False)


def collapse_copies(docs: DataFrame) -> DataFrame:
    """(lang, text, sources): each distinct text of a language once, with ``sources`` as (source, documents).

    Copies are counted by a digest of their text, and in every task before they
    are shuffled, so that a text with very many copies stays small.
    """
    marked = docs.withColumn("digest", F.md5("text"))
    sources = (
        marked.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("docs"))
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "docs")).alias("sources"))
    )
    texts = marked.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct key once, with the sums of its values."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][first], *(np.add.reduceat(value[order], first) if len(first) else value for value in values)


def _slice_counts(langs: pa.Array, texts: pa.Array, sources: pa.ListArray) -> pa.RecordBatch:
    """The counts of one slice of collapsed texts."""
    spelled = spell_terms(texts, TERMS)
    hashes, sizes = word_hashes(spelled)
    terms, example, place = np.unique(hashes, return_index=True, return_inverse=True)
    found, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(len(terms), 1) + place, return_counts=True)
    row, term = np.divmod(found, max(len(terms), 1))

    # A text counts once for each source that has it; ``entry`` points to its terms again and again.
    owner = pc.list_parent_indices(sources).to_numpy()
    names, langs = sources.flatten().field("source").dictionary_encode(), langs.dictionary_encode()
    groups = langs.indices.to_numpy()[owner].astype(np.int64) * len(names.dictionary) + names.indices.to_numpy()
    first = np.searchsorted(row, np.arange(len(sizes) + 1))
    repeats = (first[1:] - first[:-1])[owner]
    entry = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats - first[owner], repeats)
    docs = np.repeat(sources.flatten().field("docs").to_numpy(), repeats)
    keys, docs, counts = _summed(np.repeat(groups, repeats) * max(len(terms), 1) + term[entry], docs, docs * times[entry])

    group, term = np.divmod(keys, max(len(terms), 1))
    lang, source = np.divmod(group, max(len(names.dictionary), 1))
    columns = [langs.dictionary.take(pa.array(lang)), names.dictionary.take(pa.array(source)), words_at(spelled, example).take(pa.array(term))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(docs), pa.array(counts)], ["lang", "source", "term", "docs", "count"])


def count_terms(texts: DataFrame) -> DataFrame:
    """(lang, source, term, docs, count) over collapsed texts: documents with the term and its occurrences.

    The rows of a term of a language are in one partition. Tasks send one row
    for each source and slice of texts, however often the term occurs.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000, SLICE_BYTES):
            yield _slice_counts(*batch.columns)

    counted = texts.select("lang", "text", "sources").mapInArrow(run, "lang string, source string, term string, docs long, count long")
    return counted.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact for any count."""
    shares = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", shares, (total + F.lit(SMOOTHING) * terms).cast("decimal(19,0)"))


def _source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): distance of every two sources of a language, summed over all kept terms.

    A source gives its base probability to each term that it lacks. The sum is
    taken as if every term were lacking in both; then the terms of either source
    are corrected against the other's base, grouped by their probability, of
    which there are few; last the terms of both are corrected.
    """
    bases = groups.select("lang", "source", "base", "terms")
    ours = bases.select("lang", "source", F.col("base").alias("own"), "terms")
    theirs = bases.select("lang", F.col("source").alias("item"), F.col("base").alias("other"))
    pairs = ours.join(theirs, "lang").where("source != item")
    lacking = F.abs(F.col("own") - F.col("other"))

    levels = kept.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    one_sided = pairs.join(levels, ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (F.abs(F.col("p") - F.col("other")) - lacking)).alias("value")
    )
    mine = kept.select("lang", "term", "source", "p", F.col("base").alias("own"))
    yours = kept.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("base").alias("other"))
    both = F.abs(F.col("p") - F.col("q")) - F.abs(F.col("p") - F.col("other")) - F.abs(F.col("own") - F.col("q")) + lacking
    shared = mine.join(yours, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(both).alias("value"))

    turned = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = [pairs.select("lang", "source", "item", (F.col("terms") * lacking).alias("value")), one_sided, turned(one_sided), shared, turned(shared)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms that mark it.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null in any of them is an
    empty string, and other columns are ignored. Each language keeps the terms
    that at least ``least_docs`` of its documents have; a repeated row is another
    document. Part ``pair`` has the distance to each other source. Part ``term``
    has the ``top`` terms that are more probable in the source than in the whole
    language, with the difference. Values are in billionths, ranks start at 1 in
    each part, and equal values are ranked by item. A source without any kept
    term is compared by what it lacks; an empty table gives no row.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = count_terms(collapse_copies(docs))
    by_term = Window.partitionBy("term", "lang")
    kept = counts.withColumns({"in_docs": F.sum("docs").over(by_term), "in_lang": F.sum("count").over(by_term)})
    kept = materialize(kept.where(F.col("in_docs") >= least_docs).select("lang", "source", "term", "count", "in_lang"))

    # A term's first source stands for it where each term counts once.
    sizes = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    base = F.when(F.col("terms") > 0, probability(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(F.lit(0))
    groups = materialize(groups.withColumn("base", base.cast("long")))

    kept = kept.join(groups, ["lang", "source"]).withColumns({
        "p": probability(F.col("count"), F.col("total"), F.col("terms")),
        "q": probability(F.col("in_lang"), F.col("lang_total"), F.col("terms")),
    })
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    pairs = _source_distances(kept, groups).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    marks = kept.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return pairs.unionByName(marks).select("lang", "source", "part", "item", "value", "rank")
