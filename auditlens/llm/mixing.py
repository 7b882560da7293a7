"""Mixing sources to target weights, counted in words.

Every document gets a random but repeatable key. Within each source, documents
are ranged by that key and their sizes summed up in order; the source's budget
cuts that order at an exact word. A budget above the source's size repeats it in
whole epochs and cuts the last one.

The running sums are distributed: each source's key range is split into buckets,
the sums of the buckets are added up first, and rows are summed within their
bucket only. A source with a third of all rows is therefore spread over as many
tasks as the others together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.common import WORD, words

KEY_BITS = 52


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all sizes by weight; a target stops at ``most`` times
    its source's size, and the excess goes to the others by weight. Filling the
    sources in order of size per weight finds the level at which it ends.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    top = F.col("source_size") * F.lit(float(most))
    weighed = (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("_top", top)
        .withColumn("_full_at", F.col("_top") / F.col("_weight"))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_top").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(after)
    return (
        weighed.withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least("_top", F.col("_level") * F.col("_weight")), "_top"))
        .select("source", "source_size", "target")
    )


def mix_sources(
    df: DataFrame,
    size: str = "size",
    key: str = "doc_id",
    source: str = "source",
    weights: list[int] | None = None,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words that the mix takes of each row.

    ``taken`` is a multiple of the row's size but for one row of each source,
    where the budget ends; no row is taken more than ``most`` times, rounded up.
    A null source is a source of its own, a null size counts as 0. Rows that are
    equal in ``key`` are ordered by size. An empty table gives an empty result.
    """
    df = df.drop("source_size", "target", "taken")
    buckets = max(1, math.isqrt(df.count()))
    spread = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << KEY_BITS))
    rows = (
        df.withColumn("_size", F.coalesce(F.col(size).cast("long"), F.lit(0)))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
        .withColumn("_key", spread)
        .withColumn("_bucket", F.floor(F.col("_key") / F.lit(float(1 << KEY_BITS)) * buckets))
    )
    sums = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    by_source = Window.partitionBy("_source")
    earlier = by_source.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "_source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("_source") != "", F.expr("substring(_source, 2)")))
    targets = source_targets(named, weights or [5, 2, 1], share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"), "source_size", "target"
    )
    cells = sums.join(targets, "_source")
    within = Window.partitionBy("_source", "_bucket").orderBy("_key", key, "_size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    left = budget - epochs * F.col("source_size") - F.col("_before")
    return (
        rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .join(cells, ["_source", "_bucket"])
        .withColumn("_before", F.col("_before") + F.col("_start"))
        .withColumn("taken", epochs * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), left)))
        .drop("_source", "_bucket", "_key", "_size", "_before", "_start")
    )


def take_words(df: DataFrame, text: str = "text", size: str = "size", taken: str = "taken") -> DataFrame:
    """One row for each time that the mix takes a document; the last may hold its first words only."""
    whole = F.when(F.col(size) > 0, F.floor(F.col(taken) / F.col(size))).otherwise(F.lit(0)).cast("int")
    rest = (F.col(taken) - whole * F.col(size)).cast("int")
    part = F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>"))
    cut = F.array_join(F.slice(words(F.col(text)), 1, F.greatest(F.col("_take"), F.lit(1))), " ")
    return (
        df.withColumn("_take", F.explode(F.concat(F.array_repeat(F.lit(-1), whole), part)))
        .withColumn(text, F.when(F.col("_take") < 0, F.col(text)).otherwise(cut))
        .drop("_take")
    )
