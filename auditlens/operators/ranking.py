"""Top-k per group.

Ranks use window functions partitioned by the group (normally ``report_date``)
with a filter on the rank. Spark turns that pair into a ``WindowGroupLimit``
that keeps only k candidates per group in every task before the shuffle, so
ranking one day or a thousand days moves k rows per task and group, never the
whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition by ``order_by`` (row_number)."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def top_k_distinct(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    identity: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Top k distinct rows per partition, where exact copies count once.

    ``identity`` must separate any two rows that are not copies of each other
    (a row key, or every column for a keyless log); with it the ordering is
    total except between copies, which tie and share one dense rank.

    Two steps keep the work proportional to k, not to the input, even when one
    row is replayed a huge number of times:

    1. Within each input split, keep the rows of dense rank 1..k. Spark runs
       this as a per-task group limit, and because the split is part of the
       window key, the copies of one row stay spread over the splits they came
       in instead of meeting in one task.
    2. Collapse copies (map-side, by hash aggregation) and rank the few
       surviving candidates per partition.
    """
    order = list(order_by) + [F.col(c).asc_nulls_last() for c in identity]
    split = "_input_split"
    per_split = Window.partitionBy(*partition_by, split).orderBy(*order)
    local = (
        df.withColumn(split, F.spark_partition_id())
        .withColumn(rank_col, F.dense_rank().over(per_split))
        .where(F.col(rank_col) <= k)
        .drop(rank_col, split)
    )
    candidates = local.dropDuplicates()
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
