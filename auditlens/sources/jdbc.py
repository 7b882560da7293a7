"""Reading the tables straight from the application's relational database.

Spark's JDBC source splits a read into ``num_partitions`` range queries on a
numeric or time column, so each executor pulls its own slice in parallel; the
result is conformed to the declared schema like any other source. Filters and
column pruning of later plan steps are pushed into the generated SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.schemas import SCHEMAS
from auditlens.sources.tables import conform


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC as table ``name`` (one of the five).

    ``options`` carries driver, user, password, fetchsize and the like. With
    ``partition_column`` and both bounds the read is split into
    ``num_partitions`` parallel range queries (rows outside the bounds are
    still read, by the first and last slice).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), SCHEMAS[name], name)
