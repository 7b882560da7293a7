"""Which data fields saved queries filter on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.operators.dedup import distinct_by_key


def _string_at(value: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL where there is none or another kind of value."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def query_filters(saved_queries: DataFrame) -> DataFrame:
    """``query_id, field, op`` of every filter in the saved queries' definitions, each once per query.

    A definition is a JSON object with an array ``filters`` of objects. What is
    not JSON, names a key twice or has no such array, has no filters, and a filter counts only if
    its field and its operator are strings.
    """
    # Read as the only member of an array, since the parser passes over what follows a complete value.
    parsed = F.try_parse_json(F.concat(F.lit("["), "query_def", F.lit("]")))
    alone = F.try_variant_get("v", "$[1]", "variant").isNull()
    filters = F.try_variant_get("v", "$[0].filters", "array<variant>")
    each = saved_queries.select(F.col("identifier").alias("query_id"), parsed.alias("v")).where(alone).select("query_id", F.explode(filters).alias("f"))
    named = each.select("query_id", _string_at(F.col("f"), "$.field").alias("field"), _string_at(F.col("f"), "$.op").alias("op"))
    return named.where("field is not null and op is not null").distinct()


def filter_field_usage(saved_queries: DataFrame, query_audit: DataFrame) -> DataFrame:
    """Per field and operator: the saved queries that filter by it, their runs and their summed run time.

    The log is summed per saved query before it meets the filters, so a query
    with many filters doesn't multiply its runs.
    """
    runs = distinct_by_key(query_audit.where("query_id is not null").select("identifier", "query_id", "time_to_finish"))
    per_query = runs.groupBy("query_id").agg(F.count(F.lit(1)).alias("runs"), F.sum("time_to_finish").alias("total_ms"))
    return query_filters(saved_queries).join(per_query, "query_id", "left").groupBy("field", "op").agg(
        F.count(F.lit(1)).alias("saved_queries"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.sum("total_ms").alias("total_ms")
    )
