"""Which application run sent each slow database statement.

A run sent a statement if both have the same text and the statement started
while the run lasted. Statements are never paired with all runs that lasted at
their start: a run's time is cut into aligned blocks whose lengths are powers of
two, and only the latest run of each block is kept. A statement then looks up
the one block that its start lies in, of each length that runs of its text have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import decode_utf8
from auditlens.functions.time import epoch_micros
from auditlens.operators.dedup import distinct_by_key, distinct_rows
from auditlens.operators.joins import user_names

#: The longest block has 2^52 microseconds, so that runs between the years 1828 and 2112 are covered.
LONGEST = 52


def text_key(text: Column) -> Column:
    """Equal for texts that differ only in the length and kind of their ASCII white space."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")), 256))


def aligned_blocks(start: str, end: str) -> Column:
    """The fewest (length, number) blocks that make up ``start`` to before ``end``.

    Block n of length k covers n * 2^k up to before (n + 1) * 2^k.
    """
    return F.expr(f"""
        flatten(transform(
            transform(sequence(0, {LONGEST}), k -> struct(
                k, -shiftright(-{start}, k) AS first, shiftright({end}, k) AS after)),
            b -> filter(
                array(struct(b.k AS length, b.first AS number, b.first % 2 != 0 AS needed),
                      struct(b.k AS length, b.after - 1 AS number, b.after % 2 != 0 AS needed)),
                c -> c.needed AND b.first < b.after)))
    """)


def blocks_around(starts: DataFrame, blocks: DataFrame) -> DataFrame:
    """(text, start_time, length, number): the block around each start, of each length that ``blocks`` has for its text."""
    lengths = blocks.groupBy("text").agg(F.collect_set("length").alias("lengths"))
    looked_up = starts.withColumn("at", epoch_micros(F.col("start_time"))).join(lengths, "text").withColumn("length", F.explode("lengths"))
    return looked_up.select("text", "start_time", "length", F.expr("shiftright(at, length)").alias("number"))


def slow_statement_origins(slow_log: DataFrame, query_audit: DataFrame, users: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Every distinct slow statement with the run that sent it, the run's user and its saved query.

    If several runs match, the latest one counts, of equally late ones that with
    the largest identifier. Whatever is not known is NULL.
    """
    statements = distinct_rows(slow_log).withColumn("query", decode_utf8(F.col("sql_text"))).select(
        "start_time", "thread_id", "query_time", "query", text_key(F.col("query")).alias("text")
    )
    starts = slow_log.select("start_time", text_key(decode_utf8(F.col("sql_text"))).alias("text")).distinct()
    runs = distinct_by_key(
        query_audit.where("time_to_finish > 0 AND query_sql IS NOT NULL").select(
            "identifier", "run_by", "query_id", "time_of_exec", "time_to_finish", text_key(F.col("query_sql")).alias("text")
        )
    ).join(starts.select("text").distinct(), "text", "leftsemi")
    began = epoch_micros(F.col("time_of_exec"))
    lasted = F.least("time_to_finish", F.lit(2**LONGEST // 1000)) * 1000
    latest = (
        runs.withColumns({"began": began, "ended": F.least(began + lasted, F.lit(2**LONGEST))})
        .select("text", F.struct("time_of_exec", "identifier", "run_by", "query_id").alias("run"), F.explode(aligned_blocks("began", "ended")).alias("b"))
        .groupBy("text", "b.length", "b.number")
        .agg(F.max("run").alias("run"))
    )
    senders = (
        blocks_around(starts, latest)
        .join(latest, ["text", "length", "number"])
        .groupBy("text", "start_time")
        .agg(F.max("run").alias("run"))
        .select("text", "start_time", F.col("run.identifier").alias("audit_id"), "run.run_by", "run.query_id")
    )
    named = senders.join(user_names(users, "run_by"), "run_by", "left").join(
        saved_queries.select(F.col("identifier").alias("query_id"), "title"), "query_id", "left"
    )
    return statements.join(named, ["text", "start_time"], "left").select(
        "start_time", "thread_id", "query_time", "query", "audit_id", "run_by", "name", "query_id", "title"
    )
