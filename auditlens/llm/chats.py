"""Maximal conversations from cumulative logs, rendered for training.

Chat applications often log the whole conversation again after every turn. Each
such snapshot is a prefix of a later one. A rolling hash over the turns gives
every prefix of every conversation a fingerprint; a conversation whose whole
fingerprint is also that of a shorter part of another one is dropped by an
anti-join, and of equal conversations the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.common import materialize

#: Turns are numbered and hashed in blocks of this many turn numbers, so that an endless conversation is not one task's work.
BLOCK = 1000


def render_turn(role: Column, text: Column) -> Column:
    """One turn between the marks ``<|im_start|>`` and ``<|im_end|>``, the role on the first line."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``position`` (from 1, in order of turn) and two hashes of the conversation up to there."""
    key = ["_conversation", "_block"]
    earlier = Window.partitionBy("_conversation").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    order = ["turn", "_turn_hash"]
    within = Window.partitionBy(*key).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    blocked = (
        turns.withColumn("_conversation", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))
        .withColumn("_block", F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK))
        .withColumn("_turn_hash", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    )
    sizes = blocked.groupBy(*key).count()
    starts = sizes.select(*key, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    placed = (
        blocked.select("conv_id", "turn", *key, "_turn_hash", F.row_number().over(within).alias("_row"))
        .join(starts, key)
        .withColumn("position", F.col("_start") + F.col("_row"))
        .withColumns({name: F.xxhash64(F.lit(seed), "position", "_turn_hash") for seed, name in enumerate(("_one", "_two"))})
    )
    totals = placed.groupBy(*key).agg(F.bit_xor("_one").alias("_a"), F.bit_xor("_two").alias("_b"))
    before = totals.select(*key, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_a", "_b")])
    running = placed.select(
        "conv_id", *key, "turn", "_turn_hash", "position", *[F.bit_xor(c).over(so_far).alias(c) for c in ("_one", "_two")]
    )
    return running.join(before, key).select(
        "conv_id", "_conversation", "position", F.col("_one").bitwiseXOR(F.col("_a")).alias("one"), F.col("_two").bitwiseXOR(F.col("_b")).alias("two")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(_conversation, n_turns) of the conversations that are no prefix of another one; of equal ones the smallest id."""
    hashes = materialize(prefix_hashes(turns))
    lengths = hashes.groupBy("_conversation").agg(F.max("position").alias("n_turns"))
    marked = hashes.join(lengths, "_conversation")
    same = ["position", "one", "two"]
    # Equal conversations and equal prefixes are reduced before they meet, however many there are.
    whole = marked.where("position = n_turns").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    parts = marked.where("position < n_turns").select(*same).distinct()
    kept = whole.join(parts, same, "left_anti")
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    return kept.select(name.alias("_conversation"), F.col("position").alias("n_turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of every maximal conversation: conv_id, n_turns, turn, role, rendered.

    The rendered turns of a conversation, joined in order of turn, are its
    training text; they are not joined here, as a conversation may have any
    length. Null roles are written as "unknown", null texts as empty; turns with
    a null conv_id form one conversation. Columns other than conv_id, turn, role
    and text are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = materialize(maximal_conversations(turns))
    named = turns.withColumn("_conversation", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))
    return named.join(kept, "_conversation").select("conv_id", "n_turns", "turn", "role", render_turn(F.col("role"), F.col("text")).alias("rendered"))
