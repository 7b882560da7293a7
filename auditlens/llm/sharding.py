"""Shards from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring. A row starts at its key's place on
the ring and goes to the first virtual node clockwise whose shard has room. The
loads are bounded, so balance is guaranteed, and most rows stay where they are
when the number of shards changes.

The ring is divided into a fixed number of slots. Only the row count of each
slot reaches the driver, which walks the ring once; rows are then numbered
within their slot and find their shard by that number.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_SLOTS = 1 << 14


def ring_order(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node, clockwise."""
    nodes = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.append((int.from_bytes(digest, "big") % RING_SLOTS, shard))
    return sorted(nodes)


def fill_ring(
    counts: dict[int, int], shards: int, virtual_nodes: int = 64, slack: float = 0.0
) -> list[tuple[int, int, int, int, int]]:
    """Send the rows of each slot clockwise to shards that have room.

    Without slack the capacities add up to the row count, so shard sizes differ
    by one at most. With slack each shard takes up to ``(1 + slack)`` times the
    mean. Returns (slot, first row, row after the last, shard, number of the
    first row within its shard).
    """
    total = sum(counts.values())
    if slack:
        room = [int((1 + slack) * total / shards) + 1] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    nodes = ring_order(shards, virtual_nodes)
    pieces, node = [], 0
    for slot in sorted(counts):
        while node < len(nodes) and nodes[node][0] < slot:
            node += 1
        at, first, last = node, 0, counts[slot]
        while first < last:
            shard = nodes[at % len(nodes)][1]
            taken = min(last - first, room[shard] - filled[shard])
            if taken:
                pieces.append((slot, first, first + taken, shard, filled[shard]))
                filled[shard] += taken
                first += taken
            at += 1
    return pieces


def assign_shards(
    df: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``key`` should be close to unique, such as a document id; rows that repeat a
    key are numbered among themselves and may land in different shards. Null
    keys share one place on the ring. An empty table gives an empty result. The
    two new columns replace columns of the same name.
    """
    placed = df.drop("shard", "slot").withColumn("_ring", F.pmod(F.xxhash64(key), F.lit(RING_SLOTS)).cast("int"))
    counts = {row["_ring"]: row["count"] for row in placed.groupBy("_ring").count().collect()}
    pieces = df.sparkSession.createDataFrame(
        fill_ring(counts, shards, virtual_nodes, slack),
        "_ring int, _first long, _last long, shard int, _slot long",
    )
    numbered = placed.withColumn("_row", F.row_number().over(Window.partitionBy("_ring").orderBy(F.xxhash64(key), key)) - 1)
    # At most one piece for each ring slot and one more for each shard that fills up: a fixed size.
    joined = numbered.join(
        F.broadcast(pieces.withColumnRenamed("_ring", "_at")),
        (F.col("_ring") == F.col("_at")) & (F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_last")),
    )
    return joined.withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first")).drop(
        "_ring", "_at", "_row", "_first", "_last", "_slot"
    )
