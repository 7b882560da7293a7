"""Groups of near-duplicate documents by MinHash and exact confirmation.

A document is the set of its word shingles. One-permutation hashing takes one
pass over the shingles: the hash range is cut into bins and each bin keeps its
smallest hash; an empty bin borrows from the first full one in a random order of
its own (optimal densification). Bands of bins are buckets, which are so sharp
that texts rarely meet in one unless they are nearly as alike as a link asks.

Documents with equal sets are one class first, so copies cost nothing further.
Pairs are stars: each document is compared with one centre, the document of its
buckets that meets the most others. That joins most of a large group. Where a
bucket still has several groups, a few members of each are compared with a few
centres, in turns until no further link is found.
So the number of pairs grows with the documents, not with the square of a group.
Pairs are confirmed on the full shingle sets, and confirmed links are followed to
connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.batches import slices
from auditlens.llm.common import materialize, ship_package
from auditlens.llm.wordhash import FACTOR, mix, run_hashes, run_starts, word_hashes

BINS = 1024
BANDS = 64
#: The most that may be missed of the links that are just alike enough, if bins agreed independently.
MISSED = 0.0001
#: In a bucket with several groups, each sends up to HANDS members, and DRAWN groups are centres besides the most met members.
HANDS = 4
DRAWN = 4
#: For each bin the others in random order, and at which place each of them comes; a bin comes first in its own order.
PLACES = np.argsort(np.random.default_rng(97).random((BINS, BINS)), axis=1).astype(np.int16)
np.fill_diagonal(PLACES, -1)
DONORS = np.argsort(PLACES, axis=1).T.astype(np.int16)
#: Texts with up to this many full bins look for the best of these, others try one bin after the other.
FEW = 100


def band_width(percent: int) -> int:
    """Bins in a band, as many as MISSED allows for sets that share ``percent`` of their union."""
    most = math.log(1 - MISSED ** (1 / BANDS)) / math.log(min(percent, 99) / 100)
    return max(1, min(BINS // BANDS, int(most)))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of every distinct shingle, sorted by both.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    hashes, words = word_hashes(texts, lower=True)
    starts = run_starts(words, width)
    owner = np.repeat(np.arange(len(words)), words)[starts]
    shingles = run_hashes(hashes, width)[starts] if len(starts) else np.zeros(0, np.uint64)
    few = np.flatnonzero((words > 0) & (words < width))
    first = np.cumsum(words) - words
    short = [run_hashes(hashes[first[k] : first[k] + words[k]], int(words[k]))[0] + np.uint64(words[k]) for k in few]
    owner, shingles = np.concatenate([owner, few]), np.concatenate([shingles, np.array(short, np.uint64)])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return owner[new], shingles[new]


def signatures(owner: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """One-permutation MinHash of sorted shingle sets (text, bin); zeros for an empty set."""
    bins = (shingles >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (bins[1:] != bins[:-1])
    found = np.zeros((texts, BINS), np.uint64)
    full = np.zeros((texts, BINS), bool)
    found[owner[first], bins[first]] = shingles[first]
    full[owner[first], bins[first]] = True
    filled = full.sum(1)
    for text in np.flatnonzero((filled > 0) & (filled <= FEW)):
        own = np.flatnonzero(full[text])
        found[text] = found[text, own[PLACES[:, own].argmin(1)]]
    text, empty = np.nonzero(~full & (filled > FEW)[:, None])
    for donors in DONORS[1:]:
        if not len(text):
            break
        donor = donors[empty]
        hit = full[text, donor]
        found[text[hit], empty[hit]] = found[text[hit], donor[hit]]
        text, empty = text[~hit], empty[~hit]
    return found


def describe(df: DataFrame, key: str, text: str, width: int, band: int) -> DataFrame:
    """(key, n_shingles, two hashes of the set, bucket of each band of ``band`` bins) of every row."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, shingles = shingle_sets(batch.column(1), width)
            rows = batch.num_rows
            size = np.bincount(owner, minlength=rows)
            sums = np.zeros((2, rows), np.uint64)
            for k, values in enumerate((mix(shingles), mix(shingles ^ FACTOR))):
                np.add.at(sums[k], owner, values)
            bands = signatures(owner, shingles, rows)[:, : BANDS * band].reshape(rows, BANDS, band)
            buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS)).copy()
            for k in range(band):
                buckets = mix(buckets * FACTOR + bands[:, :, k])
            lists = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS, buckets.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists],
                ["id", "n_shingles", "one", "two", "buckets"],
            )

    return df.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, n_shingles long, one long, two long, buckets array<long>")


def shared_buckets(members: DataFrame) -> DataFrame:
    """(id, bucket, met) of every member of a bucket that has several.

    ``met`` adds up the members of all buckets of an id. Of the edited copies of a
    text, the one with the fewest edits meets the most others.
    """
    rows = members.select("id", F.explode("buckets").alias("bucket"))
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(rows.join(materialize(crowded), "bucket"))
    return shared.join(shared.groupBy("id").agg(F.sum("size").alias("met")), "id").select("id", "bucket", "met")


def first_stars(shared: DataFrame) -> DataFrame:
    """One pair (low, high) for each id: with the one that meets the most others, of all it shares a bucket with."""
    centres = shared.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("centre"))
    best = shared.join(centres, "bucket").groupBy("id").agg(F.max("centre").alias("centre")).where("id != centre.id")
    return best.select(F.least("id", "centre.id").alias("low"), F.greatest("id", "centre.id").alias("high")).distinct()


def further_stars(shared: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Pairs (low, high) from different groups that have members in one bucket.

    The ids are dealt into a few hands, others in each ``turn``. In a bucket, each
    group sends the member of each hand that meets the most others. These are
    compared with the bucket's centres: the ones that meet the most of all groups,
    and some of groups drawn at random. So the pairs grow with the groups that are
    still apart, not with their members.
    """
    rows = shared.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    hand = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(HANDS))
    sent = [F.max(F.when(hand == k, F.struct("met", "id"))).alias(f"h{k}") for k in range(HANDS)]
    groups = materialize(rows.groupBy("bucket", "root").agg(*sent))
    most_met = [F.max(F.when(F.col(f"h{k}").isNotNull(), F.struct(f"h{k}.met", f"h{k}.id", "root"))) for k in range(HANDS)]
    any_sent = F.coalesce(*[F.col(f"h{k}") for k in range(HANDS)])
    drawn = [
        F.max(F.struct(F.xxhash64("bucket", "root", F.lit(turn * DRAWN + k)).alias("met"), any_sent["id"].alias("id"), "root"))
        for k in range(DRAWN)
    ]
    centres = groups.groupBy("bucket").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.array_compact(F.array(*most_met, *drawn)).alias("centres")
    )
    members = F.array_compact(F.array(*[F.col(f"h{k}.id") for k in range(HANDS)]))
    ends = (
        groups.select("bucket", "root", F.explode(members).alias("id"))
        .join(materialize(centres.where("least < most").select("bucket", "centres")), "bucket")
        .select("id", F.explode(F.expr("array_distinct(transform(filter(centres, c -> c.root != root), c -> c.id))")).alias("centre"))
    )
    return ends.select(F.least("id", "centre").alias("low"), F.greatest("id", "centre").alias("high")).distinct()


def confirm(pairs: DataFrame, df: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share ``percent`` of their union at least."""
    texts = df.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text")).where("_id is not null")
    both = (
        pairs.join(texts.withColumnsRenamed({"_id": "low", "_text": "_one"}), "low")
        .join(texts.withColumnsRenamed({"_id": "high", "_text": "_other"}), "high")
        .select("low", "high", "_one", "_other")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_sets(batch.column(k), width) for k in (2, 3)]
            sizes = [np.bincount(owner, minlength=batch.num_rows) for owner, _ in sets]
            owner, shingles = (np.concatenate([a, b]) for a, b in zip(*sets, strict=True))
            order = np.lexsort((shingles, owner))
            owner, shingles = owner[order], shingles[order]
            same = (owner[1:] == owner[:-1]) & (shingles[1:] == shingles[:-1])
            shared = np.bincount(owner[1:][same], minlength=batch.num_rows)
            linked = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked)], ["low", "high", "linked"])

    return both.mapInArrow(run, "low long, high long, linked boolean").where("linked").select("low", "high").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id but the roots; root is the smallest id reachable.

    Large and small stars in turn: every id hands its larger, then its smaller
    neighbours to the smallest id it knows, until nothing changes. That takes
    about as many rounds as the logarithm of the longest chain of links.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())

    edges = materialize(links)
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.select("low", "high").union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        large = both.join(smallest, "low").where("high > low").select(F.col("root").alias("low"), "high").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        known = large.join(smallest, "high")
        small = known.where("low != root").select(F.col("root").alias("low"), F.col("low").alias("high"))
        edges = materialize(small.union(known.select(F.col("root").alias("low"), "high")).distinct())
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root"))


def group_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row.

    Rows are linked if their sets share ``percent`` of their union at least.
    ``component_id`` is the smallest key reachable over links, itself included;
    that row is kept. A text without words is linked with nothing. Rows with a
    null key are kept and have no component. Rows that repeat a key should have
    equal texts. Case is ignored for A-Z only.
    """
    described = materialize(describe(df, key, text, width, band_width(percent)))
    filled = described.where("n_shingles > 0 and id is not null")
    same = ["n_shingles", "one", "two"]
    classes = materialize(filled.groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies")))
    members = filled.join(classes.select(F.col("class").alias("id")), "id").dropDuplicates(["id"])
    shared = materialize(shared_buckets(members))
    stars = materialize(first_stars(shared))
    roots = components(confirm(stars, df, key, text, width, percent))
    tested = stars
    for turn in count():
        others = materialize(further_stars(shared, roots, turn).join(tested, ["low", "high"], "left_anti"))
        links = materialize(confirm(others, df, key, text, width, percent))
        if links.isEmpty():
            break
        roots = components(links.union(roots.select(F.col("root").alias("low"), F.col("id").alias("high"))))
        tested = tested.union(others)
    roots = roots.withColumnRenamed("id", "class")
    moved = classes.join(roots, "class", "left").where("copies > 1 or root is not null")
    moved = materialize(moved.select(*same, F.coalesce("root", "class").alias("root")))
    return described.join(moved, same, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
