"""Groups of near-identical documents, found with tensored MinHash bands.

A document's set is the distinct runs of ``shingle_words`` words. Two documents
are linked when their sets have a Jaccard similarity of at least ``percent``
percent, and a group is what links connect.

Candidates share a bucket in one of ``GROUPS ** 2`` hash tables. Instead of
computing ``2 * ROWS`` minima for each table, a document computes two short
collections of ``GROUPS`` keys of ``ROWS`` minima each, and every pair of a key
from the first and a key from the second names a table: 72 minima give 144
tables. A pair at 80 % shares a bucket with probability 0.9996, a pair at 10 %
with probability 0.0001.

Links are confirmed on the full sets. Buckets are not expanded into all pairs:
members are first compared with one leader of the bucket, which settles most of
a large group. Of the pairs that are not connected then, only those are compared
that share one of their rarer shingles, as every similar pair must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.tables import join_narrow, stored
from sluice.llm.words import as_bytes, shingle_set

GROUPS = 12
ROWS = 3
LEADER_ROUNDS = 2
_CHUNK = 1 << 14

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, 2 * GROUPS * ROWS, np.uint64) * 2 + 1


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Assign every document to its group of near-duplicates.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest ``doc_id`` of the group) and ``kept``
    (whether the document is that smallest one). Documents without words, or
    with a null text, have an empty set and form groups of their own. A row
    without ``doc_id`` links with nothing; its ``component_id`` is null and it is
    kept. Rows that repeat a ``doc_id`` count as one document with several texts.
    """
    sketches = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _sketcher(shingle_words),
            "doc_id long, n_shingles long, set_hash binary, left array<long>, right array<long>",
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("doc_id is not null and set_hash is not null")
        .groupBy("set_hash")
        .agg(
            F.min("doc_id").alias("rep"),
            F.min_by(F.struct("left", "right"), "doc_id").alias("keys"),
        ),
        "classes",
    )
    members = _bucket_members(classes)
    sets = _member_sets(docs, members, shingle_words)
    labels = connected_components(_links(members, sets, percent))
    named = classes.select("set_hash", "rep").join(
        labels, F.col("rep") == F.col("node"), "left"
    ).select("set_hash", F.coalesce("component", "rep").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_hash")
        .join(named, "set_hash", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in as_bytes(batch.column(1)):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                if len(shingles):
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    keys.append(_group_keys(shingles))
                else:
                    digests.append(None)
                    keys.append([None, None])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([k[0] for k in keys], pa.list_(pa.int64())),
                    pa.array([k[1] for k in keys], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_hash", "left", "right"],
            )

    return sketch


def _group_keys(shingles: np.ndarray) -> np.ndarray:
    """Two rows of ``GROUPS`` keys, each made of ``ROWS`` minima."""
    minima = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        hashed = shingles[start : start + _CHUNK, None] * _MULTIPLIERS
        np.minimum(minima, hashed.min(axis=0), out=minima)
    minima = minima.reshape(2 * GROUPS, ROWS)
    keys = np.arange(2 * GROUPS, dtype=np.uint64)
    for k in range(ROWS):
        keys = (keys ^ minima[:, k]) * _MULTIPLIERS[k]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).reshape(2, GROUPS)


def _bucket_members(classes: DataFrame) -> DataFrame:
    """``bucket`` and ``rep`` for every bucket that several distinct sets share."""
    keys = (
        classes.select("rep", F.explode("keys.left").alias("a"), F.col("keys.right").alias("right"))
        .select("rep", "a", F.explode("right").alias("b"))
        .select(F.xxhash64("a", "b").alias("bucket"), "rep")
    )
    shared = stored(
        keys.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets"
    )
    return stored(join_narrow(keys, shared, "bucket"), "members")


def _member_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the bucket members, as packed 64-bit hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(t, width).tobytes() for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary())], ["rep", "shingles"]
            )

    reps = stored(members.select("rep").distinct(), "reps")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").where("text is not null")
    return stored(
        join_narrow(texts, reps, "rep", "left_semi").mapInArrow(pack, "rep long, shingles binary"),
        "sets",
    )


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect the same sets as all links within buckets do."""
    placed = members.withColumn("group", F.col("rep")).withColumn("nearness", F.lit(0.0))
    links = None
    for turn in range(LEADER_ROUNDS):
        rank = F.struct(-F.col("nearness"), F.xxhash64("rep", F.lit(turn)), "rep", "group")
        split = (
            placed.groupBy("bucket")
            .agg(F.min(rank).alias("first"), F.min("group").alias("low"), F.max("group").alias("high"))
            .where("low <> high")
            .select("bucket", F.col("first.rep").alias("leader"), F.col("first.group").alias("main"))
        )
        apart = placed.join(split, "bucket").where("group <> main")
        found = _confirmed(_pairs(apart, "rep", "leader"), sets, percent)
        links = stored(found if links is None else links.union(found), "links")
        placed = _placed(members, links)
    return links.union(_confirmed(_close_pairs(placed, sets, percent), sets, percent))


def _pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    ends = F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    return stored(df.select(*ends).distinct(), "pairs")


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with their group so far and their mean similarity to what they are linked with.

    In a group of edited copies of one text, the copy with the fewest edits is the
    nearest to any other, which makes it the best leader.
    """
    ends = links.select("a", "nearness").union(links.select("b", "nearness"))
    nearness = ends.groupBy(F.col("a").alias("node")).agg(F.avg("nearness").alias("nearness"))
    known = stored(connected_components(links).join(nearness, "node"), "groups")
    return members.join(known, F.col("rep") == F.col("node"), "left").select(
        "bucket",
        "rep",
        F.coalesce("component", "rep").alias("group"),
        F.coalesce("nearness", F.lit(0.0)).alias("nearness"),
    )


def _close_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs among the members of unsettled buckets that can be similar enough.

    Every set is listed from its rarest shingle to its most common one. Two sets
    that are similar enough have a shingle in common near the start of both
    lists. Copies of one text that differ by many edits of their own start with
    these edits, so they do not meet at all, however large their group is.
    """
    split = (
        placed.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
        .where("low <> high and size > 2")  # a leader has met the only other member
        .select("bucket")
    )
    inside = placed.join(split, "bucket", "left_semi").select("rep", "group").distinct()
    shingles = stored(
        inside.join(sets, "rep").mapInArrow(_unpack, "rep long, group long, size long, shingle long"),
        "shingles",
    )
    repeated = shingles.groupBy("shingle").count().where("count > 1")
    # Shingles of one set only come first in its list and cannot be in common.
    ranked = (
        shingles.join(repeated, "shingle")
        .groupBy("rep", "group", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("list"))
        .select("rep", "group", "size", F.size("list").alias("length"), F.posexplode("list"))
        .select("rep", "group", "size", "col.shingle", (F.col("length") - F.col("pos")).alias("left"))
    )
    starts = stored(ranked.where(100 * F.col("left") >= percent * F.col("size")), "starts")
    apart = (
        starts.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(F.count("*").alias("groups"), F.max(F.struct("count", "group")).alias("most"))
        .where("groups > 1")
        .select("shingle", F.col("most.group").alias("main"))
    )
    x = starts.join(apart, "shingle").where("group <> main").alias("x")
    enough = F.least("x.left", "y.left") * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size"))
    same = F.col("x.shingle") == F.col("y.shingle")
    met = x.join(starts.alias("y"), same & (F.col("x.group") != F.col("y.group")) & enough)
    return _pairs(met, "x.rep", "y.rep")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of the packed sets."""
    for batch in batches:
        for rep, group, packed in zip(*(column.to_pylist() for column in batch.columns)):
            shingles = np.frombuffer(packed, np.int64)
            fixed = (np.full(len(shingles), value) for value in (rep, group, len(shingles)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, fixed), pa.array(shingles)], ["rep", "group", "size", "shingle"]
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, with their similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [
                _similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            found = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near, pa.float64())], ["a", "b", "nearness"]
            )
            yield found.filter(found.column(2).is_valid())

    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(compare, "a long, b long, nearness double")
    )


def _similarity(x: np.ndarray, y: np.ndarray, percent: int) -> float | None:
    """Jaccard similarity of two sorted sets, None below ``percent`` percent."""
    small, large = sorted((x, y), key=len)
    if 100 * len(small) < percent * len(large):
        return None
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    common = int((large[at] == small).sum())
    union = len(x) + len(y) - common
    return common / union if 100 * common >= percent * union else None
