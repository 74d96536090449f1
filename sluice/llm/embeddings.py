"""Groups of near-identical embedding vectors, found with Euclidean hashing.

For unit vectors cosine and Euclidean distance order pairs alike, so vectors
are hashed with quantised random projections: ``PROJECTIONS`` of them make the
bucket of a vector in each of ``TABLES`` tables. A pair at cosine 0.9 shares a
bucket with probability 0.99, a pair at 0.92 with more than 0.999, unrelated
vectors almost never. Pairs within a bucket are checked by their exact cosine.

Equal vectors are compared once, and so are buckets of different tables that hold the
same vectors. Buckets are cut into blocks of about ``BLOCK`` vectors, and every pair of
blocks is a unit of work, so the largest bucket is spread over many tasks. A pair that
shares several buckets is counted in the first table only, and a block reports numbers
of links and a spanning forest instead of pairs: no step makes a row for each pair. A
vector travels with the buckets that it shares with others, a small part of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.tables import join_narrow, stored

TABLES = 256
PROJECTIONS = 20
WIDTH = 2.0
BLOCK = 512
SEED = 11
NUMPY = {"float": np.float32, "double": np.float64}


def embedding_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and label what links connect.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable, itself included) and ``kept`` (whether that
    is the row's own). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; vectors of different lengths do not
    link. A row without ``vec_id`` is returned with its links, a null
    ``component_id`` and ``kept`` true.
    """
    # single precision travels as such; all arithmetic is in double precision
    kind = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(f"array<{kind}>").alias("embedding"),
    )
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    # -0.0 and 0.0 are one value
    value = F.when(usable, F.transform("embedding", lambda x: (x + F.lit(0.0)).cast(kind)))
    valued = rows.select("vec_id", value.alias("embedding"))
    classes = stored(
        valued.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
        .withColumn("class", F.xxhash64("embedding")),
        "vectors",
    )
    hashed = stored(
        classes.select("class", "embedding", "copies").mapInArrow(
            _hash(kind), "class long, copies long, vector binary, keys array<int>"
        ),
        "hashed",
    )
    found = stored(_compare(_blocks(hashed), cosine, kind), "links")
    links = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    labels = connected_components(found.where("b is not null").select("a", "b"))
    grouped = classes.select("class", "low", "copies").join(
        labels, F.col("class") == F.col("node"), "left"
    ).select("class", "low", "copies", F.coalesce("component", "class").alias("group"))
    lowest = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    result = grouped.join(lowest, "group").join(links, "class", "left").select(
        "class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (
        valued.select("vec_id", F.xxhash64("embedding").alias("class"), "embedding")
        .withColumn("class", F.when(F.col("embedding").isNotNull(), F.col("class")))
        .join(result, "class", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """A 32-bit bucket for every unit vector and table."""
    random = np.random.default_rng([SEED, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    factors = random.integers(0, 2**63, PROJECTIONS, np.uint64) * 2 + 1
    keys = np.empty((len(vectors), TABLES), np.int32)
    for start in range(0, len(vectors), 1024):
        cells = np.floor((vectors[start : start + 1024] @ directions + shifts) / WIDTH)
        cells = cells.astype(np.int64).view(np.uint64).reshape(-1, TABLES, PROJECTIONS)
        mixed = (cells * factors).sum(axis=2, dtype=np.uint64)
        keys[start : start + 1024] = (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return keys


def _units(vectors: np.ndarray) -> np.ndarray:
    """The rows of a matrix in double precision at length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(kind: str):
    """A task that packs vectors into bytes of type ``kind`` and finds their buckets."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            packed, keys = [None] * len(rows), [None] * len(rows)
            for size in {len(r) for r in rows}:
                at = [k for k, r in enumerate(rows) if len(r) == size]
                matrix = np.array([rows[k] for k in at], NUMPY[kind])
                for k, vector, key in zip(at, matrix, _bucket_keys(_units(matrix))):
                    packed[k], keys[k] = vector.tobytes(), key.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int32()))],
                ["class", "copies", "vector", "keys"],
            )

    return hashed


def _blocks(hashed: DataFrame) -> DataFrame:
    """The members of shared buckets, one row for each pair of blocks they belong to.

    ``keys`` are all buckets that a member shares, each with its table in the upper half.
    Of buckets with the same members, told by two hashes over all of them, the one of the
    first table stands for all. It is also the first that any two of them share.
    """
    keys = hashed.select("class", F.posexplode("keys").alias("table", "bucket"))
    members = [F.bit_xor(F.xxhash64("class", F.lit(k))).alias(f"members{k}") for k in range(2)]
    shared = keys.groupBy("table", "bucket").agg(F.count("*").alias("count"), *members).where("count > 1")
    first = shared.groupBy("count", "members0", "members1").agg(F.min(F.struct("table", "bucket")).alias("first"))
    shared = stored(first.select("first.*", "count"), "buckets")
    key = F.shiftleft(F.col("table").cast("long"), 32) + F.col("bucket").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    found = stored(join_narrow(keys, shared, ["table", "bucket"]).withColumn("key", key), "members")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("class", "table"), blocks)
    work = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    placed = found.select(
        "class",
        "table",
        "key",
        own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    ).select("class", "table", "own", (F.col("own") != F.col("other")).alias("mixed"), work.alias("work"))
    lists = found.groupBy("class").agg(F.collect_list("key").alias("keys"))
    return placed.join(hashed.drop("keys").join(lists, "class"), "class")


def _compare(members: DataFrame, cosine: float, kind: str) -> DataFrame:
    """Numbers of links (``a``, ``links``) and connecting edges (``a``, ``b``) of every block pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            edges = np.flatnonzero(np.diff(rows["work"].to_numpy())) + 1
            last = int(edges[-1]) if len(edges) else 0
            held = rows.slice(last)
            yield from _linked(rows.slice(0, last), cosine, kind)
        if held is not None:
            yield from _linked(held, cosine, kind)

    return (
        members.select("work", "table", "own", "mixed", "class", "copies", "vector", "keys")
        .repartition("work")
        .sortWithinPartitions("work")
        .mapInArrow(compare, "a long, b long, links long")
    )


def _by_table(keys: pa.Array) -> np.ndarray:
    """The shared bucket of each row in each table; a number of the row's own where there is none."""
    buckets = np.repeat(-1 - np.arange(len(keys))[:, None], TABLES, axis=1)
    sizes = np.diff(keys.offsets.to_numpy())
    listed = keys.flatten().to_numpy()
    buckets[np.repeat(np.arange(len(keys)), sizes), listed >> 32] = listed & 0xFFFFFFFF
    return buckets


def _linked(rows: pa.Table, cosine: float, kind: str) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each unit of work; preparations are made for all rows at once."""
    if not len(rows):
        return
    packed = rows["vector"].to_pylist()
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    a, b, links = [], [], []
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        work, table, own, mixed, name, copies = (
            rows[c].to_numpy()[same] for c in ("work", "table", "own", "mixed", "class", "copies")
        )
        vectors = _units(np.frombuffer(b"".join(packed[k] for k in same), NUMPY[kind]).reshape(len(same), -1))
        buckets = _by_table(rows["keys"].combine_chunks().take(pa.array(same)))
        bounds = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(work)]
        for start, end in zip(bounds, bounds[1:]):
            near = vectors[start:end] @ vectors[start:end].T >= cosine
            if mixed[start]:
                near &= own[start:end, None] != own[start:end]
            i, j = np.nonzero(near)
            i, j = i[i < j] + start, j[i < j] + start
            if not len(i):
                continue
            first = _new_pairs(buckets[:, : table[start]], i, j)
            i, j = i[first], j[first]
            count = np.bincount(i - start, copies[j], end - start) + np.bincount(j - start, copies[i], end - start)
            some = np.flatnonzero(count)
            a += name[start + some].tolist()
            b += [None] * len(some)
            links += count[some].astype(int).tolist()
            for root, node in _forest(end - start, i - start, j - start):
                a.append(int(name[start + root]))
                b.append(int(name[start + node]))
                links.append(None)
    yield pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(links, pa.int64())],
        ["a", "b", "links"],
    )


def _new_pairs(earlier: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs share no bucket of the ``earlier`` tables."""
    step = 1 << 16
    parts = [
        ~(earlier[i[k : k + step]] == earlier[j[k : k + step]]).any(axis=1) for k in range(0, len(i), step)
    ]
    return np.concatenate(parts)


def _forest(size: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
    """An edge from the first node of every connected part to each of its other nodes."""
    near = np.zeros((size, size), bool)
    near[i, j] = near[j, i] = True
    waiting = near.any(axis=1)
    for root in range(size):
        if not waiting[root]:
            continue
        reached = np.zeros(size, bool)
        reached[root] = True
        front = reached
        while front.any():
            front = near[front].any(axis=0) & ~reached
            reached = reached | front
        waiting &= ~reached
        for node in np.flatnonzero(reached).tolist():
            if node != root:
                yield root, node
