"""Embedding vectors as short codes: a codebook entry for each part of a vector.

Vectors of whole numbers are cut into equal parts, and every part position has a
codebook of up to 64 entries, learned by alternating assignments and means. The
nearest entry of a part is found with bitmasks. Along each dimension the entries'
coordinates are sorted, and prefix masks tell which entries come before a place in
that order. The distance to one guessed entry is a radius that holds the nearest
entry; it selects a range of coordinates per dimension, and the AND of the ranges'
masks leaves few entries to measure. All distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import join_narrow, stored
from sluice.llm.vectors import matrix, of_common_length, summed, whole_numbers

Slices = list[tuple[np.ndarray, np.ndarray]]


def compress_vectors(
    vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A component ``x`` becomes
    ``floor(scale * x)``. The codebooks start as the parts of the ``entries`` vectors
    with the smallest ids. Each of ``rounds`` rounds assigns every part to its nearest
    entry, the first of equally near ones, and moves every entry to the mean of its
    parts, rounded down; unused entries stay.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error``
    (squared distance to the coded vector), ``label``, ``label_error`` (the sum of
    ``error`` over equal labels, nulls together) and ``codebooks_sha256`` (of the final
    entries' components by part, entry and place, joined by commas).

    Vectors that are null or empty or hold null, non-finite or huge components (see
    :func:`sluice.llm.vectors.whole_numbers`) are left out, as are those of another
    length than most. Zeros fill up vectors that can't be cut evenly. Repeated rows
    count again; rows without ``vec_id`` are coded but start no entry.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    coded = vectors.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector"))
    coded = of_common_length(stored(coded.where("vector is not null"), "vectors"), "vector")
    first = coded.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).select("vector")
    books = _split(np.array([r.vector for r in first.collect()], np.int64), parts)
    if not books.size:  # no vector has an id
        books = np.zeros((parts, 1, 1), np.int64)
    for _ in range(rounds):
        books = _moved(coded, books)
    text = ",".join(map(str, books.ravel().tolist()))
    assigned = stored(_assigned(coded, books), "codes")
    sums = assigned.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return join_narrow(assigned, stored(sums, "errors"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        "code",
        "error",
        "label",
        "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def _split(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as an array of parts by vectors by places."""
    if not vectors.size:
        return np.zeros((parts, 0, 0), np.int64)
    width = -(-vectors.shape[1] // parts)
    filled = np.zeros((len(vectors), parts * width), np.int64)
    filled[:, : vectors.shape[1]] = vectors
    return np.ascontiguousarray(filled.reshape(len(vectors), parts, width).transpose(1, 0, 2))


def _slices(book: np.ndarray) -> Slices:
    """For each dimension the sorted coordinates and the masks of the entries before each place."""
    found = []
    for coordinates in book.T:
        order = np.argsort(coordinates, kind="stable")
        masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64))
        found.append((coordinates[order], np.append(np.uint64(0), masks)))
    return found


def nearest_entries(points: np.ndarray, book: np.ndarray, slices: Slices) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each point, the first of equals, and its squared distance."""
    widest = int(np.argmax(np.ptp(book, axis=0)))
    ordered = np.argsort(book[:, widest], kind="stable")
    near = np.searchsorted(slices[widest][0], points[:, widest]).clip(0, len(book) - 1)
    radius = np.sqrt(((points - book[ordered[near]]) ** 2).sum(axis=1).astype(np.float64)).astype(np.int64) + 1
    candidates = np.full(len(points), np.iinfo(np.uint64).max)
    for (coordinates, masks), values in zip(slices, points.T):
        low = np.searchsorted(coordinates, values - radius, "left")
        high = np.searchsorted(coordinates, values + radius, "right")
        candidates &= masks[high] ^ masks[low]
    entry = np.zeros(len(points), np.int64)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    for k, place in enumerate(book):
        at = np.flatnonzero(candidates >> np.uint64(k) & np.uint64(1))
        measured = ((points[at] - place) ** 2).sum(axis=1)
        closer = measured < distance[at]
        entry[at[closer]], distance[at[closer]] = k, measured[closer]
    return entry, distance


def _moved(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    slices = [_slices(book) for book in books]

    def measure(vectors: np.ndarray) -> np.ndarray:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for k, points in enumerate(_split(vectors, len(books))):
            entry, _ = nearest_entries(points, books[k], slices[k])
            np.add.at(total[k], entry, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        return total

    total = summed(coded.select("vector"), measure, np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64))
    sums, counts = total[..., :-1], total[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def _assigned(coded: DataFrame, books: np.ndarray) -> DataFrame:
    slices = [_slices(book) for book in books]
    digits = np.array([f"{k:02x}" for k in range(books.shape[1])], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code, error = "", 0
            for k, points in enumerate(_split(matrix(batch.column(2)), len(books))):
                entry, distance = nearest_entries(points, books[k], slices[k])
                code, error = code + digits[entry], error + distance
            columns = [batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = dict(coded.dtypes)
    return coded.mapInArrow(
        assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    )
