"""Embedding vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 26  # squared distances of longer vectors would leave 64 bits


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Every component ``x`` as ``floor(scale * x)``.

    Null where the vector is null or empty, or where a component is null, not
    finite or at least ``LIMIT`` in size after scaling.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))) & (F.size(embedding) > 0)
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def of_common_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has the most frequent length, of equally frequent ones the greatest."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size(column) == (common.length if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``measure`` over all rows of a table with one column of vectors.

    ``measure`` turns a matrix of some rows into an array with the shape and type
    of ``like``. Tasks add up their own rows, Spark adds up the tasks' results by
    their places in the array, and the driver receives one number for each place.
    """
    kind = "long" if like.dtype == np.int64 else "double"
    shape, dtype = like.shape, like.dtype

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += measure(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"]
        )

    sums = rows.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    result = np.zeros(like.size, dtype)
    for place, value in sums.collect():
        result[place] = value
    return result.reshape(shape)
