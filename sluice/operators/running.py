"""Per-key running values in arrival order: sums, means, first values, jumps, top-k, counts.

Each one emits a result for every input row, as a keyed stateful stream would,
and is computed in batch with the segmented scan of :mod:`sluice.operators.scan`
so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import Scan, Segmentation, running, running_top


def running_sum(
    df: DataFrame, key: str, value: str, order: str, out: str = "sum",
    segments: Segmentation | None = None,
) -> DataFrame:
    """Add the 64-bit sum of ``value`` over the key's rows up to this one."""
    d = df.withColumn("_x", F.col(value).cast("long"))
    return running(d, [Scan("sum", "_x", out)], [order], [key], segments).drop("_x")


def running_avg(
    df: DataFrame, key: str, value: str, order: str, out: str = "avg",
    segments: Segmentation | None = None,
) -> DataFrame:
    """Add the mean of ``value`` over the key's rows up to this one, as a double."""
    d = df.withColumn("_x", F.col(value).cast("long"))
    scans = [Scan("sum", "_x", "_s"), Scan("count", "_x", "_n")]
    return (
        running(d, scans, [order], [key], segments)
        .withColumn(out, F.col("_s").cast("double") / F.col("_n"))
        .drop("_x", "_s", "_n")
    )


def keyed_reduce(
    df: DataFrame, key: str, value: str, order: str, out: str | None = None,
    segments: Segmentation | None = None,
) -> DataFrame:
    """Replace ``value`` with the key's first value in ``order``; other columns are the row's own.

    This is a reduce that keeps the first value and the latest of every other
    field, emitted at every row.
    """
    out = out or value
    return (
        running(df, [Scan("first", value, "_first")], [order], [key], segments)
        .withColumn(out, F.col("_first"))
        .drop("_first")
    )


def detect_jumps(
    df: DataFrame, key: str, value: str, order: str, limit: int = 10, initial: int | None = 0,
    segments: Segmentation | None = None,
) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous value by more than ``limit``.

    The previous value of a key's first row is ``initial`` (no alert when it
    is None). Adds ``current`` and ``previous``.
    """
    scanned = running(df, [Scan("prev", value, "_prev")], [order], [key], segments)
    previous = F.coalesce(F.col("_prev"), F.lit(initial)) if initial is not None else F.col("_prev")
    return (
        scanned.withColumn("previous", previous.cast(dict(df.dtypes)[value]))
        .withColumn("current", F.col(value))
        .where(F.abs(F.col("current").cast("long") - F.col("previous")) > F.lit(limit))
        .drop("_prev")
    )


def running_top_k(
    df: DataFrame, key: str, value: str, order: str, k: int = 3, out: str = "top",
    segments: Segmentation | None = None,
) -> DataFrame:
    """Add the ``k`` largest values of the key so far, descending, duplicates kept."""
    return running_top(df, value, k, [order], [key], out, segments)


def running_row_count(
    df: DataFrame, order: str, out: str = "n", segments: Segmentation | None = None
) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` across all keys, without one global task."""
    return running(df, [Scan("count", None, out)], [order], (), segments)
