"""Time-bounded joins of two event streams with the same key.

An equi-join on the key alone followed by a time filter compares every pair of
rows of a key, which is quadratic for a busy key and puts it in one task.
Both joins here put time into the join key instead:

* the window join matches on ``(key, window start)``;
* the interval join cuts time into buckets as wide as the interval, sends each
  right row to its one bucket and each left row to the (at most two) buckets
  its interval touches, matches on ``(key, bucket)`` and keeps pairs inside
  the interval. Every pair is produced exactly once.

Keys match by exact equality, so null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import Scan, Segmentation, running
from sluice.operators.windows import window_start


def window_join(
    left: DataFrame, right: DataFrame, key: str, time: str, size: int,
) -> DataFrame:
    """Pairs of rows with equal ``key`` in the same tumbling window of ``size`` seconds.

    Both inputs are renamed by the caller to distinct columns except ``key``;
    ``time`` is the name of the time column on each side before renaming, and
    the result carries ``_ws`` (the window start in seconds).
    """
    lw = left.withColumn("_ws", window_start(F.col(f"left_{time}"), size))
    rw = right.withColumn("_ws", window_start(F.col(f"right_{time}"), size))
    return lw.join(rw, on=[key, "_ws"], how="inner")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, time: str, lower: int, upper: int,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left + lower <= right <= left + upper`` (seconds).

    Columns must be prefixed ``left_`` and ``right_`` except ``key``.
    """
    width = max(1, upper - lower)
    lt, rt = F.col(f"left_{time}").cast("long"), F.col(f"right_{time}").cast("long")
    lb = left.withColumn(
        "_b",
        F.explode(F.sequence(F.floor((lt + lower) / width), F.floor((lt + upper) / width))),
    )
    rb = right.withColumn("_b", F.floor(rt / width))
    return (
        lb.join(rb, on=[key, "_b"], how="inner")
        .where((rt >= lt + F.lit(lower)) & (rt <= lt + F.lit(upper)))
        .drop("_b")
    )


def _joint_maxima(
    left: DataFrame, right: DataFrame, time: str, order: str, segments: Segmentation | None
) -> DataFrame:
    """Both sides in one arrival order (left first on ties), with ``_ml`` and ``_mr``.

    ``_ml`` (``_mr``) is the greatest ``time`` among earlier left (right)
    rows; ``_side`` is 0 for left rows and 1 for right rows.
    """

    def side(df: DataFrame, tag: int) -> DataFrame:
        t = F.col(time)
        return df.select(
            "*",
            F.lit(tag).alias("_side"),
            (t if tag == 0 else F.lit(None).cast(df.schema[time].dataType)).alias("_lt"),
            (t if tag == 1 else F.lit(None).cast(df.schema[time].dataType)).alias("_rt"),
        )

    both = side(left, 0).unionByName(side(right, 1), allowMissingColumns=True)
    return running(
        both,
        [Scan("max", "_lt", "_ml", inclusive=False), Scan("max", "_rt", "_mr", inclusive=False)],
        [order, "_side"],
        (),
        segments,
    )


def _split(marked: DataFrame, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        marked.where(F.col("_side") == 0).select(*left.columns, "late"),
        marked.where(F.col("_side") == 1).select(*right.columns, "late"),
    )


def late_sides(
    left: DataFrame, right: DataFrame, time: str, order: str, delay: int,
    segments: Segmentation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Mark rows of two streams that arrive behind the joint watermark.

    Both inputs form one arrival order by ``order``, left first on ties. For
    each side, ``m`` is the greatest ``time`` among its earlier rows; a row
    is late once both sides have earlier rows and its time is below
    ``min(m_left, m_right) - delay``. Returns both inputs with a ``late`` flag.
    Inputs carry unprefixed columns here.
    """
    scanned = _joint_maxima(left, right, time, order, segments)
    late = F.coalesce(
        F.col(time) < F.least(F.col("_ml"), F.col("_mr")) - F.lit(delay), F.lit(False)
    ) & F.col("_ml").isNotNull() & F.col("_mr").isNotNull()
    return _split(scanned.withColumn("late", late), left, right)


def closed_window_drops(
    left: DataFrame, right: DataFrame, time: str, order: str, size: int,
    segments: Segmentation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Mark rows whose window the joint watermark has passed (``late`` flag).

    As :func:`late_sides`, but a row is late once both sides have earlier rows
    and ``min(m_left, m_right) >= window end`` (no disorder allowed).
    """
    scanned = _joint_maxima(left, right, time, order, segments)
    end = window_start(F.col(time), size) + F.lit(size)
    late = F.coalesce(F.least(F.col("_ml"), F.col("_mr")) >= end, F.lit(False)) & (
        F.col("_ml").isNotNull() & F.col("_mr").isNotNull()
    )
    return _split(scanned.withColumn("late", late), left, right)
