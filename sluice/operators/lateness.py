"""Watermarks over an arrival order: dropping, re-firing and diverting late rows.

A streaming engine advances its watermark as rows arrive: after a row, the
watermark is the greatest event time seen so far minus the allowed delay. This
module evaluates the same rule over a table whose arrival order is a column,
which makes the outcome exact and repeatable. ``before`` is the greatest event
time among rows that arrived earlier, across all keys; it is an unkeyed prefix
maximum computed with the segmented scan, so no single task sees all rows.

For a window ending at ``end`` (event time, seconds) and a row arriving when
the greatest earlier time is ``before``:

* the window has fired once ``before >= end + delay``;
* the window is closed once ``before >= end + delay + lateness``.

A row of a closed window is ``late``; a row of a fired but open window is a
``refire``; any other row is ``on_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import to_instant
from sluice.operators.scan import Scan, Segmentation, running
from sluice.operators.windows import window_start

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def with_prior_max(
    df: DataFrame, time: str, order: str, out: str = "before",
    segments: Segmentation | None = None,
) -> DataFrame:
    """Add the greatest ``time`` among rows earlier in ``order``, all keys together.

    The first row gets null.
    """
    return running(df, [Scan("max", time, out, inclusive=False)], [order], (), segments)


def window_closed(before: Column, end: Column, delay: int) -> Column:
    """True when a watermark ``delay`` seconds behind ``before`` has passed ``end``."""
    return F.coalesce(before >= end + F.lit(delay), F.lit(False))


def classify(
    df: DataFrame, time: str, order: str, size: int, delay: int, lateness: int,
    segments: Segmentation | None = None,
) -> DataFrame:
    """Add ``_ws`` (the tumbling window start, seconds) and ``class`` to every row."""
    d = with_prior_max(df, time, order, "_before", segments).withColumn(
        "_ws", window_start(F.col(time), size)
    )
    end = F.col("_ws") + F.lit(size)
    cls = (
        F.when(window_closed(F.col("_before"), end, delay + lateness), F.lit(LATE))
        .when(window_closed(F.col("_before"), end, delay), F.lit(REFIRE))
        .otherwise(F.lit(ON_TIME))
    )
    return d.withColumn("class", cls).drop("_before")


def watermarked_windows(
    df: DataFrame, key: str, time: str, order: str, size: int, delay: int,
    segments: Segmentation | None = None,
) -> DataFrame:
    """Counts per key and tumbling window under a watermark ``delay`` seconds behind.

    A row whose window the watermark has already passed is dropped; then rows
    with a null key are left out. All windows are emitted, as at end of input.
    """
    d = with_prior_max(df, time, order, "_before", segments).withColumn(
        "_ws", window_start(F.col(time), size)
    )
    kept = d.where(~window_closed(F.col("_before"), F.col("_ws") + F.lit(size), delay))
    return (
        kept.where(F.col(key).isNotNull())
        .groupBy(key, "_ws")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            key,
            to_instant(F.col("_ws")).alias("window_start"),
            to_instant(F.col("_ws") + F.lit(size)).alias("window_end"),
            "count",
        )
    )


def firings(classified: DataFrame, key: str, order: str, size: int) -> DataFrame:
    """Window firings under allowed lateness, one row per firing.

    Per key and window: if it has on-time rows, firing 1 counts them; each
    re-firing row, in arrival order, then adds a firing that counts all
    on-time and re-firing rows so far. Late rows join no window.
    """
    kept = classified.where((F.col("class") != LATE) & F.col(key).isNotNull())
    on_time = kept.groupBy(key, "_ws").agg(
        F.count_if(F.col("class") == ON_TIME).alias("_base")
    )
    first = on_time.where(F.col("_base") > 0).select(
        key, "_ws", F.lit(1).alias("firing"), F.col("_base").alias("count")
    )
    refires = kept.where(F.col("class") == REFIRE).select(key, "_ws", order)
    j = F.row_number().over(Window.partitionBy(key, "_ws").orderBy(order))
    later = (
        refires.join(on_time, on=[key, "_ws"], how="inner")
        .withColumn("_j", j)
        .select(
            key,
            "_ws",
            (F.col("_j") + F.when(F.col("_base") > 0, 1).otherwise(0)).alias("firing"),
            (F.col("_base") + F.col("_j")).alias("count"),
        )
    )
    return (
        first.unionByName(later)
        .select(
            key,
            to_instant(F.col("_ws")).alias("window_start"),
            to_instant(F.col("_ws") + F.lit(size)).alias("window_end"),
            F.col("firing").cast("int").alias("firing"),
            F.col("count").cast("long").alias("count"),
        )
    )
