"""Event-time window counts on a stream with Spark's own watermark.

``withWatermark`` keeps window state until the watermark (the greatest event
time seen, minus ``delay``) passes the window end, emits the window in append
mode and drops later rows for it. The watermark moves once per micro-batch
and is the maximum over input partitions, so a silent partition never holds
windows open. Where the exact per-row rule is needed, use the batch operators
in :mod:`sluice.operators.lateness` or the carried watermark of
:mod:`sluice.streaming.watermarked`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(
    stream: DataFrame, key: str, time: str, size: int = 10, delay: int = 0, lateness: int = 0,
) -> DataFrame:
    """Counts per ``key`` and tumbling window of ``size`` seconds over epoch-second ``time``.

    With ``lateness`` the state is kept ``delay + lateness`` seconds, so the
    query is meant for update mode: a window re-emits its count for each
    straggler that arrives before it closes.
    """
    return (
        stream.where(F.col(key).isNotNull())
        .withColumn("_event_time", F.timestamp_seconds(F.col(time)))
        .withWatermark("_event_time", f"{delay + lateness} seconds")
        .groupBy(key, F.window("_event_time", f"{size} seconds"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    )
