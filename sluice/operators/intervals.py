"""Status intervals and periods, cutting intervals at a daily boundary, and their overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import local_epoch_seconds
from sluice.operators.scan import Scan, Segmentation, running


def status_intervals(
    df: DataFrame,
    key: str,
    status: str,
    time: str,
    order: str,
    segments: Segmentation | None = None,
    start: str = "start_time",
    end: str = "end_time",
    opening_status: str = "Status",
) -> DataFrame:
    """Pair each message with the previous message of the same ``key`` in ``order``.

    Every message after a key's first closes the interval opened by the
    message before it: ``opening_status`` is that message's status, ``start``
    its time and ``end`` this message's own time. Equal statuses are not
    merged, out-of-order times give ``start > end``, and the key's last
    interval stays open and yields nothing. The closing row keeps all its
    other columns. ``status`` and ``time`` must be non-null.
    """
    scanned = running(
        df,
        [Scan("prev", status, "_open_status"), Scan("prev", time, "_open_time")],
        order=[order],
        keys=[key],
        segments=segments,
    )
    return (
        scanned.where(F.col("_open_time").isNotNull())
        .withColumn(opening_status, F.col("_open_status"))
        .withColumn(start, F.col("_open_time"))
        .withColumn(end, F.col(time))
        .drop("_open_status", "_open_time")
    )


def day_boundary_cuts(start: Column, end: Column, at_seconds: int) -> Column:
    """The daily boundaries ``date + at`` lying strictly between ``start`` and ``end``.

    Both are TIMESTAMP_NTZ. Reversed or zero-length intervals have none.
    """
    at = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(at_seconds))
    same_day = start.cast("date").cast("timestamp_ntz") + at
    first = F.when(same_day > start, same_day).otherwise(same_day + F.expr("INTERVAL 1 DAY"))
    return F.when(
        first < end,
        F.filter(F.sequence(first, end, F.expr("INTERVAL 1 DAY")), lambda x: x < end),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))


def split_at_day_boundary(
    df: DataFrame,
    start: str,
    end: str,
    at_seconds: int = 8 * 3600,
    cut_when: Column | None = None,
    piece: str = "piece",
) -> DataFrame:
    """Cut each ``[start, end]`` at every daily boundary strictly inside it.

    Each input row becomes one row per piece, in time order, with ``start``
    and ``end`` replaced by the piece's bounds and ``piece`` its 0-based index.
    Touching a boundary does not cut, and an interval always yields at least
    one piece. Rows where ``cut_when`` is false are kept whole.
    """
    s, e = F.col(start), F.col(end)
    cuts = day_boundary_cuts(s, e, at_seconds)
    if cut_when is not None:
        cuts = F.when(cut_when, cuts).otherwise(F.array().cast("array<timestamp_ntz>"))
    others = [c for c in df.columns if c not in (start, end)]
    points = df.withColumn("_pts", F.concat(F.array(s), cuts, F.array(e)))
    n = F.size("_pts") - 1
    pieces = F.arrays_zip(
        F.slice("_pts", F.lit(1), n).alias("s"), F.slice("_pts", F.lit(2), n).alias("e")
    )
    return points.select(*others, F.posexplode(pieces).alias(piece, "_p")).select(
        *others,
        F.col(piece).cast("int").alias(piece),
        F.col("_p.s").alias(start),
        F.col("_p.e").alias(end),
    )


def status_periods(
    df: DataFrame,
    key: str,
    status: str,
    time: str,
    order: str,
    segments: Segmentation | None = None,
    start: str = "start_time",
    end: str = "end_time",
) -> DataFrame:
    """Merge runs of equal ``status`` into periods that neither overlap nor leave gaps.

    Rows of a ``key`` follow the integral column ``order``, in which no value repeats.
    A period lasts from the ``time`` of its first row (``start``) to that of the next
    period (``end``), which is null for the last. Returns ``key``, ``order``, ``status``
    and both times. Rows without ``key`` are dropped; ``status`` must not be null.
    """
    rows = df.select(key, order, status, F.col(time).alias(start))
    seen = running(rows, [Scan("prev", status, "_before")], [order], [key], segments)
    changes = seen.where(F.col("_before").isNull() | (F.col("_before") != F.col(status))).drop("_before")
    return running(changes, [Scan("next", start, end)], [order], [key], segments)


def peak_overlap(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The greatest number of intervals of each group that hold the same moment.

    Intervals reach from ``start`` up to, not including, ``end``, both TIMESTAMP_NTZ in
    whole seconds. Returns ``keys``, ``peak``, ``peak_start`` (the first moment with that
    many) and ``peak_seconds`` (how long there were that many in all). Groups of empty
    intervals are left out.

    Starts and ends are first added up by moment, so a group is never larger than the
    seconds it spans, however many intervals it has.
    """
    edges = F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")),
    )
    moments = (
        df.select(*keys, F.explode(edges).alias("edge"))
        .groupBy(*keys, F.col("edge.at").alias("at"))
        .agg(F.sum("edge.change").alias("change"))
    )
    in_time = Window.partitionBy(*keys).orderBy("at")
    seconds = local_epoch_seconds(F.lead("at").over(in_time)) - local_epoch_seconds(F.col("at"))
    levels = moments.select(
        *keys, "at", F.sum("change").over(in_time).alias("level"), seconds.alias("seconds")
    )
    by_level = levels.groupBy(*keys, "level").agg(F.min("at").alias("first"), F.sum("seconds").alias("seconds"))
    peak = by_level.groupBy(*keys).agg(F.max(F.struct("level", "first", "seconds")).alias("peak"))
    return peak.where("peak.level > 0").select(
        *keys,
        F.col("peak.level").alias("peak"),
        F.col("peak.first").alias("peak_start"),
        F.col("peak.seconds").alias("peak_seconds"),
    )
