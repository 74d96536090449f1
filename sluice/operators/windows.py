"""Event-time windows: tumbling summaries, sliding value counts, per-window rankings.

Event time is epoch seconds. Windows ``[start, start + size)`` are aligned to
the epoch and computed with integer arithmetic, so they match Spark's
``window()`` and do not depend on the session time zone. A sliding window of
``size`` every ``slide`` puts each row in ``size / slide`` windows; the row is
exploded to exactly those window starts instead of being compared with every
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_to, to_instant


def window_start(seconds: Column, size: int) -> Column:
    return floor_to(seconds, size)


def sliding_starts(seconds: Column, size: int, slide: int) -> Column:
    """Starts of every ``size``-second window, sliding by ``slide``, that holds ``seconds``."""
    last = floor_to(seconds, slide)
    return F.sequence(last - F.lit(size - slide), last, F.lit(slide).cast("long"))


def tumbling_summary(
    df: DataFrame, keys: Sequence[str], time: str, size: int, collect: str | None = None
) -> DataFrame:
    """Row count per key and tumbling window, with the ``collect`` values sorted.

    A window's list is bounded by what one key produces in ``size`` seconds.
    """
    start = window_start(F.col(time), size)
    aggs = [F.count(F.lit(1)).alias("count")]
    if collect:
        aggs.append(F.sort_array(F.collect_list(collect)).alias(f"{collect}s"))
    return (
        df.withColumn("_ws", start)
        .groupBy(*keys, "_ws")
        .agg(*aggs)
        .select(
            *keys,
            to_instant(F.col("_ws")).alias("window_start"),
            to_instant(F.col("_ws") + F.lit(size)).alias("window_end"),
            *[a for a in ["count"] + ([f"{collect}s"] if collect else [])],
        )
    )


def sliding_value_counts(
    df: DataFrame, value: str, time: str, size: int = 10, slide: int = 5,
    out_value: str | None = None,
) -> DataFrame:
    """How often each value occurs in each sliding window: ``window_end, value, count``.

    Null values are left out. The count is a partial aggregate, so a frequent
    value never gathers its rows in one place.
    """
    out_value = out_value or value
    return (
        df.where(F.col(value).isNotNull())
        .select(F.col(value).alias(out_value), F.explode(sliding_starts(F.col(time), size, slide)).alias("_ws"))
        .groupBy("_ws", out_value)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(to_instant(F.col("_ws") + F.lit(size)).alias("window_end"), out_value, "count")
    )


def top_per_window(
    counts: DataFrame, value: str, n: int, by_count: bool = True, window: str = "window_end"
) -> DataFrame:
    """Keep ranks 1..n per window: by count descending then smaller value, or by value.

    ``row_number`` with a ``<= n`` filter lets Spark apply a per-partition
    group limit before the shuffle.
    """
    order = [F.col("count").desc(), F.col(value).asc()] if by_count else [F.col(value).asc()]
    rank = F.row_number().over(Window.partitionBy(window).orderBy(*order))
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n)
        .select(window, "rank", value, "count")
    )


def window_top_n(counts: DataFrame, value: str, n: int = 2) -> DataFrame:
    """The ``n`` most frequent values of each window; ties go to the smaller value."""
    return top_per_window(counts, value, n, by_count=True)


def window_value_histogram(counts: DataFrame, value: str, limit: int = 100) -> DataFrame:
    """The ``limit`` smallest distinct values of each window, ascending, with counts."""
    return top_per_window(counts, value, limit, by_count=False)


def level_stats(df: DataFrame, keys: Sequence[str], time: str, size: int, value: str) -> DataFrame:
    """Count, min, max and mean of ``value`` per key and tumbling window of ``size`` seconds."""
    return (
        df.withColumn("_ws", window_start(F.col(time), size))
        .groupBy(*keys, "_ws")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(value).alias(f"min_{value}"),
            F.max(value).alias(f"max_{value}"),
            F.avg(value).alias(f"avg_{value}"),
        )
        .withColumn("window_start", to_instant(F.col("_ws")))
        .drop("_ws")
    )


def silences(df: DataFrame, key: str, time: str, gap: int, latest: Column) -> DataFrame:
    """Stretches of more than ``gap`` seconds between neighbouring rows of a ``key``.

    Returns ``key``, ``last_ts``, ``next_ts`` and ``seconds``. A key whose last row is more
    than ``gap`` before ``latest`` gives one more row with a null ``next_ts``. Rows without
    ``key`` are left out; order and repeats don't matter.

    Rows in one ``gap``-wide bucket of time are never too far apart, so the first and last
    time of each bucket say all. They come from a partial aggregate, and the busiest key
    has one row for each bucket left to compare.
    """
    spans = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, floor_to(F.col(time), gap).alias("_bucket"))
        .agg(F.min(time).alias("_first"), F.max(time).alias("last_ts"))
    )
    in_time = Window.partitionBy(key).orderBy("_bucket")
    found = spans.select(key, "last_ts", F.lead("_first").over(in_time).alias("next_ts"))
    seconds = F.coalesce("next_ts", latest) - F.col("last_ts")
    return found.withColumn("seconds", seconds).where(F.col("seconds") > gap)
