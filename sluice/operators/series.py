"""Gapless series from irregular values, and forecasts of coming values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_to

DAY = 86400


def held_series(df: DataFrame, key: str, time: str, value: str, step: int, latest: Column) -> DataFrame:
    """The mean ``value`` of every ``step`` seconds, each value holding until the next one.

    ``time`` (epoch seconds) must not repeat within a ``key``, and ``value`` is an integer.
    The last value of a key holds until ``latest``. Returns ``key``, ``start`` (epoch
    seconds), ``seconds`` (how long values hold within the step), ``mean`` (weighted by
    those seconds) and ``readings`` (values that came in the step). Steps in which nothing
    holds are left out; silent ones in between are not.

    Values are added up within their step first, so a busy key is no larger than its steps
    when its values are carried on. Silent steps are written out last, as they need no sum.
    """
    known = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    within = Window.partitionBy(key, "start").orderBy(time)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = known.select(key, time, value, floor_to(F.col(time), step).alias("start")).withColumn(
        "_next", F.lead(time).over(within)
    )
    # The last value of a step has the totals of all, and holds on beyond the step.
    busy = values.select(
        key, "start", time, value, "_next",
        F.min(time).over(so_far).alias("_first"),
        F.sum((F.col("_next") - F.col(time)) * F.col(value)).over(so_far).alias("_total"),
        F.count("*").over(so_far).alias("_readings"),
    ).where("_next is null")

    by_key = Window.partitionBy(key).orderBy("start")
    carried = busy.select(
        key, F.col("start").alias("_busy"), time, value, "_first", "_total", "_readings",
        F.lag(value).over(by_key).alias("_before"),
        F.coalesce(F.lead("start").over(by_key), latest).alias("_until"),
    )
    last = floor_to(F.greatest(F.col("_until") - 1, F.col(time)), step)
    steps = carried.select("*", F.explode(F.sequence("_busy", last, F.lit(step).cast("long"))).alias("start"))

    own = F.col("start") == F.col("_busy")
    end = F.least("_until", F.col("start") + step)
    begin = F.when(own & F.col("_before").isNull(), F.col("_first")).otherwise(F.col("start"))
    earlier = F.coalesce((F.col("_first") - F.col("start")) * F.col("_before"), F.lit(0)) + F.coalesce("_total", F.lit(0))
    total = F.when(own, earlier + (end - F.col(time)) * F.col(value)).otherwise((end - F.col("start")) * F.col(value))
    return steps.select(
        key, "start", (end - begin).alias("seconds"), total.alias("_total"),
        F.when(own, F.col("_readings")).otherwise(0).alias("readings"),
    ).where("seconds > 0").select(
        key, "start", "seconds", (F.col("_total") / F.col("seconds")).alias("mean"), "readings"
    )


def typical_levels(
    known: DataFrame, key: str, time: str, value: str, recent_from: Column, support: int = 50
) -> DataFrame:
    """What each ``key`` normally reads: ``level``, and ``by_hour``, how hours of the day depart from it.

    The level is the median, which single wild values don't move. The median of the values
    from ``recent_from`` on and those of each hour of the day (UTC) pull it towards
    themselves by n / (n + ``support``) for n values, so a few values change little and a
    lasting shift or a daily cycle comes through.

    Values are counted before anything is sorted, so a busy key is no larger than its
    distinct values in each hour of the day.
    """
    hour = F.floor(F.pmod(F.col(time), F.lit(DAY)) / 3600).cast("int")
    counts = known.groupBy(key, hour.alias("hour"), value).agg(
        F.count("*").alias("n"), F.count_if(F.col(time) >= recent_from).alias("recent")
    )

    def pull(n: Column) -> Column:
        return n / (n + support)

    def median(n: str) -> Column:
        return F.percentile(value, F.lit(0.5), F.col(n))

    overall = counts.groupBy(key).agg(
        median("n").alias("all"), median("recent").alias("late"), F.sum("recent").alias("recent")
    )
    hours = counts.groupBy(key, "hour").agg(median("n").alias("median"), F.sum("n").alias("n"))
    cycles = hours.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("median", "n")))).alias("hours"))
    shift = (F.coalesce("late", "all") - F.col("all")) * pull(F.col("recent"))
    return overall.join(cycles, key).select(
        key,
        (F.col("all") + shift).alias("level"),
        F.transform_values("hours", lambda _, h: (h["median"] - F.col("all")) * pull(h["n"])).alias("by_hour"),
    )


def forecast(asked: DataFrame, levels: DataFrame, key: str, time: str, out: str = "forecast") -> DataFrame:
    """``asked`` with the value that :func:`typical_levels` expect of its ``key`` and ``time``.

    Rows whose key has no level are dropped.
    """
    hour = F.floor(F.pmod(F.col(time), F.lit(DAY)) / 3600).cast("int")
    departure = F.coalesce(F.try_element_at("by_hour", hour), F.lit(0.0))
    return asked.join(levels, key).select(*asked.columns, (F.col("level") + departure).alias(out))
