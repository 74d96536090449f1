"""Jobs that turn water-level readings into hourly series and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import to_instant
from sluice.operators.series import DAY, forecast, held_series, typical_levels
from sluice.plans.readings import readings

RECENT_DAYS = 7


def _complete(rows: DataFrame) -> DataFrame:
    return rows.where("id is not null and vc is not null").select("seq", "id", "ts", "vc")


def sensor_level_series(spark: SparkSession, folder: str) -> DataFrame:
    """A gapless hourly level series per sensor, for charts and for comparing sensors.

    A level holds until the sensor's next reading, so hours without readings have rows
    too; the last one holds until the latest time of the whole table. Of readings of one
    sensor and time the one that arrived last counts.
    """
    rows = readings(spark, folder)
    single = _complete(rows).groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    latest = rows.agg(F.max("ts")).scalar()
    series = held_series(single, "id", "ts", "vc", 3600, latest)
    return series.select(
        "id", to_instant(F.col("start")).alias("hour"), "seconds", F.col("mean").alias("level"), "readings"
    )


def sensor_level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the last day of the table, learned from all earlier readings, beside what came.

    Readings of sensors that are new on that day have no forecast and are left out.
    """
    rows = readings(spark, folder)
    latest = rows.agg(F.max("ts")).scalar()
    known = _complete(rows).where(F.col("ts") <= latest - DAY)
    levels = typical_levels(known, "id", "ts", "vc", recent_from=latest - (1 + RECENT_DAYS) * DAY)
    return forecast(_complete(rows).where(F.col("ts") > latest - DAY), levels, "id", "ts")


# DuckDB statement of the hourly series, for tests.
SENSOR_LEVEL_SERIES_SQL = """
WITH single AS (
  SELECT id, ts, arg_max(vc, seq) AS vc FROM water_readings WHERE id IS NOT NULL AND vc IS NOT NULL GROUP BY ALL),
held AS (
  SELECT *, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), (SELECT max(ts) FROM water_readings)) AS until
  FROM single),
pieces AS (
  SELECT *, unnest(generate_series(ts - ts % 3600, greatest(until, ts), 3600)) AS h FROM held)
SELECT id, to_timestamp(h) AS hour, CAST(sum(least(until, h + 3600) - greatest(ts, h)) AS BIGINT) AS seconds,
       sum((least(until, h + 3600) - greatest(ts, h)) * vc) / sum(least(until, h + 3600) - greatest(ts, h)) AS level,
       count_if(ts >= h) AS readings
FROM pieces GROUP BY id, h HAVING sum(least(until, h + 3600) - greatest(ts, h)) > 0
"""
