"""Local times (TIMESTAMP_NTZ) give the same results whatever the session time zone.

The rows are made up for the test; 2024-03-10 02:30 does not exist in
America/Los_Angeles, and the night of 2024-03-09 is an hour short there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.time import format_local_time, local_epoch_seconds, local_hour, parse_local_time
from sluice.operators.intervals import split_at_day_boundary

T = dt.datetime


def _in_zone(spark, zone, fn):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_local_time_functions_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-09 23:59:59",)], "t string")

    def run():
        p = parse_local_time(F.col("t"))
        return [tuple(r) for r in df.select(
            format_local_time(p), format_local_time(local_hour(p)),
            local_epoch_seconds(F.to_timestamp_ntz(F.lit("2024-03-10 04:00:00"))) - local_epoch_seconds(p),
        ).orderBy("t").collect()]

    expected = [("2024-03-09 23:59:59", "2024-03-09 23:00:00", 4 * 3600 + 1),
                ("2024-03-10 02:30:00", "2024-03-10 02:00:00", 5400)]
    assert _in_zone(spark, "UTC", run) == expected
    assert _in_zone(spark, "America/Los_Angeles", run) == expected


def test_day_boundary_cuts_ignore_session_zone(spark):
    df = spark.createDataFrame([(T(2024, 3, 9, 20), T(2024, 3, 12, 9))], "s timestamp_ntz, e timestamp_ntz")

    def run():
        return [(r.s, r.e) for r in split_at_day_boundary(df, "s", "e").orderBy("piece").collect()]

    expected = [(T(2024, 3, 9, 20), T(2024, 3, 10, 8)), (T(2024, 3, 10, 8), T(2024, 3, 11, 8)),
                (T(2024, 3, 11, 8), T(2024, 3, 12, 8)), (T(2024, 3, 12, 8), T(2024, 3, 12, 9))]
    assert _in_zone(spark, "UTC", run) == expected
    assert _in_zone(spark, "America/Los_Angeles", run) == expected


def test_local_time_texts_are_checked_without_a_formatter(spark):
    real = ["0000-01-01 00:00:00", "1582-10-10 00:00:00", "2024-02-29 23:59:59", "9999-12-31 00:00:00"]
    others = [
        "2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60", "2024-1-01 00:00:00", "2024-01-01",
        "2024-01-01T00:00:00", "2024-01-01 00:00:00Z", " 2024-01-01 00:00:00", "2024-01-01 00:00:00\n", "", None,
    ]
    df = spark.createDataFrame([(t,) for t in real + others], "t string")
    parsed = df.select("t", format_local_time(parse_local_time(F.col("t"))).alias("p"))
    assert sorted(tuple(r) for r in parsed.where("p is not null").collect()) == [(t, t) for t in real]
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
