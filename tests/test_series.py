"""Hourly series and level forecasts against plain Python on small made-up readings, and forecast quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.series import DAY, forecast, held_series, typical_levels
from sluice.plans import levels
from tests.conftest import duck_for
from tests.test_stream_layout import write_file

READING = "seq bigint, id string, ts bigint, vc int"


def test_values_hold_until_the_next_one(spark):
    rows = [("a", 3500, 10), ("a", 3700, 20), ("a", 11000, 5), ("b", 14400, 1), ("a", 14400, 9)]
    df = spark.createDataFrame(rows, "id string, ts long, vc int")
    found = held_series(df, "id", "ts", "vc", 3600, F.lit(14400).cast("long")).orderBy("start").collect()
    assert [(r.id, r.start, r.seconds, r.readings) for r in found] == [
        ("a", 0, 100, 1), ("a", 3600, 3600, 1), ("a", 7200, 3600, 0), ("a", 10800, 3600, 1)
    ]
    assert found[1].mean == pytest.approx((100 * 10 + 3500 * 20) / 3600)


def test_silent_steps_are_written_without_sums(spark):
    values = {("a", t): t % 97 - 40 for t in range(100, 40_000, 613)} | {("a", 200_000): 7, ("b", 7200): 3, ("b", 7201): 4}
    latest = 216_000
    expected = {}
    for key in ("a", "b"):
        times = sorted(t for k, t in values if k == key)
        for time, until in zip(times, [*times[1:], latest]):
            for start in range(time - time % 3600, until, 3600):
                seconds = min(until, start + 3600) - max(time, start)
                held, total, readings = expected.get((key, start), (0, 0, 0))
                expected[key, start] = (held + seconds, total + seconds * values[key, time], readings + (time >= start))
    df = spark.createDataFrame([(k, t, v) for (k, t), v in values.items()], "id string, ts long, vc int")
    series = held_series(df, "id", "ts", "vc", 3600, F.lit(latest).cast("long"))
    assert {(r.id, r.start): (r.seconds, round(r.mean * r.seconds), r.readings) for r in series.collect()} == expected
    # Sums over steps written out before would hold every silent hour of every key in memory.
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Generate")[0]


def test_forecast_follows_a_daily_cycle_and_ignores_wild_values(spark):
    def level(ts):
        return round(50 + 20 * math.sin(2 * math.pi * (ts // 3600 % 24) / 24))

    known = [("a", t, 9999 if t % 7000 == 0 else level(t)) for t in range(0, 20 * DAY, 500)] + [("new", 5, 3)]
    model = typical_levels(spark.createDataFrame(known, "id string, ts long, vc int"), "id", "ts", "vc", F.lit(13 * DAY))
    asked = [("a", 20 * DAY + h * 3600) for h in range(24)] + [("new", 20 * DAY), ("unknown", 20 * DAY)]
    found = forecast(spark.createDataFrame(asked, "id string, ts long"), model, "id", "ts").collect()
    assert {r.forecast for r in found if r.id == "new"} == {3.0}
    errors = [abs(r.forecast - level(r.ts)) for r in found if r.id == "a"]
    assert len(found) == 25 and max(errors) < 8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_last_level(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = {r.seq: r for r in levels.sensor_level_forecast(spark, folder).collect()}
    expected = duck_for(folder).execute(
        f"""WITH r AS (SELECT *, ts > (SELECT max(ts) FROM water_readings) - {DAY} AS held FROM water_readings
                       WHERE id IS NOT NULL AND vc IS NOT NULL),
        k AS (SELECT id, arg_max(vc, (ts, seq)) AS last FROM r WHERE NOT held GROUP BY id)
        SELECT seq, last, vc FROM r JOIN k USING (id) WHERE held"""
    ).fetchall()
    assert set(found) == {seq for seq, _, _ in expected}
    assert all(math.isfinite(r.forecast) for r in found.values())
    if scale != "odd":
        mine = sum(abs(r.forecast - r.vc) for r in found.values())
        assert mine <= 0.9 * sum(abs(last - vc) for _, last, vc in expected)


def test_held_out_levels_change_no_forecast(spark, tmp_path):
    forecasts = []
    for n, vc in enumerate((5, 900)):
        rows = [(1, "a", 0, 4), (2, "a", 50, 6), (3, "a", 50, 6), (4, "a", 2 * DAY, vc), (5, "b", 2 * DAY, 1)]
        folder = tmp_path / str(n)
        write_file(folder, "water_readings", READING, rows, 0, 1000)
        forecasts.append([(r.seq, r.forecast) for r in levels.sensor_level_forecast(spark, str(folder)).collect()])
    assert forecasts[0] == forecasts[1] == [(4, 6.0)]
