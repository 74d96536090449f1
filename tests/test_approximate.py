"""Approximate reading reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import os

import pytest

from sluice.plans import readings
from tests.compare import canon
from tests.conftest import duck_for

DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_reports(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck_for(folder)

    exact = dict(con.execute(
        "SELECT to_timestamp(ts - ts % 3600) AS h, count(DISTINCT id) FROM water_readings "
        "WHERE id IS NOT NULL GROUP BY h").fetchall())
    exact = {canon(k): v for k, v in exact.items()}
    got = {canon(r.hour): r.sensors for r in readings.approx_distinct_sensors_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())

    values = {}
    for id_, day, vs in con.execute(
        f"SELECT id, {DAY} AS d, list(vc ORDER BY vc) FROM water_readings "
        "WHERE id IS NOT NULL AND vc IS NOT NULL GROUP BY ALL").fetchall():
        values[(id_, canon(day))] = vs
    rows = readings.approx_level_quantiles_daily(spark, folder).collect()
    assert {(r.id, canon(r.day)) for r in rows} == set(values)
    for r in rows:
        vs = values[(r.id, canon(r.day))]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert any(vs[i - 1] == v and abs(i - q * n) <= 0.01 * n + 1 for i in range(1, n + 1))

    counts = con.execute(
        f"SELECT d, vc, c, sum(c) OVER (PARTITION BY d) AS n FROM (SELECT {DAY} AS d, vc, count(*) AS c "
        "FROM water_readings WHERE vc IS NOT NULL GROUP BY ALL)").fetchall()
    got = {(canon(r.day), r.vc): r.est_count for r in readings.approx_top_levels(spark, folder).collect()}
    for d, vc, c, n in counts:
        k = (canon(d), vc)
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= 0.001 * n
