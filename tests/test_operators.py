"""Operators on small inputs built here, with exact expected results.

All rows are made up for the tests. Several cover edge cases on purpose:
boundaries touched but not crossed, reversed intervals, equal values, nulls,
malformed text and JSON.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sluice.operators import joins as J
from sluice.operators import lateness as L
from sluice.operators import running as R
from sluice.operators import windows as W
from sluice.operators.asof import join_latest
from sluice.operators.intervals import peak_overlap, split_at_day_boundary, status_intervals
from sluice.operators.messages import (
    body_members,
    parse_status_messages,
    parse_telemetry_messages,
    rewrite_json,
    unpivot_metrics,
)
from sluice.operators.scan import Scan, running
from sluice.operators.words import tokenize

T = dt.datetime


@pytest.mark.parametrize(
    "start,end,pieces",
    [
        (T(2024, 4, 19, 10, 41, 19), T(2024, 4, 30, 10, 41, 19), 12),
        (T(2024, 4, 19, 7), T(2024, 4, 19, 9), 2),
        (T(2024, 4, 19, 8), T(2024, 4, 20, 8), 1),
        (T(2024, 4, 19, 23), T(2024, 4, 20, 8, 0, 1), 2),
        (T(2024, 4, 19, 9), T(2024, 4, 19, 9), 1),
        (T(2024, 4, 21, 9), T(2024, 4, 19, 7), 1),
    ],
)
def test_split_at_day_boundary(spark, start, end, pieces):
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    out = split_at_day_boundary(df, "s", "e").orderBy("piece").collect()
    assert len(out) == pieces
    assert out[0].s == start and out[-1].e == end
    for a, b in zip(out, out[1:]):
        assert a.e == b.s and a.e.time() == dt.time(8)
    for r in out:
        assert not any(
            r.s < T(d.year, d.month, d.day, 8) < r.e
            for d in [r.s + dt.timedelta(days=i) for i in range(-1, 2)]
        )


READINGS_B1 = [("s1", 1, 5), ("s1", 2, 20), ("s1", 3, 10), ("s1", 4, 20), ("s1", 5, 1), ("s2", 6, 11)]


@pytest.fixture
def b1(spark):
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(READINGS_B1)], "seq long, id string, ts long, vc int"
    )


@pytest.mark.parametrize("per_segment", [None, 1, 2])
def test_running_state(spark, b1, per_segment):
    if per_segment:
        spark.conf.set("sluice.scan.rowsPerSegment", str(per_segment))
    try:
        sums = {r.seq: r.sum for r in R.running_sum(b1, "id", "vc", "seq").collect()}
        avgs = {r.seq: r.avg for r in R.running_avg(b1, "id", "vc", "seq").collect()}
        counts = {r.seq: r.n for r in R.running_row_count(b1, "seq").collect()}
        tops = {r.seq: list(r.top) for r in R.running_top_k(b1, "id", "vc", "seq", 3).collect()}
        jumps = {(r.current, r.previous) for r in R.detect_jumps(b1, "id", "vc", "seq").collect()}
        first = {r.seq: r.vc for r in R.keyed_reduce(b1, "id", "vc", "seq").collect()}
    finally:
        spark.conf.unset("sluice.scan.rowsPerSegment")
    assert sums == {1: 5, 2: 25, 3: 35, 4: 55, 5: 56, 6: 11}
    assert avgs == pytest.approx({1: 5.0, 2: 12.5, 3: 35 / 3, 4: 13.75, 5: 11.2, 6: 11.0})
    assert counts == {i: i for i in range(1, 7)}
    assert tops == {1: [5], 2: [20, 5], 3: [20, 10, 5], 4: [20, 20, 10], 5: [20, 20, 10], 6: [11]}
    assert jumps == {(20, 5), (1, 20), (11, 0)}
    assert first == {1: 5, 2: 5, 3: 5, 4: 5, 5: 5, 6: 11}


def test_keyed_reduce_keeps_first_level_with_latest_ts(spark):
    df = spark.createDataFrame(
        [(1, "s1", 1, 1), (2, "s1", 5, 5), (3, "s2", 2, 2), (4, "s3", 3, 3)],
        "seq long, id string, ts long, vc int",
    )
    out = sorted(tuple(r) for r in R.keyed_reduce(df, "id", "vc", "seq").select("id", "ts", "vc").collect())
    assert out == [("s1", 1, 1), ("s1", 5, 1), ("s2", 2, 2), ("s3", 3, 3)]


def test_prev_scan_across_segments_keeps_null_values(spark):
    df = spark.createDataFrame(
        [(1, "k", 1), (2, "k", None), (3, "k", 3), (4, "k", 4)], "seq long, k string, v int"
    )
    out = running(df, [Scan("prev", "v", "p")], ["seq"], ["k"], rows_per_segment=1)
    assert {r.seq: r.p for r in out.collect()} == {1: None, 2: 1, 3: None, 4: 3}


def test_sliding_windows_top_n_and_histogram(spark):
    df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 8), (6, 9), (7, 9), (8, 9)], "ts long, vc int"
    )
    counts = W.sliding_value_counts(df, "vc", "ts", 10, 5)

    def by_window(out):
        res = {}
        for r in out.orderBy("window_end", "rank").collect():
            end = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) if r.window_end.tzinfo is None else int(r.window_end.timestamp())
            res.setdefault(end, []).append((r.vc, r["count"]))
        return res

    assert by_window(W.window_top_n(counts, "vc", 2)) == {5: [(7, 2), (8, 1)], 10: [(9, 3), (7, 2)], 15: [(9, 3)]}
    assert by_window(W.window_value_histogram(counts, "vc", 100)) == {
        5: [(7, 2), (8, 1)], 10: [(7, 2), (8, 1), (9, 3)], 15: [(9, 3)]
    }


def test_lateness_classes_and_firings(spark):
    ts = [1, 5, 13, 6, 15, 7, 16, 8]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(ts)], "seq long, id string, ts long")
    c = L.classify(df, "ts", "seq", 10, 3, 2)
    classes = {r.ts: r["class"] for r in c.collect()}
    assert classes == {1: "on_time", 5: "on_time", 13: "on_time", 6: "refire", 15: "on_time",
                       7: "late", 16: "on_time", 8: "late"}
    fires = [(r.firing, r["count"]) for r in L.firings(c, "id", "seq", 10).where(F.col("firing") > 0)
             .orderBy("window_start", "firing").collect()]
    assert fires[:2] == [(1, 2), (2, 3)]


def _pairs(df):
    return sorted((r.left_ts, r.right_ts) for r in df.collect())


def test_join_boundaries(spark):
    left = spark.createDataFrame([(1, "a", 4)], "left_seq long, key string, left_ts int")
    right = spark.createDataFrame(
        [(i, "a", t) for i, t in enumerate([0, 2, 5, 6, 7])] + [(9, None, 4)],
        "right_seq long, key string, right_ts int",
    )
    assert _pairs(J.window_join(left, right, "key", "ts", 5)) == [(4, 0), (4, 2)]
    assert _pairs(J.interval_join(left, right, "key", "ts", -2, 2)) == [(4, 2), (4, 5), (4, 6)]


def test_interval_join_with_late_rows(spark):
    order = [("l", 10), ("r", 10), ("l", 7), ("r", 8), ("l", 6), ("r", 5)]
    left = spark.createDataFrame([(i, "k", t) for i, (s, t) in enumerate(order) if s == "l"], "seq long, key string, ts int")
    right = spark.createDataFrame([(i, "k", t) for i, (s, t) in enumerate(order) if s == "r"], "seq long, key string, ts int")
    lm, rm = J.late_sides(left, right, "ts", "seq", 3)
    assert sorted(r.ts for r in lm.where("late").collect()) == [6]
    assert sorted(r.ts for r in rm.where("late").collect()) == [5]
    lp = lm.where(~F.col("late")).select(F.col("seq").alias("left_seq"), "key", F.col("ts").alias("left_ts"))
    rp = rm.where(~F.col("late")).select(F.col("seq").alias("right_seq"), "key", F.col("ts").alias("right_ts"))
    assert _pairs(J.interval_join(lp, rp, "key", "ts", -2, 2)) == [(7, 8), (10, 8), (10, 10)]


STATUS_B5 = [
    '{"EqpID":"E1","Puttime":"2024-04-19 07:00:00","Line":1,"Data":{"EqpStatus":"RUN"}}',
    '{"EqpID":"E2","Puttime":"2024-04-19 07:30:00","Line":9,"Data":{"EqpStatus":"DOWN"}}',
    '{"EqpID":"E1","Puttime":"2024-04-19 09:00:00","Line":2,"Data":{"EqpStatus":"IDLE"}}',
    '{"EqpID":"E1","Puttime":"2024-04-19 10:00:00","Line":3,"Data":{"EqpStatus":"IDLE"}}',
    '{"EqpID":"E1","Puttime":"2024-02-30 10:00:00","Data":{"EqpStatus":"RUN"}}',
    '{"EqpID":1,"Puttime":"2024-04-19 10:00:00","Data":{"EqpStatus":"RUN"}}',
    '{"EqpID":"E3","Puttime":"2024-04-19T10:00:00","Data":{"EqpStatus":"RUN"}}',
    '{"EqpID":"E3","Puttime":"2024-04-19 10:00:00","Data":"RUN"}',
    '{"EqpID":"E3","Puttime":"2024-04-19 10:00:00","Data":{"EqpStatus":null}}',
    '{"EqpID":"E3","Puttime":"2024-04-19 10:00:00\r","Data":{"EqpStatus":"RUN"}}',
    '{"EqpID":"E3"',
    None,
]


def test_status_messages_to_cut_intervals(spark):
    msgs = spark.createDataFrame(list(enumerate(STATUS_B5)), "msg_offset long, value string")
    parsed = parse_status_messages(msgs)
    assert sorted(r.msg_offset for r in parsed.where(~F.col("valid")).collect()) == list(range(4, 12))
    iv = status_intervals(parsed.where("valid"), "EqpID", "EqpStatus", "put_time", "msg_offset")
    pieces = split_at_day_boundary(iv, "start_time", "end_time")
    out = pieces.select(
        "EqpID", "Status", "start_time", "end_time",
        rewrite_json(body_members(F.col("value")), ["Data", "Puttime"], {"Status": F.col("Status")}).alias("v"),
    ).orderBy("start_time").collect()
    assert [(r.EqpID, r.Status, r.start_time.hour, r.end_time.hour, json.loads(r.v)["Line"]) for r in out] == [
        ("E1", "RUN", 7, 8, 2), ("E1", "RUN", 8, 9, 2), ("E1", "IDLE", 9, 10, 3)
    ]
    assert "Data" not in json.loads(out[0].v) and "Puttime" not in json.loads(out[0].v)


def test_telemetry_unpivot_and_validity(spark):
    rows = [
        '{"EqpLetter":"A","EqpID":"E1","EqpBlk":"B1","EqpModel":"M1","Puttime":"2024-04-19 07:00:00",'
        '"Data":{"temp":21.5,"ok":true,"lot":"L7","n":32.50,"e":6.345e+01,"o":{"x":[1,2]}}}',
        '{"EqpLetter":"A","EqpID":"E2","EqpBlk":"B1","EqpModel":"M1","Puttime":"2024-04-19 07:00:01","Data":{}}',
        '{"EqpLetter":"A","EqpID":"E3","EqpBlk":"B1","EqpModel":"M1","Puttime":1713510000,"Data":{"a":1}}',
        '{"EqpLetter":"A","EqpID":"E4","EqpBlk":"B1","EqpModel":"M1","Puttime":"x","Data":{"a":null}}',
        '{"EqpLetter":null,"EqpID":"E5","EqpBlk":"B1","EqpModel":"M1","Puttime":"x","Data":{"a":1}}',
        '{"EqpID":"E6","EqpBlk":"B1","EqpModel":"M1","Puttime":"x","Data":{"a":1}}',
        '{"EqpLetter":"A","EqpID":"E7","EqpBlk":"B1","EqpModel":"M1","Puttime":"x","Data":"a"}',
        "not json",
    ]
    msgs = spark.createDataFrame(list(enumerate(rows)), "msg_offset long, value string")
    parsed = parse_telemetry_messages(msgs)
    assert sorted(r.msg_offset for r in parsed.where("valid").collect()) == [0, 1, 2]
    out = {(r.EqpID, r.Col): r.Value for r in unpivot_metrics(parsed.where("valid")).collect()}
    assert out[("E1", "temp")] == "21.5" and out[("E1", "ok")] == "true" and out[("E1", "lot")] == "L7"
    assert float(out[("E1", "n")]) == 32.5 and float(out[("E1", "e")]) == 63.45
    assert json.loads(out[("E1", "o")]) == {"x": [1, 2]}
    assert ("E3", "a") in out and not any(k[0] == "E2" for k in out)
    assert parsed.where(F.col("EqpID") == "E3").first().Puttime == "1713510000"


def test_tokenizer_follows_java_split(spark):
    lines = ["a  b  ", " a", "", "  ", "x\ty", "Ok ok"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    toks = {}
    for r in tokenize(df, keep=("line_id",)).collect():
        toks.setdefault(r.line_id, []).append((r.pos, r.word))
    got = {k: [w for _, w in sorted(v)] for k, v in toks.items()}
    assert got == {0: ["a", "", "b"], 1: ["", "a"], 2: [""], 4: ["x\ty"], 5: ["Ok", "ok"]}


def test_segments_resist_outlying_order_values(spark):
    from sluice.operators.scan import segment

    rows = [(i, f"k{i % 3}", i % 7) for i in range(1, 1001)] + [(10**15, "k0", 5)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    seg = segment(df, "seq", rows_per_segment=100)
    sizes = [r["count"] for r in df.groupBy(seg.of().alias("s")).count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 150
    out = {r.seq: r.total for r in running(df, [Scan("sum", "v", "total")], ["seq"], ["k"], seg).collect()}
    expected, acc = {}, {}
    for s, k, v in sorted(rows):
        acc[k] = acc.get(k, 0) + v
        expected[s] = acc[k]
    assert out == expected


@pytest.mark.parametrize("rows_per_segment", [1, 3, 1000])
def test_scan_of_next_and_last_values(spark, rows_per_segment):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 3, None), ("a", 9, None), ("a", 10, 7), ("b", 4, None), (None, 5, 1)]
    df = spark.createDataFrame(rows, "k string, t long, v int")
    out = running(df, [Scan("next", "t", "after"), Scan("last", "v", "seen")], ["t"], ["k"], rows_per_segment=rows_per_segment)
    assert sorted((r.k, r.t, r.after, r.seen) for r in out.collect()) == [
        ("a", 1, 2, None), ("a", 2, 3, 5), ("a", 3, 9, 5), ("a", 9, 10, 5), ("a", 10, None, 7), ("b", 4, None, None)
    ]


@pytest.mark.parametrize("rows_per_segment", [1, 1000])
def test_join_latest_takes_the_latest_row_of_any_age(spark, rows_per_segment):
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 500), (3, "a", 4), (4, "b", 9), (5, None, 9)], "n int, k string, t long")
    right = spark.createDataFrame([("a", 5, 1, "old"), ("a", 5, 2, "new"), ("a", 6, 0, None), ("c", 1, 1, "c")], "k string, t long, o int, v string")
    spark.conf.set("sluice.scan.rowsPerSegment", str(rows_per_segment))
    try:
        found = join_latest(left, right, "k", "t", ["v"], tie="o").collect()
    finally:
        spark.conf.unset("sluice.scan.rowsPerSegment")
    assert sorted((r.n, r.v) for r in found) == [(1, "new"), (2, None), (3, None), (4, None)]


def test_peak_overlap_counts_moments_not_ends(spark):
    def at(minute):
        return T(2024, 4, 2, 9, minute)

    rows = [("x", at(0), at(10)), ("x", at(10), at(20)), ("x", at(5), at(15)), ("x", at(30), at(31)), ("x", at(30), at(31)),
            ("y", at(7), at(7))]
    found = peak_overlap(spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz"), ["k"], "s", "e")
    assert [tuple(r) for r in found.collect()] == [("x", 2, at(5), 660)]


def test_silences_exclude_exactly_the_gap(spark):
    rows = [("a", 0), ("a", 10), ("a", 21), ("a", 21), ("b", 30), ("c", 19), (None, 40)]
    df = spark.createDataFrame(rows, "k string, t long")
    found = W.silences(df, "k", "t", 10, latest=F.lit(31))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 10, 21, 11), ("c", 19, None, 12)]
