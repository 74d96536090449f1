"""Stream results do not depend on how rows are spread over files, nor on the files' times.

All rows are made up for the test.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluice.plans import readings
from sluice.streaming import jobs, runner, timers, watermarked
from tests.compare import spark_rows

READINGS = "seq bigint, id string, ts bigint, vc int"
OPENINGS = "seq bigint, key string, ts int"
FLOWS = "seq bigint, key string, ts int, v int"
LINES = "seq bigint, value string"
_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def write_file(folder, table, schema, rows, number, time):
    """One file of a stored table with a chosen modification time."""
    fields = [(name, _TYPES[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    path = os.path.join(folder, f"{table}.parquet", f"part-{number}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    columns = [pa.array([r[k] for r in rows], t) for k, (_, t) in enumerate(fields)]
    pq.write_table(pa.table(columns, names=[name for name, _ in fields]), path)
    os.utime(path, (time, time))


def test_jumps_follow_seq_not_file_times(spark, tmp_path):
    write_file(tmp_path, "water_readings", READINGS, [(3, "a", 30, 40), (4, "a", 40, 41)], 0, 1000)
    write_file(tmp_path, "water_readings", READINGS, [(1, "a", 10, 5), (2, "a", 20, 6)], 1, 2000)
    alerts = jobs.jump_alerts_stream(spark, str(tmp_path), root=str(tmp_path / "job")).collect()
    assert [(r.seq, r.current, r.previous) for r in alerts] == [(3, 40, 6)]


def test_jumps_continue_after_a_restart_and_refuse_older_rows(spark, tmp_path):
    root = str(tmp_path / "job")
    write_file(tmp_path, "water_readings", READINGS, [(1, "a", 10, 5), (2, "b", 20, 6)], 0, 1000)
    jobs.jump_alerts_stream(spark, str(tmp_path), root=root)
    write_file(tmp_path, "water_readings", READINGS, [(5, "a", 30, 30), (6, "b", 40, 7)], 1, 2000)
    alerts = jobs.jump_alerts_stream(spark, str(tmp_path), root=root).collect()
    assert [(r.seq, r.previous) for r in alerts] == [(5, 5)]
    write_file(tmp_path, "water_readings", READINGS, [(4, "a", 30, 30)], 2, 3000)
    with pytest.raises(Exception, match="does not follow its order"):
        jobs.jump_alerts_stream(spark, str(tmp_path), root=root)


@pytest.mark.parametrize("job", [watermarked.interval_join_stream, watermarked.window_join_stream])
def test_gate_joins_need_no_matching_files(spark, tmp_path, job):
    write_file(tmp_path, "gate_openings", OPENINGS, [(0, "g", 1000), (2, "g", 1100)], 0, 1000)
    write_file(tmp_path, "gate_openings", OPENINGS, [(4, "g", 1001)], 1, 2000)
    write_file(tmp_path, "gate_flows", FLOWS, [(1, "g", 1001, 7), (5, "g", 1100, 8)], 0, 1000)
    pairs = job(spark, str(tmp_path), root=str(tmp_path / "job")).collect()
    assert {(r.left_seq, r.right_seq) for r in pairs} == {(0, 1), (2, 5), (4, 1)}


def test_windows_closed_by_the_last_batch_are_not_flushed_again(spark, tmp_path):
    root = str(tmp_path / "job")
    write_file(tmp_path, "water_readings", READINGS, [(1, "a", 100, 5)], 0, 1000)
    watermarked.sliding_top_n_stream(spark, str(tmp_path), root=root)
    write_file(tmp_path, "water_readings", READINGS, [(2, "a", 1000, None)], 1, 2000)
    found = watermarked.sliding_top_n_stream(spark, str(tmp_path), root=root)
    assert found.count() == found.select("window_end").distinct().count() == 2


def test_firings_are_not_repeated_after_a_batch_without_open_windows(spark, tmp_path):
    root = str(tmp_path / "job")
    write_file(tmp_path, "water_readings", READINGS, [(1, "a", 100, 5)], 0, 1000)
    watermarked.windows_with_lateness_stream(spark, str(tmp_path), root=root)
    write_file(tmp_path, "water_readings", READINGS, [(2, None, 1000, 6)], 1, 2000)
    found = watermarked.windows_with_lateness_stream(spark, str(tmp_path), root=root).collect()
    assert [(r.id, r.firing, r["count"]) for r in found] == [("a", 1, 1)]


def test_timers_fire_for_every_sensor_or_raise(spark, tmp_path):
    rows = [(k, f"s{k % 3}", k, 1) for k in range(9)]
    write_file(tmp_path, "water_readings", READINGS, rows, 0, 1000)
    fired = timers.processing_time_timers(spark, str(tmp_path), str(tmp_path / "job"), after_seconds=1)
    assert {r.id for r in fired.collect()} == {"s0", "s1", "s2"}
    with pytest.raises(TimeoutError):
        timers.processing_time_timers(
            spark, str(tmp_path), str(tmp_path / "short"), after_seconds=60, deadline_seconds=2
        )


def test_row_count_continues_after_a_restart(spark, tmp_path):
    root = str(tmp_path / "job")
    write_file(tmp_path, "reading_lines", LINES, [(9, "x"), (4, "")], 0, 2000)
    write_file(tmp_path, "reading_lines", LINES, [(1, "x")], 1, 1000)
    jobs.resumable_row_count(spark, str(tmp_path), root=root)
    write_file(tmp_path, "reading_lines", LINES, [(20, "y"), (30, "x")], 2, 3000)
    found = jobs.resumable_row_count(spark, str(tmp_path), root=root)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (4, 2), (9, 3), (20, 4), (30, 5)]


def test_dated_files_hold_every_line(spark, tmp_path):
    lines = ["", "a,1,2\r", " x", "ａ", "a,1,2\r", "two\nparts"]
    write_file(tmp_path, "reading_lines", LINES, list(enumerate(lines)), 0, 1000)
    found = jobs.lines_to_dated_files(spark, str(tmp_path), root=str(tmp_path / "job"))
    assert sorted(r.value for r in found.collect()) == sorted("\n".join(lines).split("\n"))


def test_long_values_fit_the_database(spark, tmp_path):
    write_file(tmp_path, "reading_lines", LINES, [(1, "s" * 40_000 + ",10,3")], 0, 1000)
    rows = jobs.readings_to_database(spark, str(tmp_path), root=str(tmp_path / "job")).collect()
    assert [(len(r.id), r.ts, r.vc) for r in rows] == [(40_000, 10, 3)]


def test_top_levels_ignore_late_rows_after_a_reading_without_level(spark, tmp_path):
    rows = [(1, "a", 1000, None), (2, "a", 100, 5), (3, "a", 1001, 6)]
    write_file(tmp_path, "water_readings", READINGS + ", src_partition int", [(*r, 0) for r in rows], 0, 1000)
    found = readings.sliding_top_n(spark, str(tmp_path))
    assert {r[1] for r in spark_rows(found.select("window_end", "vc"))} == {6}


def test_last_rows_stay_whole_with_their_nulls(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 5, 1), (3, "a", None, 2), (2, "a", 7, 3), (4, "b", 1, None)], READINGS)
    runner.with_last_rows(rows, "id", "seq", str(tmp_path), 0)
    last = runner.read_state(spark, str(tmp_path), "last_rows", 1, rows.schema)
    assert sorted(map(tuple, last.collect())) == [(3, "a", None, 2), (4, "b", 1, None)]
