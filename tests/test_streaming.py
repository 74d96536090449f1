"""Streaming jobs give the batch result however the input is split, also across a restart.

Each test writes a small table as several Parquet files (one micro-batch
each), runs the job on the first files, adds the rest and runs the job again
on the same checkpoint, then compares with the batch job over all rows. The
rows are made up for the test and include nulls, repeated deliveries, old
event times and a busy key.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.plans import changes, gates, lines, logs, readings, status
from sluice.streaming import jobs, watermarked
from sluice.streaming import status as status_streams
from tests.compare import spark_rows

READINGS = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32()),
                      ("src_partition", pa.int32())])


def reading_rows():
    rows = []
    seq = 1000
    for i in range(60):
        sensor = "hot" if i % 2 == 0 else f"s{i % 5}"
        vc = (i * 7) % 40 if i % 11 else None
        rows.append((seq, sensor, 1_700_000_000 + i * 3 - (40 if i % 13 == 0 else 0), vc, i % 4))
        seq += 17
    rows += [(seq + 1, None, 1_700_000_100, 5, 0), (seq + 2, "hot", 1_700_000_000, 33, 1),
             (seq + 3, "hot", 1_700_000_000, 33, 1), (seq + 4, "s1", 1_699_000_000, -1, 2)]
    return rows


def write_split(folder: str, name: str, schema: pa.Schema, rows, parts: int, first: int):
    """Write rows as ``parts`` files of table ``name``; only the first ``first`` now.

    Returns a function that writes the remaining files. File times increase
    so the stream reads them in order.
    """
    table_dir = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table_dir, exist_ok=True)
    size = -(-len(rows) // parts)
    chunks = [rows[i: i + size] for i in range(0, len(rows), size)]

    def write(idx):
        path = os.path.join(table_dir, f"part-{idx:03d}.parquet")
        cols = list(zip(*chunks[idx])) if chunks[idx] else [[] for _ in schema]
        pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(cols, schema)], schema=schema), path)
        os.utime(path, (1_000_000 + idx * 10, 1_000_000 + idx * 10))

    for i in range(first):
        write(i)

    def rest():
        for i in range(first, len(chunks)):
            write(i)

    return rest


def run_twice(spark, tmp_path, job, name, schema, rows):
    folder = str(tmp_path / "tables")
    root = str(tmp_path / "job")
    rest = write_split(folder, name, schema, rows, parts=4, first=2)
    job(spark, folder, root=root)
    rest()
    return folder, job(spark, folder, root=root)


def test_jump_alerts_stream_equals_batch(spark, tmp_path):
    folder, out = run_twice(spark, tmp_path, jobs.jump_alerts_stream, "water_readings", READINGS, reading_rows())
    assert spark_rows(out) == spark_rows(readings.detect_jumps(spark, folder))
    assert out.count() > 0


def test_sensor_totals_stream_equals_batch(spark, tmp_path):
    folder, out = run_twice(spark, tmp_path, jobs.sensor_totals_stream, "water_readings", READINGS, reading_rows())
    assert spark_rows(out) == spark_rows(readings.sensor_totals(spark, folder))


def test_threshold_alerts_stream_equals_batch(spark, tmp_path):
    folder, out = run_twice(spark, tmp_path, jobs.threshold_alerts_stream, "water_readings", READINGS, reading_rows())
    assert spark_rows(out) == spark_rows(readings.threshold_alerts(spark, folder))


LOG = pa.schema([("line_id", pa.int64()), ("file", pa.string()), ("line_no", pa.int32()), ("value", pa.string())])


def test_resumable_word_count_equals_batch(spark, tmp_path):
    texts = ["ok ok  Ok", "", "   ", " lead", "tab\tsep ok", "ok", "naïve ok ", "ok"] * 3
    rows = [(i, "f.log", i + 1, t) for i, t in enumerate(texts)]
    folder, out = run_twice(spark, tmp_path, jobs.resumable_word_count, "log_lines", LOG, rows)
    assert spark_rows(out) == spark_rows(logs.word_count(spark, folder))


CDC = pa.schema([("event_seq", pa.int64()), ("value", pa.string())])


def _event(op, before, after, pos, db="plant", table="water_sensor"):
    import json

    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": pos,
                       "source": {"db": db, "table": table, "pos": pos}})


def test_change_log_apply_stream_equals_batch(spark, tmp_path):
    a1, a2 = {"id": "a", "ts": 1, "vc": 1}, {"id": "a", "ts": 2, "vc": None}
    b1 = {"id": "b", "ts": 1, "vc": 5}
    events = [
        _event("r", None, a1, 10), _event("r", None, b1, 11), _event("u", a1, a2, 20),
        _event("d", b1, None, 30), _event("u", a1, a2, 20),  # redelivered copy
        _event("c", None, {"id": "x", "ts": 9, "vc": 9}, 40, db="plant_test"),
        _event("c", None, b1, 50), _event("d", a2, None, 60), _event("c", None, a1, 70),
    ]
    rows = [(i, e) for i, e in enumerate(events)]
    folder, out = run_twice(spark, tmp_path, jobs.change_log_apply_stream, "cdc_events", CDC, rows)
    expected = changes.change_log_apply(spark, folder)
    assert spark_rows(out) == spark_rows(expected)
    assert sorted(r.id for r in out.collect()) == ["a", "b"]


LINES = pa.schema([("seq", pa.int64()), ("value", pa.string())])
RAW_LINES = ["s1,1,2", "s1,1,2,extra", "s1,1", "s1,x,2", "s1,1,2.0", "", "s2, 3,4", "s3,5,6\r",
             ",7,8", "s4,-9,+10", "s5,1,99999999999", "ｓ1,1,2", "s1,1,2"]


def test_lines_to_topic_publishes_each_line_once(spark, tmp_path):
    rows = [(i, v) for i, v in enumerate(RAW_LINES)]
    _, out = run_twice(spark, tmp_path, jobs.lines_to_topic, "reading_lines", LINES, rows)
    assert sorted(r.value for r in out.collect()) == sorted(RAW_LINES)


def test_readings_to_database_inserts_each_reading_once(spark, tmp_path):
    rows = [(i, v) for i, v in enumerate(RAW_LINES)]
    folder, out = run_twice(spark, tmp_path, jobs.readings_to_database, "reading_lines", LINES, rows)
    expected = lines.parse_sensor_lines(spark, folder).select("id", "ts", "vc")
    assert spark_rows(out) == spark_rows(expected)
    assert sorted((r.id, r.ts, r.vc) for r in out.collect()) == [
        ("", 7, 8), ("s1", 1, 2), ("s1", 1, 2), ("s1", 1, 2), ("s4", -9, 10), ("ｓ1", 1, 2)
    ]


OPENINGS = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("ts", pa.int32())])
FLOWS = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("ts", pa.int32()), ("v", pa.int32())])


def gate_rows():
    """Openings and flows in one arrival order, with stragglers, a busy gate and null keys."""
    import random

    rnd = random.Random(7)
    openings, flows = [], []
    t = 1_700_000_000
    for seq in range(0, 400, 2):
        t += rnd.randint(0, 3)
        key = "g1" if rnd.random() < 0.4 else (None if rnd.random() < 0.03 else f"g{rnd.randint(2, 4)}")
        late = rnd.random() < 0.1
        if rnd.random() < 0.45:
            openings.append((seq, key, t - (rnd.randint(4, 30) if late else 0)))
        else:
            flows.append((seq + 1, key, t - (rnd.randint(4, 30) if late else 0) + rnd.randint(-3, 3),
                          None if rnd.random() < 0.05 else rnd.randint(1, 99)))
    return openings, flows


def write_aligned(folder, parts, first):
    """Both gate tables split at the same seq bounds, so batch k of each stream is aligned."""
    openings, flows = gate_rows()
    bounds = [i * 400 // parts for i in range(parts + 1)]
    writers = []
    for name, schema, rows in (("gate_openings", OPENINGS, openings), ("gate_flows", FLOWS, flows)):
        table_dir = os.path.join(folder, f"{name}.parquet")
        os.makedirs(table_dir, exist_ok=True)

        def write(i, table_dir=table_dir, schema=schema, rows=rows):
            chunk = [r for r in rows if bounds[i] <= r[0] < bounds[i + 1]]
            cols = list(zip(*chunk)) if chunk else [[] for _ in schema]
            path = os.path.join(table_dir, f"part-{i:03d}.parquet")
            pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema), path)
            os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))

        writers.append(write)
    for i in range(first):
        for w in writers:
            w(i)

    def rest():
        for i in range(first, parts):
            for w in writers:
                w(i)

    return rest


@pytest.mark.parametrize("job,batch_job", [
    (watermarked.interval_join_stream, gates.interval_join_on_time),
    (watermarked.window_join_stream, gates.window_join_closed),
])
def test_watermarked_gate_joins_equal_batch(spark, tmp_path, job, batch_job):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "job")
    rest = write_aligned(folder, parts=5, first=2)
    job(spark, folder, root=root)
    rest()
    out = job(spark, folder, root=root)
    expected = batch_job(spark, folder).select(*out.columns)
    assert spark_rows(out) == spark_rows(expected)
    assert out.count() > 0


def test_sliding_top_n_stream_equals_batch(spark, tmp_path):
    rows = reading_rows()
    folder, out = run_twice(spark, tmp_path, watermarked.sliding_top_n_stream, "water_readings", READINGS, rows)
    assert spark_rows(out) == spark_rows(readings.sliding_top_n(spark, folder))


STATUS = pa.schema([("msg_offset", pa.int64()), ("kafka_partition", pa.int32()), ("msg_key", pa.string()),
                    ("value", pa.string())])


def status_rows():
    """Status messages of three equipment over several days, with bad and late messages."""
    import json
    import random

    rnd = random.Random(3)
    rows, clock = [], {"E1": 0, "E2": 0, "E3": 0}
    for off in range(120):
        eqp = "E1" if rnd.random() < 0.5 else rnd.choice(["E2", "E3"])
        clock[eqp] += rnd.choice([600, 3600, 20000, 90000])
        t = dt.datetime(2024, 4, 1) + dt.timedelta(seconds=clock[eqp] - (7200 if rnd.random() < 0.05 else 0))
        body = {"EqpID": eqp, "Puttime": t.strftime("%Y-%m-%d %H:%M:%S"), "Line": off,
                "Data": {"EqpStatus": rnd.choice(["RUN", "IDLE", "run ", "DOWN"])}}
        text = json.dumps(body)
        if off % 17 == 5:
            text = text[:20]
        if off % 23 == 7:
            text = None
        rows.append((off, off % 3, eqp, text))
    return rows


def test_status_timeline_stream_equals_batch(spark, tmp_path):
    folder, out = run_twice(spark, tmp_path, status_streams.status_timeline_stream, "status_messages",
                            STATUS, status_rows())
    expected = status.equipment_status_timeline(spark, folder)
    assert spark_rows(out, ("value",)) == spark_rows(expected, ("value",))
    assert out.count() > 0


def test_equipment_last_status_stream_equals_batch(spark, tmp_path):
    folder, out = run_twice(spark, tmp_path, status_streams.equipment_last_status_stream, "status_messages",
                            STATUS, status_rows())
    assert spark_rows(out) == spark_rows(status.equipment_last_status(spark, folder).select(*out.columns))


def test_processing_time_timers_fire_for_every_sensor(spark, tmp_path):
    from sluice.streaming.timers import processing_time_timers

    folder = str(tmp_path / "tables")
    write_split(folder, "water_readings", READINGS, reading_rows(), parts=1, first=1)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = processing_time_timers(spark, folder, root=str(tmp_path / "job"))
    fired = out.collect()
    sensors = {r[1] for r in reading_rows() if r[1] is not None}
    assert {r.id for r in fired} == sensors
    assert all(r.fire_time >= started + dt.timedelta(seconds=5) for r in fired)


TELEMETRY = STATUS


def test_watermarked_window_counts_emit_closed_windows(spark, tmp_path):
    from sluice.streaming.runner import run_to_completion, table_stream
    from sluice.streaming.windows import window_counts

    base = 1_700_000_000
    rows = [(i, "s1", base + t, 1, 0) for i, t in enumerate([1, 5, 13, 6, 25])]
    rows.append((99, "s1", base + 10_000, 1, 0))  # a far-future row that closes every earlier window
    folder = str(tmp_path / "tables")
    write_split(folder, "water_readings", READINGS, rows, parts=3, first=3)
    counts = window_counts(table_stream(spark, folder, "water_readings"), "id", "ts", 10, delay=3)
    out = str(tmp_path / "out")
    run_to_completion(
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", str(tmp_path / "ckpt"))
    )
    got = sorted((int(r.window_start.timestamp()) - base, r["count"]) for r in spark.read.parquet(out).collect())
    # Batches are [1, 5], [13, 6], [25, far]: 6 arrives while the watermark is
    # 5 - 3 = 2, so it still counts; every window but the far one is closed.
    assert got == [(0, 3), (10, 1), (20, 1)]


def test_continuous_database_load_flushes_on_its_interval(spark, tmp_path):
    import time

    rows = [(i, v) for i, v in enumerate(RAW_LINES)]
    folder = str(tmp_path / "tables")
    rest = write_split(folder, "reading_lines", LINES, rows, parts=2, first=1)
    url = f"jdbc:derby:{tmp_path / 'db'};create=true"
    query = jobs.start_readings_to_database(spark, folder, url, str(tmp_path / "job"), flush="1 second")
    try:
        query.processAllAvailable()
        rest()
        time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    loaded = spark.read.jdbc(url, "SENSOR_READINGS").select(F.col("ID").alias("id"), F.col("TS").alias("ts"), F.col("VC").alias("vc"))
    assert spark_rows(loaded) == spark_rows(lines.parse_sensor_lines(spark, folder).select("id", "ts", "vc"))


def test_windows_with_lateness_stream_equals_batch(spark, tmp_path):
    rows = reading_rows()
    folder, out = run_twice(spark, tmp_path, watermarked.windows_with_lateness_stream, "water_readings", READINGS, rows)
    assert spark_rows(out) == spark_rows(readings.windows_with_lateness(spark, folder))
    late = spark.read.parquet(str(tmp_path / "job" / "late")).select("seq", "id", "ts", "vc", "window_start")
    assert late.count() > 0
    assert spark_rows(late) == spark_rows(readings.late_rows(spark, folder))


def test_lateness_stream_fires_windows_reached_only_by_stragglers(spark, tmp_path):
    # Window [20, 30) gets its only row (27) after 34 arrived: it re-fires
    # with no on-time rows, as firing 1 of count 1.
    ts = [1, 5, 13, 6, 15, 7, 16, 8, 34, 27]
    rows = [(i, "s", t, 1, 0) for i, t in enumerate(ts)]
    folder, out = run_twice(spark, tmp_path, watermarked.windows_with_lateness_stream, "water_readings", READINGS, rows)
    got = sorted((int(r.window_start.timestamp()), r.firing, r["count"]) for r in out.collect())
    assert spark_rows(out) == spark_rows(readings.windows_with_lateness(spark, folder))
    assert (20, 1, 1) in got and (0, 1, 2) in got and (0, 2, 3) in got
