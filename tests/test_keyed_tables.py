"""Keyed tables that take in changes batch by batch, and positions of partitioned topics. All rows are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import changes, status
from sluice.sources.kafka import starting_offsets
from sluice.sources.keyed import KeyedTable
from sluice.streaming import jobs
from sluice.streaming import status as status_streams
from tests.test_stream_layout import write_file

STATUS = "msg_offset bigint, kafka_partition int, value string"


def totals(folder) -> KeyedTable:
    return KeyedTable(str(folder), ["id"], [F.sum("n").alias("n")])


def test_a_batch_merged_again_counts_once(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "id string, n long")

    table = totals(tmp_path / "t")
    table.merge(batch(("a", 1), ("a", 2), ("b", 5)), 0)
    table.merge(batch(("a", 10)), 1)
    totals(tmp_path / "t").merge(batch(("a", 10)), 1)  # tried again after a stop
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 13, 1), ("b", 5, 0)]
    for k in range(2, 8):
        table.merge(batch((None, 1)), k)
    assert sorted(map(tuple, table.read(spark).where("id is null").collect())) == [(None, 6, 7)]
    assert len(os.listdir(tmp_path / "t")) == 2


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    table = totals(tmp_path / "t")
    table.merge(spark.createDataFrame([("a", 1)], "id string, n long"), 0)
    os.makedirs(tmp_path / "t" / "version=1")
    assert table.next_version(spark) == 1
    assert [r.n for r in table.read(spark).collect()] == [1]


def test_change_log_merged_twice_leaves_the_table_unchanged(spark, tmp_path):
    def event(op, row, pos):
        source = {"db": "plant", "table": "water_sensor", "pos": pos}
        return json.dumps({"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "source": source})

    a, b = {"id": "a", "ts": 1, "vc": 1}, {"id": "b", "ts": 1, "vc": None}
    rows = [(0, event("c", a, 1)), (1, event("c", b, 2)), (2, event("d", a, 9))]
    write_file(tmp_path, "cdc_events", "event_seq bigint, value string", rows, 0, 1000)
    for _ in range(2):
        copy = changes.change_log_apply(spark, str(tmp_path), root=str(tmp_path / "copy"))
        assert [tuple(r) for r in copy.collect()] == [("b", 1, None, 2)]
    write_file(tmp_path, "cdc_events", "event_seq bigint, value string", [(3, event("u", a, 5))], 0, 2000)
    late = changes.change_log_apply(spark, str(tmp_path), root=str(tmp_path / "copy"))
    assert [r.id for r in late.collect()] == ["b"]


def message(partition, offset, eqp, time, state="RUN"):
    body = {"EqpID": eqp, "Puttime": f"2024-04-02 {time}:00", "Data": {"EqpStatus": state}}
    return offset, partition, json.dumps(body)


def test_timeline_follows_every_partition_of_a_topic(spark, tmp_path):
    root = str(tmp_path / "job")
    first = [message(0, 100, "A", "09:00"), message(0, 101, "A", "10:00"), message(1, 5, "B", "09:30")]
    write_file(tmp_path, "status_messages", STATUS, first, 0, 1000)
    status_streams.status_timeline_stream(spark, str(tmp_path), root=root)
    later = [message(1, 6, "B", "11:00"), message(2, 0, "C", "11:00"), message(0, 102, "A", "12:00")]
    write_file(tmp_path, "status_messages", STATUS, later, 1, 2000)
    found = status_streams.status_timeline_stream(spark, str(tmp_path), root=root)
    assert sorted((r.EqpID, r.start_time.hour, r.end_time.hour) for r in found.collect()) == [
        ("A", 9, 10), ("A", 10, 12), ("B", 9, 11)
    ]
    assert found.count() == status.equipment_status_timeline(spark, str(tmp_path)).count()
    write_file(tmp_path, "status_messages", STATUS, [message(1, 6, "B", "11:00")], 2, 3000)
    with pytest.raises(Exception, match="arrived after 6 in partition 1"):
        status_streams.status_timeline_stream(spark, str(tmp_path), root=root)


def test_old_state_is_deleted(spark, tmp_path, monkeypatch):
    from sluice.streaming import runner

    monkeypatch.setattr(jobs, "table_stream", lambda s, f, n: runner.table_stream(s, f, n, max_files_per_trigger=1))
    for k in range(5):
        write_file(tmp_path, "reading_lines", "seq bigint, value string", [(2 * k, "x"), (2 * k + 1, "y")], k, 1000 + 10 * k)
    numbered = jobs.resumable_row_count(spark, str(tmp_path), root=str(tmp_path / "job")).collect()
    assert sorted((r.seq, r.n) for r in numbered) == [(k, k + 1) for k in range(10)]
    for part in ("position", "total"):
        assert sorted(os.listdir(tmp_path / "job" / "state" / part)) == ["batch=3", "batch=4"]


def test_starting_offsets_name_every_partition():
    assert starting_offsets("t", "latest") == "latest"
    assert json.loads(starting_offsets("t", {1: 42}, partitions=3)) == {"t": {"0": -2, "1": 42, "2": -2}}
    for start, partitions in (({1: 42}, None), ({3: 1}, 3)):
        with pytest.raises(ValueError):
            starting_offsets("t", start, partitions)
