"""Status pieces joined back into whole intervals. All messages are made up, some are broken on purpose."""

from __future__ import annotations

import json
import os

from sluice.streaming.intervals import reached_positions, timeline_topic_to_table
from sluice.streaming.runner import read_batches
from tests.test_stream_layout import write_file

TOPIC = "kafka_partition int, kafka_offset bigint, value string"


def piece(start, end, status="RUN", eqp="A", **more):
    return json.dumps({"EqpID": eqp, "Status": status, "start_time": f"2024-04-{start}:00", "end_time": f"2024-04-{end}:00"} | more)


def intervals(df):
    return sorted((r.EqpID, r.Status, f"{r.start_time:%d %H}", f"{r.end_time:%d %H}") for r in df.collect())


CHAIN = [piece("01 20:00", "02 08:00"), piece("02 08:00", "03 08:00"), piece("03 08:00", "03 10:00")]


def test_pieces_join_in_any_order_of_arrival(spark, tmp_path):
    first, middle, last = CHAIN
    for n, order in enumerate(([first, middle, last], [last, first, middle])):
        folder = tmp_path / str(n)
        for k, value in enumerate(order):
            write_file(folder, "status_pieces", TOPIC, [(k, 7, value), (k, 8, order[0])], k, 1000 * (k + 1))
            found = timeline_topic_to_table(spark, str(folder), root=str(folder / "job"))
        assert intervals(found) == [("A", "RUN", "01 20", "03 10")]


def test_only_an_end_and_a_start_at_the_boundary_link(spark, tmp_path):
    rows = [
        piece("02 08:00", "02 09:00"), piece("02 08:00", "02 11:00"),  # two starts
        piece("04 07:00", "04 09:00"), piece("04 09:00", "04 10:00"),  # not at the boundary
        piece("05 07:00", "05 08:00"), piece("05 08:00", "05 12:00", status="run"),  # another status
        piece("06 07:00", "07 08:00", "IDLE"), piece("07 08:00", "09 08:00", "IDLE"),  # skips a boundary at which
        piece("07 23:00", "08 08:00", "IDLE"), piece("08 08:00", "08 09:00", "IDLE"),  # others are joined
    ]
    write_file(tmp_path, "status_pieces", TOPIC, [(0, k, v) for k, v in enumerate(rows)], 0, 1000)
    assert intervals(timeline_topic_to_table(spark, str(tmp_path))) == [
        ("A", "IDLE", "06 07", "09 08"), ("A", "IDLE", "07 23", "08 09"),
        ("A", "RUN", "02 08", "02 09"), ("A", "RUN", "02 08", "02 11"),
        ("A", "RUN", "04 07", "04 09"), ("A", "RUN", "04 09", "04 10"),
        ("A", "RUN", "05 07", "05 08"), ("A", "run", "05 08", "05 12"),
    ]


def test_start_positions_quarantine_and_positions_reached(spark, tmp_path):
    broken = [None, "", "[]", "{", piece("02 10:00", "02 09:00"), piece("31 08:00", "31 09:00"), piece("02 08:00", "02 09:00", Status=3)]
    rows = [(0, 4, CHAIN[0]), (0, 5, CHAIN[1]), (3, 2, CHAIN[2])] + [(1, k, v) for k, v in enumerate(broken)]
    write_file(tmp_path, "status_pieces", TOPIC, rows, 0, 1000)
    root = str(tmp_path / "job")
    found = timeline_topic_to_table(spark, str(tmp_path), root=root, start={0: 5})
    assert intervals(found) == [("A", "RUN", "02 08", "03 10")]
    rejected = read_batches(spark, f"{root}/quarantine").collect()
    assert sorted(r.msg_offset for r in rejected) == list(range(len(broken)))
    assert sorted(map(tuple, reached_positions(spark, root).collect())) == [(0, 5), (1, 6), (3, 2)]
    assert len(os.listdir(f"{root}/state/intervals")) == 1


def test_an_empty_topic_gives_an_empty_table(spark, tmp_path):
    write_file(tmp_path, "status_pieces", TOPIC, [], 0, 1000)
    assert timeline_topic_to_table(spark, str(tmp_path)).collect() == []
