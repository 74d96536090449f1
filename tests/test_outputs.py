"""Writers and file connectors: what is written equals what the job computes."""

from __future__ import annotations

import os

from sluice.plans import lines, outputs, readings, status
from sluice.sources.files import generate_sequence, read_text, write_dated_text
from tests.compare import spark_rows


def test_routes_shards_and_splits(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    outputs.write_routes(spark, folder, str(tmp_path / "routes"))
    routed = spark.read.parquet(str(tmp_path / "routes"))
    assert spark_rows(routed.select("seq", "id", "ts", "vc", "route")) == spark_rows(readings.route_readings(spark, folder))
    assert {r.route for r in routed.select("route").distinct().collect()} <= {"first", "second", "main"}

    outputs.write_shards(spark, folder, str(tmp_path / "shards"))
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert shards.count() == readings.readings(spark, folder).count()

    outputs.write_threshold_outputs(spark, folder, str(tmp_path / "main"), str(tmp_path / "alerts"))
    assert spark.read.parquet(str(tmp_path / "main")).count() == readings.readings(spark, folder).count()
    assert spark_rows(spark.read.parquet(str(tmp_path / "alerts"))) == spark_rows(readings.threshold_alerts(spark, folder))

    outputs.write_parsed_lines(spark, folder, str(tmp_path / "parsed"), str(tmp_path / "rejected"))
    parsed, rejected = spark.read.parquet(str(tmp_path / "parsed")), spark.read.parquet(str(tmp_path / "rejected"))
    assert spark_rows(parsed) == spark_rows(lines.parse_sensor_lines(spark, folder))
    assert parsed.count() + rejected.count() == lines.reading_lines(spark, folder).count()

    outputs.write_lateness_outputs(spark, folder, str(tmp_path / "firings"), str(tmp_path / "late"))
    assert spark_rows(spark.read.parquet(str(tmp_path / "firings"))) == spark_rows(readings.windows_with_lateness(spark, folder))
    assert spark_rows(spark.read.parquet(str(tmp_path / "late"))) == spark_rows(readings.late_rows(spark, folder))

    outputs.write_status_quarantine(spark, folder, str(tmp_path / "status_q"))
    assert spark.read.parquet(str(tmp_path / "status_q")).count() == status.status_message_quarantine(spark, folder).count()


def test_text_files_word_count_and_dated_sequence(spark, tmp_path):
    text_dir = tmp_path / "text"
    text_dir.mkdir()
    (text_dir / "word.txt").write_text("hello world\nhello gate\nhello pump")
    counts = {r.word: r["count"] for r in outputs.word_count_of_files(spark, str(text_dir)).collect()}
    assert counts == {"hello": 3, "world": 1, "gate": 1, "pump": 1}
    assert read_text(spark, str(text_dir)).count() == 3

    src = tmp_path / "seq"
    generate_sequence(spark, 100).write.text(str(src))
    stream = spark.readStream.format("text").load(str(src))
    query = write_dated_text(stream, str(tmp_path / "dated"), str(tmp_path / "ckpt"), trigger_seconds=1)
    query.processAllAvailable()
    query.stop()
    dated = spark.read.text(str(tmp_path / "dated"))
    assert sorted(r.value for r in dated.collect()) == sorted(f"Number:{i}" for i in range(100))
    assert len([d for d in os.listdir(tmp_path / "dated") if d.startswith("dt=")]) == 1
