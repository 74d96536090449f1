"""Streaming status timeline and keyed "latest value" tables.

Each micro-batch of the timeline is computed like the batch job, together with
the last message of every equipment from earlier micro-batches. The latest-value
tables hold the winning row per key, and each micro-batch is merged into them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import parse_local_time
from sluice.operators.messages import parse_status_messages, parse_telemetry_messages, unpivot_metrics
from sluice.plans.status import timeline_pieces
from sluice.session import new_work_dir
from sluice.sources.keyed import KeyedTable
from sluice.streaming.runner import (
    BATCH,
    follow_order,
    merging,
    read_batches,
    run_to_completion,
    table_stream,
    with_last_rows,
    write_batch,
)

PIECE = (
    "msg_offset bigint, piece int, EqpID string, Status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, value string"
)


def status_timeline_stream(
    spark: SparkSession, folder: str | None = None, root: str | None = None,
    servers: str | None = None, topic: str | None = None, source: DataFrame | None = None,
) -> DataFrame:
    """The status timeline as a checkpointed stream over the status topic.

    Reads ``source``, a stream with the topic's ``msg_offset``,
    ``kafka_partition`` and ``value`` (see :func:`sluice.sources.kafka.read_kafka`),
    or the stored table in ``folder``. Each micro-batch is paired with the last
    message of every equipment from earlier ones, and writes its pieces and its
    rejected messages under its batch id. With ``servers`` and ``topic`` each
    piece's JSON is also published to that Kafka topic, keyed by
    ``kafka_partition:msg_offset:piece`` so consumers can drop repeats of the
    at-least-once sink. Restarting with the same ``root`` resumes without losing or
    repeating a piece. Every partition of the topic has positions of its own, and one
    equipment's messages lie in one partition; those that arrive behind the order of
    their partition are refused.
    """
    root = root or new_work_dir(spark, "status_timeline")
    if source is None:
        source = table_stream(spark, folder, "status_messages")

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "msg_offset", root, batch_id, partition="kafka_partition")
        parsed = parse_status_messages(batch.select("msg_offset", "kafka_partition", "value")).persist()
        messages = with_last_rows(
            parsed.where("valid"), "EqpID", "msg_offset", root, batch_id
        )
        pieces = timeline_pieces(messages, keep=["kafka_partition", "_new"]).where("_new").drop("_new")
        write_batch(pieces, f"{root}/pieces", batch_id)
        rejected = parsed.where(~F.col("valid")).select("msg_offset", "kafka_partition", "value")
        write_batch(rejected, f"{root}/quarantine", batch_id)
        parsed.unpersist()
        if servers and topic:
            from sluice.sources.kafka import write_kafka

            written = batch.sparkSession.read.parquet(f"{root}/pieces/{BATCH}={batch_id}")
            write_kafka(written.withColumn("_id", F.concat_ws(":", "kafka_partition", "msg_offset", "piece")), servers, topic, key="_id")

    run_to_completion(source.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step))
    return read_batches(spark, f"{root}/pieces", PIECE).drop(BATCH)


def upsert_latest(
    stream: DataFrame, keys: Sequence[str], fields: Sequence[Column], order: Sequence[str], root: str
) -> DataFrame:
    """Maintain a table with one row per key: the ``fields`` of the row with the greatest ``order``.

    ``order`` names some of the fields. Returns the table after the available input is
    processed.
    """
    position = F.struct(*[F.col(f"row.{name}") for name in order])
    table = KeyedTable(f"{root}/table", keys, [F.max_by("row", position).alias("row")])
    run_to_completion(merging(stream.select(*keys, F.struct(*fields).alias("row")), table, f"{root}/checkpoint"))
    return table.read(stream.sparkSession).select(*keys, "row.*")


def equipment_last_status_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-status table per equipment, upserted from the status topic."""
    parsed = parse_status_messages(table_stream(spark, folder, "status_messages")).where("valid")
    return upsert_latest(
        parsed, ["EqpID"],
        [F.col("EqpStatus").alias("Status"), F.col("put_time").alias("since"), F.col("msg_offset")],
        ["msg_offset"], root or new_work_dir(spark, "equipment_last_status"),
    )


def sensor_latest_reading_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Latest-arrived reading per sensor, upserted from the reading stream."""
    rows = table_stream(spark, folder, "water_readings").where(F.col("id").isNotNull())
    return upsert_latest(
        rows, ["id"], [F.col("seq"), F.col("ts"), F.col("vc")], ["seq"],
        root or new_work_dir(spark, "sensor_latest_reading"),
    )


def telemetry_latest_metric_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Latest value per equipment and metric, merged per micro-batch.

    The winner is the greatest Puttime, then the greatest log offset, so a
    late message with an older Puttime never replaces a newer value.
    """
    parsed = parse_telemetry_messages(table_stream(spark, folder, "telemetry_messages")).where("valid")
    rows = (
        unpivot_metrics(parsed.drop("value", "kafka_partition"))
        .withColumnRenamed("EqpID", "EqpId")
        .withColumn("put_time", parse_local_time(F.col("Puttime")))
        .where(F.col("put_time").isNotNull())
    )
    return upsert_latest(
        rows, ["EqpId", "Col"],
        [F.col("Value"), F.col("put_time").alias("Puttime"), F.col("msg_offset")],
        ["Puttime", "msg_offset"], root or new_work_dir(spark, "telemetry_latest_metric"),
    )
