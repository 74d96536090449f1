"""Message-log sources and sinks on Kafka.

These need Spark's Kafka connector on the classpath. Values arrive as bytes
and are cast to text; ``partition`` and ``offset`` are kept because offsets
order messages within one partition and serve as the arrival order of the
operators (``msg_offset`` in the stored tables).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


EARLIEST = -2  # how the connector writes "from the first message" for one partition


def starting_offsets(topic: str, start: str | Mapping[int, int], partitions: int | None = None) -> str:
    """The connector's start position: ``start`` as it is, or JSON with an offset for every partition.

    The connector refuses a mapping that leaves partitions out, so those start from their
    first message.
    """
    if isinstance(start, str):
        return start
    if partitions is None or any(not 0 <= p < partitions for p in start):
        raise ValueError("start offsets need the number of partitions of the topic, and partitions below it")
    return json.dumps({topic: {str(p): int(start.get(p, EARLIEST)) for p in range(partitions)}})


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str | Mapping[int, int] = "earliest",
    options: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream ``topic`` as ``kafka_partition, msg_offset, msg_key, value, kafka_ts``.

    ``start`` is ``earliest``, ``latest`` or a mapping from partition to a
    start offset; with a mapping give the topic's number of ``partitions``, as those left
    out start from their first message.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets(topic, start, partitions))
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("kafka_ts"),
    )


def kafka_writer(df: DataFrame, servers: str, topic: str, checkpoint: str, key: str | None = None):
    """A stream writer publishing ``value`` (and optionally ``key``) to ``topic``.

    Spark's Kafka sink is at-least-once: after a failure a micro-batch may be
    written again. Put a deterministic record id in the key so consumers can
    drop repeats.
    """
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    return (
        df.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def write_kafka(df: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Publish the ``value`` of a batch DataFrame to ``topic``, with ``key`` as message key."""
    columns = ["value"] if key is None else [F.col(key).cast("string").alias("key"), "value"]
    df.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every message currently in ``topic``, as a batch of ``value`` text."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select(F.col("value").cast("string").alias("value"))
    )
