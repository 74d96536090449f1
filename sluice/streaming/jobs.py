"""Streaming jobs over the plant tables, each run until the available input is done.

Every job reads its table as a replayable stream, keeps its state and source
position in a checkpoint under the shared work folder, writes micro-batches
idempotently and returns the resulting table as a DataFrame. Passing the same
``root`` again resumes from that checkpoint: input already processed is
skipped and state is restored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.changelog import decode_changes, keyed_changes
from sluice.operators.parsing import split_readings
from sluice.operators.running import detect_jumps, running_row_count
from sluice.operators.transforms import threshold_alerts
from sluice.operators.words import tokenize
from sluice.plans.changes import SENSOR_ROW, present_rows, table_copy
from sluice.session import new_work_dir
from sluice.sources.files import dated_text_writer, read_text
from sluice.sources.keyed import CHANGED_BY, KeyedTable
from sluice.streaming.runner import (
    BATCH,
    follow_order,
    merging,
    read_batches,
    read_state,
    run_to_completion,
    table_stream,
    with_last_rows,
    write_batch,
    write_state,
)

JUMP_ALERT = "seq bigint, id string, ts bigint, current int, previous int"
LINES_PER_FILE = 20_000  # about 1 MiB of reading lines
WORD_COUNT_TRIGGER = "5 seconds"


@dataclass(frozen=True)
class Locations:
    """Where one streaming job keeps its checkpoint and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.root}/{name}"


def _locations(spark: SparkSession, name: str, root: str | None) -> Locations:
    return Locations(root or new_work_dir(spark, name))


def sensor_totals_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-sensor reading count and level total in a keyed table, updated per micro-batch."""
    loc = _locations(spark, "sensor_totals", root)
    rows = table_stream(spark, folder, "water_readings").where("id is not null and vc is not null")
    counted = rows.select("id", F.lit(1).cast("long").alias("readings"), F.col("vc").cast("long").alias("total"))
    table = KeyedTable(loc.output(), ["id"], [F.sum("readings").alias("readings"), F.sum("total").alias("total")])
    run_to_completion(merging(counted, table, loc.checkpoint))
    return table.read(spark).drop(CHANGED_BY)


def jump_alerts_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Level-jump alerts, continued from each sensor's last reading in earlier micro-batches.

    Each micro-batch writes its alerts under its batch id. Readings that arrive
    behind the order of ``seq`` are refused.
    """
    loc = _locations(spark, "jump_alerts", root)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "id", "ts", "vc").persist()
        follow_order(batch, "seq", loc.root, batch_id)
        rows = batch.where("id is not null and vc is not null")
        alerts = detect_jumps(with_last_rows(rows, "id", "seq", loc.root, batch_id), "id", "vc", "seq").where("_new")
        write_batch(alerts.select("seq", "id", "ts", "current", "previous"), loc.output(), batch_id)
        batch.unpersist()

    run_to_completion(
        table_stream(spark, folder, "water_readings")
        .writeStream.option("checkpointLocation", loc.checkpoint)
        .foreachBatch(step)
    )
    return read_batches(spark, loc.output(), JUMP_ALERT).drop(BATCH)


def threshold_alerts_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every reading to the main table and threshold alerts to an alerts table.

    Both are written from the same micro-batch, each under its batch id, so a
    retried batch rewrites rather than duplicates them.
    """
    loc = _locations(spark, "threshold_alerts", root)
    main, alerts_out = loc.output("readings"), loc.output("alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows, alerts = threshold_alerts(batch.select("seq", "id", "ts", "vc"), "vc", 10)
        write_batch(rows, main, batch_id)
        write_batch(alerts, alerts_out, batch_id)

    run_to_completion(
        table_stream(spark, folder, "water_readings")
        .writeStream.option("checkpointLocation", loc.checkpoint)
        .foreachBatch(sink)
    )
    return read_batches(spark, alerts_out).select("seq", "id", "ts", "vc", "message")


def _word_counts(root: str) -> KeyedTable:
    return KeyedTable(Locations(root).output(), ["word"], [F.sum("count").alias("count")])


def _word_count_writer(spark: SparkSession, folder: str, loc: Locations):
    words = tokenize(table_stream(spark, folder, "log_lines")).select("word", F.lit(1).cast("long").alias("count"))
    return merging(words, _word_counts(loc.root), loc.checkpoint)


def resumable_word_count(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Word counts over a stream of log lines, with totals in a keyed table.

    Processes the available input and stops; restarting on the same ``root``
    continues from totals and position, so no line counts twice or is skipped.
    """
    loc = _locations(spark, "word_count", root)
    run_to_completion(_word_count_writer(spark, folder, loc))
    return word_count_table(spark, loc.root)


def start_word_count(
    spark: SparkSession, folder: str, root: str, trigger: str = WORD_COUNT_TRIGGER
) -> StreamingQuery:
    """Run the word count continuously, checkpointing and updating the table every ``trigger``."""
    return _word_count_writer(spark, folder, Locations(root)).trigger(processingTime=trigger).start()


def word_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The current word counts of a word-count job under ``root``."""
    return _word_counts(root).read(spark).drop(CHANGED_BY)


def change_log_apply_stream(
    spark: SparkSession, folder: str, root: str | None = None,
    db: str = "plant", table: str = "water_sensor",
) -> DataFrame:
    """Keep a copy of ``db.table`` current by merging the change log per micro-batch.

    See :func:`sluice.plans.changes.table_copy` for what the copy holds.
    """
    loc = _locations(spark, "change_log_apply", root)
    events = table_stream(spark, folder, "cdc_events").select("event_seq", "value")
    copy = table_copy(loc.output())
    run_to_completion(merging(keyed_changes(decode_changes(events, SENSOR_ROW, db, table), "id"), copy, loc.checkpoint))
    return present_rows(copy.read(spark))


def resumable_row_count(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Number every reading line 1, 2, 3, ... in ``seq`` order, on from the last total after a restart.

    Each micro-batch is numbered with the segmented scan and adds the total that
    the previous one left.
    """
    loc = _locations(spark, "row_count", root)

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "seq", loc.root, batch_id)
        before = read_state(batch.sparkSession, loc.root, "total", batch_id, "total bigint").first()
        total = before.total if before else 0
        numbered = running_row_count(batch.select("seq"), "seq")
        write_batch(numbered.select("seq", (F.col("n") + total).alias("n")), loc.output(), batch_id)
        write_state(batch.agg((F.count("*") + total).alias("total")), loc.root, "total", batch_id)

    run_to_completion(
        table_stream(spark, folder, "reading_lines")
        .writeStream.option("checkpointLocation", loc.checkpoint)
        .foreachBatch(step)
    )
    return read_batches(spark, loc.output(), "seq bigint, n bigint").drop(BATCH)


def lines_to_dated_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive every reading line as text in one folder per processing date, and read all folders back."""
    loc = _locations(spark, "dated_lines", root)
    lines_ = table_stream(spark, folder, "reading_lines")
    run_to_completion(dated_text_writer(lines_, loc.output(), loc.checkpoint, max_records_per_file=LINES_PER_FILE))
    return read_text(spark, loc.output()).select("value")


def lines_to_topic(
    spark: SparkSession, folder: str, root: str | None = None,
    servers: str | None = None, topic: str | None = None,
) -> DataFrame:
    """Publish every reading line unchanged and return the published messages.

    With ``servers`` and ``topic`` the lines go to that Kafka topic (Spark's
    Kafka sink is at-least-once; the line's ``seq`` is the message key, so
    consumers can drop repeats) and the call returns once the input is
    published. Otherwise they go through the exactly-once file sink, whose
    commit log makes a restarted query skip what it already published; values
    are kept byte for byte.
    """
    loc = _locations(spark, "lines_topic", root)
    lines_ = table_stream(spark, folder, "reading_lines").select("seq", "value")
    if servers and topic:
        from sluice.sources.kafka import kafka_writer, read_topic

        run_to_completion(kafka_writer(lines_, servers, topic, loc.checkpoint, key="seq"))
        return read_topic(spark, servers, topic)
    run_to_completion(
        lines_.select("value").writeStream.format("parquet")
        .option("path", loc.output())
        .option("checkpointLocation", loc.checkpoint)
    )
    return spark.read.schema("value string").parquet(loc.output())


def _readings_db_writer(
    spark: SparkSession, folder: str, loc: Locations, url: str | None, table: str,
    batch_size: int, retries: int,
):
    from sluice.sources.jdbc import JdbcTarget, embedded_database

    target = JdbcTarget(url or embedded_database(spark, loc.output("db")), table)
    target.create_if_missing(spark, "id CLOB, ts BIGINT, vc INT, batch_id BIGINT")
    quarantine = loc.output("quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_readings(batch)
        rows = good.select("id", "ts", "vc", F.lit(batch_id).cast("long").alias("batch_id"))
        target.replace_batch(spark, rows, batch_id, batch_size=batch_size, retries=retries)
        write_batch(bad, quarantine, batch_id)

    writer = (
        table_stream(spark, folder, "reading_lines")
        .writeStream.option("checkpointLocation", loc.checkpoint)
        .foreachBatch(sink)
    )
    return target, writer


def readings_to_database(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    table: str = "SENSOR_READINGS",
    root: str | None = None,
    batch_size: int = 100,
    retries: int = 3,
) -> DataFrame:
    """Parse streamed sensor lines and insert the readings into a database table.

    Each micro-batch is inserted with JDBC batches of ``batch_size`` rows and
    retried up to ``retries`` times; before an attempt the rows of that
    micro-batch are deleted, so a retry or a restart never inserts twice.
    Rejected lines go to a quarantine folder. This processes the available
    input and stops; :func:`start_readings_to_database` keeps running.
    Without ``url`` an embedded Derby database under the work folder is used,
    which only works where all executors share one JVM (local mode).
    """
    loc = _locations(spark, "readings_db", root)
    target, writer = _readings_db_writer(spark, folder, loc, url, table, batch_size, retries)
    run_to_completion(writer)
    return target.read(spark).select(
        F.col("ID").alias("id"), F.col("TS").alias("ts"), F.col("VC").alias("vc")
    )


def start_readings_to_database(
    spark: SparkSession, folder: str, url: str, root: str, table: str = "SENSOR_READINGS",
    batch_size: int = 100, retries: int = 3, flush: str = "3 seconds",
) -> StreamingQuery:
    """Run the reading load continuously, inserting what arrived every ``flush`` interval."""
    _, writer = _readings_db_writer(spark, folder, Locations(root), url, table, batch_size, retries)
    return writer.trigger(processingTime=flush).start()


def telemetry_to_database(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    table: str = "EQP_TELEMETRY",
    root: str | None = None,
    batch_size: int = 10,
    retries: int = 3,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream telemetry messages into a long database table, quarantining bad messages.

    Each micro-batch unpivots its valid messages, deletes any rows an earlier
    attempt of the same batch left, and inserts with JDBC batches of
    ``batch_size`` rows, retried up to ``retries`` times; the checkpoint makes
    a restart continue after the last committed batch. Reads ``source``, a
    stream with the topic's columns such as :func:`sluice.sources.kafka.read_kafka`
    gives from chosen offsets, or else the stored table. Without ``url`` an embedded Derby
    database under the work folder is used (local mode only).
    """
    from sluice.operators.messages import parse_telemetry_messages, unpivot_metrics
    from sluice.plans.telemetry import TABLE_COLUMNS
    from sluice.sources.jdbc import JdbcTarget, embedded_database

    loc = _locations(spark, "telemetry_db", root)
    target = JdbcTarget(url or embedded_database(spark, loc.output("db")), table)
    target.create_if_missing(
        spark,
        "EqpLetter CLOB, Puttime CLOB, EqpId CLOB, EqpBlk CLOB, EqpModel CLOB, Col CLOB, Value CLOB, "
        "msg_offset BIGINT, batch_id BIGINT",
    )
    quarantine = loc.output("quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_telemetry_messages(batch.select("msg_offset", "kafka_partition", "value")).persist()
        rows = (
            unpivot_metrics(parsed.where("valid").drop("value", "kafka_partition"))
            .withColumnRenamed("EqpID", "EqpId")
            .select(*TABLE_COLUMNS, "msg_offset", F.lit(batch_id).cast("long").alias("batch_id"))
        )
        target.replace_batch(spark, rows, batch_id, batch_size=batch_size, retries=retries)
        write_batch(parsed.where(~F.col("valid")).select("msg_offset", "kafka_partition", "value"), quarantine, batch_id)
        parsed.unpersist()

    messages = table_stream(spark, folder, "telemetry_messages") if source is None else source
    run_to_completion(
        messages.writeStream.option("checkpointLocation", loc.checkpoint)
        .foreachBatch(sink)
    )
    return target.read(spark).select(
        *[F.col(c.upper()).alias(c) for c in TABLE_COLUMNS], F.col("MSG_OFFSET").alias("msg_offset")
    )
