"""Jobs that write their results: routed, sharded, split and quarantined outputs.

Each function runs a job from :mod:`sluice.plans` and writes what it
produces under the given paths, reading its input once where it has several
outputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.operators.parsing import split_readings
from sluice.operators.transforms import threshold_alerts as split_alerts
from sluice.operators.words import tokenize, word_count
from sluice.plans import lines, readings, status, telemetry
from sluice.sources.files import read_text, write_partitioned
from sluice.sources.jdbc import JdbcTarget


def write_routes(spark: SparkSession, folder: str, out: str) -> None:
    """Each reading into the folder of its one route: ``route=first|second|main``."""
    write_partitioned(readings.route_readings(spark, folder), out, ["route"])


def write_shards(spark: SparkSession, folder: str, out: str, n: int = 2) -> None:
    """Readings partitioned by shard, one ``shard=k`` folder per shard."""
    rows = readings.readings(spark, folder).select("seq", "id", "ts", "vc")
    write_partitioned(rows.withColumn("shard", F.pmod(F.col("vc"), F.lit(n))), out, ["shard"])


def write_threshold_outputs(spark: SparkSession, folder: str, main: str, alerts: str, limit: int = 10) -> None:
    """Every reading unchanged to ``main``; one warning per reading above ``limit`` to ``alerts``."""
    rows, warn = split_alerts(readings.readings(spark, folder).select("seq", "id", "ts", "vc"), "vc", limit)
    rows.write.mode("overwrite").parquet(main)
    warn.write.mode("overwrite").parquet(alerts)


def write_parsed_lines(spark: SparkSession, folder: str, out: str, quarantine: str) -> None:
    """Parsed readings to ``out``; lines that do not parse, with seq and value, to ``quarantine``."""
    good, bad = split_readings(lines.reading_lines(spark, folder))
    good.write.mode("overwrite").parquet(out)
    bad.write.mode("overwrite").parquet(quarantine)


def write_status_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Rejected status messages to a quarantine table."""
    status.status_message_quarantine(spark, folder).write.mode("overwrite").parquet(out)


def write_late_rows(spark: SparkSession, folder: str, out: str) -> None:
    """Readings that arrive after their window closed, to their own table."""
    readings.late_rows(spark, folder).write.mode("overwrite").parquet(out)


def write_lateness_outputs(spark: SparkSession, folder: str, firings_out: str, late_out: str) -> None:
    """Window firings under allowed lateness to ``firings_out``, late readings to ``late_out``.

    Rows are classified once and the classification is reused by both
    outputs.
    """
    from sluice.functions.time import to_instant
    from sluice.operators import lateness as L

    classified = readings.classified_readings(spark, folder, "id", "vc").persist()
    try:
        L.firings(classified, "id", "seq", readings.WINDOW_SECONDS).write.mode("overwrite").parquet(firings_out)
        classified.where(F.col("class") == L.LATE).select(
            "seq", "id", "ts", "vc", to_instant(F.col("_ws")).alias("window_start")
        ).write.mode("overwrite").parquet(late_out)
    finally:
        classified.unpersist()


def load_telemetry(
    spark: SparkSession, folder: str, url: str, table: str, quarantine: str,
    batch_size: int = 10, retries: int = 3, load_id: int = 0,
) -> None:
    """Load the long telemetry table into a database and rejected messages into a quarantine.

    Rows are inserted with JDBC batches of ``batch_size`` and the load is
    retried up to ``retries`` times; rows of an earlier attempt with the same
    ``load_id`` are deleted first, so a retry does not insert twice.
    """
    target = JdbcTarget(url, table)
    target.create_if_missing(
        spark,
        "EqpLetter CLOB, Puttime CLOB, EqpId CLOB, EqpBlk CLOB, EqpModel CLOB, Col CLOB, Value CLOB, "
        "msg_offset BIGINT, batch_id BIGINT",
    )
    rows = telemetry.telemetry_to_table(spark, folder).withColumn("batch_id", F.lit(load_id).cast("long"))
    target.replace_batch(spark, rows, load_id, batch_size=batch_size, retries=retries)
    telemetry.telemetry_quarantine(spark, folder).write.mode("overwrite").parquet(quarantine)


def word_count_of_files(spark: SparkSession, path: str):
    """Occurrences of each word over the lines of the text files under ``path``."""
    return word_count(tokenize(read_text(spark, path)))
