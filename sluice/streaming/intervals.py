"""Loading published status pieces back into a table of whole intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import parse_local_time
from sluice.operators.pieces import join_cut_pieces, with_cut_days
from sluice.session import new_work_dir
from sluice.streaming.runner import (
    last_batch,
    read_state,
    run_to_completion,
    table_stream,
    write_batch,
    write_state,
)

KEY = ["EqpID", "Status"]
INTERVAL = (
    "EqpID string, Status string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "_opens array<int>, _closes array<int>"
)
POSITION = "kafka_partition int, msg_offset bigint"
PIECE_BODY = "struct<EqpID:variant,Status:variant,start_time:variant,end_time:variant>"


def parse_pieces(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``piece``, the equipment, status and times of a published interval, null if it is not valid.

    Equipment and status must be JSON strings, the times ``yyyy-MM-dd HH:mm:ss`` text that
    names real times, the start before the end.
    """

    def fields(body: Column) -> Column:
        times = [parse_local_time(J.as_string(body[name])).alias(name) for name in ("start_time", "end_time")]
        return F.struct(*[J.as_string(body[name]).alias(name) for name in KEY], *times)

    piece = J.bind(F.try_variant_get(J.parse(F.col(value)), "$", PIECE_BODY), fields)
    parsed = df.withColumn("_piece", piece)
    valid = F.expr("_piece.EqpID is not null and _piece.Status is not null and _piece.start_time < _piece.end_time")
    return parsed.withColumn("piece", F.when(valid, F.col("_piece"))).drop("_piece")


def _from_positions(start: Mapping[int, int]) -> Column:
    """Whether a message is at or behind the start position of its partition, if that has one."""
    before = [(F.col("kafka_partition") == p) & (F.col("msg_offset") < offset) for p, offset in start.items()]
    skipped = F.lit(False)
    for condition in before:
        skipped = skipped | condition
    return ~skipped


def timeline_topic_to_table(
    spark: SparkSession, folder: str | None = None, root: str | None = None,
    source: DataFrame | None = None, start: Mapping[int, int] | None = None,
) -> DataFrame:
    """A table of whole status intervals, kept from a topic of pieces that were cut at 08:00.

    Reads ``source``, a stream with ``kafka_partition``, ``msg_offset`` and ``value`` (see
    :func:`sluice.sources.kafka.read_kafka`), or the stored topic in ``folder``. ``start``
    gives the first offset to read for some partitions; the others are read from their first
    message. Pieces may come in any order, in any partition and more than once. One that
    continues a stored interval replaces it with the longer one.

    Each micro-batch leaves a new version of the table and of the positions reached
    (:func:`reached_positions`), and writes rejected messages to ``root/quarantine``. A stop
    at any moment loses nothing: with the same ``root`` the next run goes on from there.
    """
    root = root or new_work_dir(spark, "timeline_intervals")
    if source is None:
        source = table_stream(spark, folder, "status_pieces").withColumnRenamed("kafka_offset", "msg_offset")
    wanted = source.select("kafka_partition", "msg_offset", "value").where(_from_positions(start or {}))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = parse_pieces(batch).persist()
        stored = read_state(session, root, "intervals", batch_id, INTERVAL)
        pieces = with_cut_days(parsed.where("piece is not null").select("piece.*"), "start_time", "end_time")
        whole = join_cut_pieces(stored.unionByName(pieces), KEY, "start_time", "end_time")
        write_state(whole, root, "intervals", batch_id)
        write_batch(parsed.where("piece is null").drop("piece"), f"{root}/quarantine", batch_id)
        reached = read_state(session, root, "positions", batch_id, POSITION).unionByName(
            parsed.select("kafka_partition", "msg_offset")
        )
        write_state(reached.groupBy("kafka_partition").agg(F.max("msg_offset").alias("msg_offset")), root, "positions", batch_id)
        parsed.unpersist()

    run_to_completion(wanted.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step))
    return _latest(spark, root, "intervals", INTERVAL).select(*KEY, "start_time", "end_time").distinct()


def _latest(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    last = last_batch(spark, root, part)
    return read_state(spark, root, part, 0 if last is None else last + 1, schema)


def reached_positions(spark: SparkSession, root: str) -> DataFrame:
    """The last offset taken from every partition by :func:`timeline_topic_to_table`."""
    return _latest(spark, root, "positions", POSITION)


# DuckDB statement of the whole intervals, for tests.
TIMELINE_INTERVALS_SQL = """
WITH RECURSIVE fields AS (
  SELECT value->>'$.EqpID' AS eqp, value->>'$.Status' AS st,
         CASE WHEN json_type(value, '$.start_time') = 'VARCHAR' THEN value->>'$.start_time' END AS s,
         CASE WHEN json_type(value, '$.end_time') = 'VARCHAR' THEN value->>'$.end_time' END AS e
  FROM status_pieces
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.EqpID') = 'VARCHAR' AND json_type(value, '$.Status') = 'VARCHAR'),
timed AS (
  SELECT eqp, st, try_strptime(s, '%Y-%m-%d %H:%M:%S') AS s, try_strptime(e, '%Y-%m-%d %H:%M:%S') AS e FROM fields
  WHERE regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
pieces AS (
  SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM timed WHERE s < e)),
links AS (
  SELECT a.n AS a, b.n AS b FROM pieces a JOIN pieces b
  ON a.eqp = b.eqp AND a.st = b.st AND a.e = b.s AND strftime(a.e, '%H:%M:%S') = '08:00:00'),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT n AS origin, n FROM pieces UNION SELECT r.origin, w.b FROM reached r JOIN both_ways w ON r.n = w.a),
grouped AS (SELECT n, min(origin) AS chain FROM reached GROUP BY n)
SELECT DISTINCT eqp AS "EqpID", st AS "Status", s AS start_time, e AS end_time FROM (
  SELECT eqp, st, min(s) AS s, max(e) AS e FROM pieces JOIN grouped USING (n) GROUP BY eqp, st, chain)
"""
