"""Equipment status jobs: the shift-cut status timeline and the reports built on it.

Status messages arrive on a message log. Each equipment's messages, taken in
log order, form a timeline: every message closes the interval the previous one
opened. Intervals are cut at the daily 08:00 shift boundary so each piece
belongs to one shift day. The timeline feeds per-shift-day and per-line status
time reports and a current-status table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import format_local_time, local_epoch_seconds
from sluice.operators.intervals import split_at_day_boundary, status_intervals
from sluice.operators.messages import body_members, parse_status_messages, rewrite_json
from sluice.operators.scan import segment
from sluice.sources.tables import read_table

SHIFT_START_SECONDS = 8 * 3600  # the daily shift boundary, 08:00:00


def shift_start() -> Column:
    """How long after midnight a shift day starts."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(SHIFT_START_SECONDS))


def parsed_status_messages(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "status_messages").select(
        "msg_offset", "kafka_partition", "value"
    )
    return parse_status_messages(raw)


def status_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Status messages the timeline cannot use, kept whole for inspection.

    A message is rejected unless it is a JSON object with a string EqpID, a
    string Puttime of the form yyyy-MM-dd HH:mm:ss naming a real time and an
    object Data with a string EqpStatus. Null bodies are rejected too.
    """
    return (
        parsed_status_messages(spark, folder)
        .where(~F.col("valid"))
        .select("msg_offset", "kafka_partition", "value")
    )


def _timeline(spark: SparkSession, folder: str, cut_when) -> DataFrame:
    messages = parsed_status_messages(spark, folder).where("valid").drop("kafka_partition")
    segments = segment(read_table(spark, folder, "status_messages"), "msg_offset")
    return timeline_pieces(messages, segments, cut_when)


def timeline_pieces(
    messages: DataFrame, segments=None, cut_when=None, keep: Sequence[str] = ()
) -> DataFrame:
    """The timeline of valid parsed ``messages``, one row per piece of an interval.

    ``keep`` names further columns of the closing message to return.
    """
    intervals = status_intervals(
        messages, key="EqpID", status="EqpStatus", time="put_time",
        order="msg_offset", segments=segments,
    )
    guard = cut_when(F.col("start_time"), F.col("end_time")) if cut_when else None
    pieces = split_at_day_boundary(
        intervals, "start_time", "end_time", SHIFT_START_SECONDS, cut_when=guard
    )
    value = rewrite_json(
        body_members(F.col("value")),
        drop=["Data", "Puttime"],
        put={
            "Status": F.col("Status"),
            "start_time": format_local_time(F.col("start_time")),
            "end_time": format_local_time(F.col("end_time")),
        },
    )
    return pieces.select(
        "msg_offset", "piece", "EqpID", "Status", "start_time", "end_time",
        value.alias("value"), *keep,
    )


def equipment_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Status intervals of every equipment, cut at every 08:00, one JSON message per piece.

    Per EqpID, valid messages in log order (redelivered copies count): each
    message after the first closes an interval from the previous message's
    Puttime to its own, with the previous status. Each interval is cut at every
    08:00 strictly inside it. ``value`` is the closing message's JSON without
    Data and Puttime, with Status, start_time and end_time set.
    """
    return _timeline(spark, folder, None)


def _spans(boundary: Column):
    return lambda start, end: (start < boundary) & (boundary < end)


def equipment_status_timeline_as_of(
    spark: SparkSession, folder: str, as_of_date: dt.date = dt.date(2024, 4, 15)
) -> DataFrame:
    """The timeline with a date guard: only intervals spanning 08:00 of ``as_of_date`` are cut.

    Such an interval is cut at every 08:00 inside it, on any day; all other
    intervals stay whole.
    """
    boundary = F.lit(as_of_date).cast("timestamp_ntz") + shift_start()
    return _timeline(spark, folder, _spans(boundary))


def equipment_status_timeline_live(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline guarded by today's date: only intervals spanning 08:00 today are cut."""
    boundary = F.current_date().cast("timestamp_ntz") + shift_start()
    return _timeline(spark, folder, _spans(boundary))


def status_time_by_shift_day(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds and piece count per equipment, 08:00-to-08:00 shift day and status.

    Only forward pieces (start before end) count; each lies in one shift day,
    the date of its start minus eight hours.
    """
    pieces = equipment_status_timeline(spark, folder).where(
        F.col("start_time") < F.col("end_time")
    )
    return (
        pieces.withColumn("shift_day", (F.col("start_time") - shift_start()).cast("date"))
        .groupBy("EqpID", "shift_day", "Status")
        .agg(
            F.sum(local_epoch_seconds(F.col("end_time")) - local_epoch_seconds(F.col("start_time"))).alias("seconds"),
            F.count(F.lit(1)).alias("pieces"),
        )
    )


def line_status_time_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Status time per production line, equipment model and shift day.

    The per-equipment totals are aggregated first, so the join with the
    equipment register sees one row per equipment, day and status; Spark picks
    a broadcast join at run time only when the register is measured small.
    """
    per_eqp = status_time_by_shift_day(spark, folder)
    register = read_table(spark, folder, "equipment").select(
        F.col("eqp_id").alias("EqpID"), "line_no", "eqp_model"
    )
    return (
        per_eqp.join(register, on="EqpID", how="inner")
        .groupBy("line_no", "eqp_model", "shift_day", "Status")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum("pieces").alias("pieces"),
            F.count_distinct("EqpID").alias("equipment_count"),
        )
    )


def equipment_last_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of each equipment: its last-arrived valid message.

    A partial aggregate per equipment (``max_by`` on the log offset) keeps this
    a single small shuffle even for the busiest equipment.
    """
    last = (
        parsed_status_messages(spark, folder)
        .where("valid")
        .groupBy("EqpID")
        .agg(
            F.max_by(
                F.struct(
                    F.col("EqpStatus").alias("Status"),
                    F.col("put_time").alias("since"),
                    F.col("msg_offset"),
                ),
                F.col("msg_offset"),
            ).alias("s")
        )
    )
    return last.select("EqpID", "s.Status", "s.since", "s.msg_offset")


def equipment_status_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """How many equipment of each production line are in each status right now.

    The current status of every equipment (its last-arrived valid message)
    is joined with the equipment register; equipment missing from the
    register are left out.
    """
    register = read_table(spark, folder, "equipment").select(
        F.col("eqp_id").alias("EqpID"), "line_no"
    )
    return (
        equipment_last_status(spark, folder)
        .join(register, on="EqpID", how="inner")
        .groupBy("line_no", "Status")
        .agg(F.count(F.lit(1)).alias("equipment"), F.max("since").alias("latest_change"))
    )


# DuckDB statement of the status jobs over the same tables, registered as views
# under their names. Tests compare the Spark jobs with it.
VALID_STATUS_MESSAGES_SQL = """
SELECT msg_offset, kafka_partition, value,
       value->>'$.EqpID' AS eqp,
       CAST(value->>'$.Puttime' AS TIMESTAMP) AS put_time,
       value->>'$.Data.EqpStatus' AS st
FROM status_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.EqpID') = 'VARCHAR'
  AND json_type(value, '$.Puttime') = 'VARCHAR'
  AND regexp_full_match(value->>'$.Puttime', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(value->>'$.Puttime', '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND json_type(value, '$.Data') = 'OBJECT'
  AND json_type(value, '$.Data.EqpStatus') = 'VARCHAR'
"""

STATUS_MESSAGE_QUARANTINE_SQL = f"""
SELECT msg_offset, kafka_partition, value FROM status_messages
WHERE msg_offset NOT IN (SELECT msg_offset FROM ({VALID_STATUS_MESSAGES_SQL}))
"""


def _timeline_sql(cut_condition: str) -> str:
    return f"""
WITH m AS ({VALID_STATUS_MESSAGES_SQL}),
iv AS (
  SELECT msg_offset, value, eqp,
         lag(st) OVER w AS status, lag(put_time) OVER w AS s, put_time AS e,
         row_number() OVER w AS rn
  FROM m WINDOW w AS (PARTITION BY eqp ORDER BY msg_offset)
),
cut AS (
  SELECT *, CASE WHEN {cut_condition} THEN list_filter(
             generate_series(date_trunc('day', s) + INTERVAL 8 HOUR, greatest(s, e), INTERVAL 1 DAY),
             lambda b: b > s AND b < e) ELSE [] END AS cuts
  FROM iv WHERE rn > 1
),
pts AS (SELECT *, list_concat([s], cuts, [e]) AS p FROM cut),
pieces AS (
  SELECT msg_offset, value, eqp, status, p, unnest(generate_series(1, len(p) - 1)) AS i FROM pts
)
SELECT msg_offset, CAST(i - 1 AS INTEGER) AS piece, eqp AS "EqpID", status AS "Status",
       p[i] AS start_time, p[i + 1] AS end_time,
       json_merge_patch(value, json_object('Data', NULL, 'Puttime', NULL, 'Status', status,
         'start_time', strftime(p[i], '%Y-%m-%d %H:%M:%S'),
         'end_time', strftime(p[i + 1], '%Y-%m-%d %H:%M:%S'))) AS value
FROM pieces
"""


EQUIPMENT_STATUS_TIMELINE_SQL = _timeline_sql("TRUE")

EQUIPMENT_STATUS_TIMELINE_AS_OF_SQL = _timeline_sql(
    "s < TIMESTAMP '2024-04-15 08:00:00' AND TIMESTAMP '2024-04-15 08:00:00' < e"
)

STATUS_TIME_BY_SHIFT_DAY_SQL = f"""
SELECT "EqpID", CAST(start_time - INTERVAL 8 HOUR AS DATE) AS shift_day, "Status",
       CAST(sum(date_diff('second', start_time, end_time)) AS BIGINT) AS seconds,
       count(*) AS pieces
FROM ({EQUIPMENT_STATUS_TIMELINE_SQL}) WHERE start_time < end_time
GROUP BY ALL
"""

LINE_STATUS_TIME_DAILY_SQL = f"""
SELECT e.line_no, e.eqp_model, d.shift_day, d."Status",
       CAST(sum(d.seconds) AS BIGINT) AS seconds, CAST(sum(d.pieces) AS BIGINT) AS pieces,
       count(DISTINCT d."EqpID") AS equipment_count
FROM ({STATUS_TIME_BY_SHIFT_DAY_SQL}) d JOIN equipment e ON d."EqpID" = e.eqp_id
GROUP BY ALL
"""

EQUIPMENT_LAST_STATUS_SQL = f"""
SELECT eqp AS "EqpID", arg_max(st, msg_offset) AS "Status",
       arg_max(put_time, msg_offset) AS since, max(msg_offset) AS msg_offset
FROM ({VALID_STATUS_MESSAGES_SQL}) GROUP BY eqp
"""

EQUIPMENT_STATUS_BY_LINE_SQL = f"""
SELECT e.line_no, s."Status", count(*) AS equipment, max(s.since) AS latest_change
FROM ({EQUIPMENT_LAST_STATUS_SQL}) s JOIN equipment e ON s."EqpID" = e.eqp_id
GROUP BY ALL
"""
