"""Jobs over the true status history of equipment.

The status timeline follows arrival order, so a late message makes an interval run
backwards. Here messages are put in the order of their own times, repeats count once,
and runs of the same status become one period. Stoppages, the worst moment of a
production line and readings by status build on that history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import local_epoch_seconds, parse_local_time
from sluice.operators.asof import join_latest
from sluice.operators.intervals import peak_overlap, split_at_day_boundary, status_periods
from sluice.operators.scan import Segmentation, segment
from sluice.plans.status import SHIFT_START_SECONDS, VALID_STATUS_MESSAGES_SQL, parsed_status_messages, shift_start
from sluice.plans.telemetry import TIMED_METRICS_SQL, VALID_TELEMETRY_SQL, valid_telemetry
from sluice.sources.tables import read_table, written

STOPPED = "DOWN"
ALARM = "alarm_code"


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One status per equipment and time: ``EqpID``, ``at`` (local seconds), ``put_time``, ``EqpStatus``.

    Messages that repeat equipment, time and status count once, where they first arrived.
    Of different statuses at one time the one that arrived last counts.
    """
    once = (
        parsed_status_messages(spark, folder)
        .where("valid")
        .groupBy("EqpID", "put_time", "EqpStatus")
        .agg(F.min("msg_offset").alias("first"))
    )
    last = once.groupBy("EqpID", "put_time").agg(F.max(F.struct("first", "EqpStatus")).alias("last"))
    return last.select("EqpID", local_epoch_seconds(F.col("put_time")).alias("at"), "put_time", "last.EqpStatus")


def message_times(spark: SparkSession, folder: str) -> Segmentation:
    """Segments of the time ``at``, planned from append times, which cost no parsing."""
    appended = read_table(spark, folder, "status_messages").select(F.unix_seconds("kafka_ts").alias("at"))
    return segment(appended, "at")


def _made_once(df: DataFrame, name: str, segments: Segmentation) -> DataFrame:
    """``df``, written first if there are several segments: a scan then reads its rows more than once."""
    return written(df, name) if segments.count > 1 else df


def _periods(changes: DataFrame, segments: Segmentation) -> DataFrame:
    periods = status_periods(changes, "EqpID", "EqpStatus", "put_time", "at", segments)
    return periods.withColumnRenamed("EqpStatus", "Status")


def equipment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged status per equipment, without gaps, in the order of message times.

    Late and repeated messages change nothing but what they say about their own time.
    The last period of an equipment is open: its ``end_time`` is null.
    """
    segments = message_times(spark, folder)
    changes = _made_once(status_changes(spark, folder), "status_changes", segments)
    return _periods(changes, segments).select("EqpID", "Status", "start_time", "end_time")


def _alarms(spark: SparkSession, folder: str) -> DataFrame:
    code = F.try_element_at("_metrics", F.lit(ALARM))
    alarms = valid_telemetry(spark, folder).where(J.is_string(code))
    alarms = alarms.select(
        "EqpID",
        "msg_offset",
        F.try_variant_get(code, "$", "string").alias("alarm_code"),
        parse_local_time(F.col("Puttime")).alias("alarm_time"),
    )
    return alarms.where("alarm_time is not null").withColumn("at", local_epoch_seconds(F.col("alarm_time")))


def equipment_stoppages(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which an equipment was down, with its line, model and the last alarm before it.

    An open stoppage has neither ``end_time`` nor ``seconds``. The alarm may be of any age.
    """
    segments = message_times(spark, folder)
    changes = _made_once(status_changes(spark, folder), "status_changes", segments)
    stops = _made_once(_periods(changes, segments).where(F.col("Status") == STOPPED), "stoppages", segments)
    alarms = _made_once(_alarms(spark, folder), "alarms", segments)
    told = join_latest(stops, alarms, "EqpID", "at", ["alarm_code", "alarm_time"], "msg_offset", segments)
    register = read_table(spark, folder, "equipment").select(F.col("eqp_id").alias("EqpID"), "line_no", "eqp_model")
    return told.join(register, "EqpID", "left").select(
        "EqpID",
        "start_time",
        "end_time",
        (local_epoch_seconds(F.col("end_time")) - F.col("at")).alias("seconds"),
        "line_no",
        "eqp_model",
        "alarm_code",
        "alarm_time",
    )


def line_peak_stops(spark: SparkSession, folder: str) -> DataFrame:
    """How many equipment of a production line were down at once at worst, per 08:00-to-08:00 shift day.

    Open stoppages last until the latest message. Equipment that is not in the register
    is left out, as are days on which nothing was down.
    """
    changes = written(status_changes(spark, folder), "status_changes")
    latest = changes.agg(F.max("put_time")).scalar()
    stops = _periods(changes, message_times(spark, folder)).where(F.col("Status") == STOPPED)
    register = read_table(spark, folder, "equipment").select(F.col("eqp_id").alias("EqpID"), "line_no")
    stops = stops.join(register, "EqpID").select(
        "line_no", "start_time", F.coalesce("end_time", latest).alias("end_time")
    )
    days = split_at_day_boundary(stops, "start_time", "end_time", SHIFT_START_SECONDS).withColumn(
        "shift_day", (F.col("start_time") - shift_start()).cast("date")
    )
    return peak_overlap(days, ["line_no", "shift_day"], "start_time", "end_time")


def telemetry_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """What each numeric metric reads in each status of the equipment, per model.

    A message belongs to the status that its equipment had at the message's time; those
    from before the first status are left out. Messages find their status before their
    metrics become rows, so the as-of join moves one row for each message.
    """
    numbers = F.transform_values(
        F.map_filter("_metrics", lambda _, v: J.is_number(v)), lambda _, v: F.try_variant_get(v, "$", "double")
    )
    messages = valid_telemetry(spark, folder).select(
        "EqpID", "EqpModel", parse_local_time(F.col("Puttime")).alias("put_time"), numbers.alias("numbers")
    )
    messages = messages.where("put_time is not null and size(numbers) > 0").select(
        "EqpID", "EqpModel", "numbers", local_epoch_seconds(F.col("put_time")).alias("at")
    )
    changes = status_changes(spark, folder).withColumnRenamed("EqpStatus", "Status")
    told = join_latest(messages, changes, "EqpID", "at", ["Status"], segments=message_times(spark, folder))
    values = told.where("Status is not null").select("EqpID", "EqpModel", "Status", F.explode("numbers").alias("Col", "value"))
    return values.groupBy("EqpModel", "Col", "Status").agg(
        F.count("*").alias("n"),
        F.count_distinct("EqpID").alias("equipment"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


# DuckDB statements of the same results, for tests.
_CHANGES = f"""(
SELECT eqp, put_time, arg_max(st, first) AS st FROM (
  SELECT eqp, put_time, st, min(msg_offset) AS first FROM ({VALID_STATUS_MESSAGES_SQL}) GROUP BY ALL)
GROUP BY ALL)"""
EQUIPMENT_STATUS_HISTORY_SQL = f"""
SELECT eqp AS "EqpID", st AS "Status", put_time AS start_time,
       lead(put_time) OVER (PARTITION BY eqp ORDER BY put_time) AS end_time
FROM (SELECT *, lag(st) OVER (PARTITION BY eqp ORDER BY put_time) AS before FROM {_CHANGES})
WHERE before IS DISTINCT FROM st
"""
EQUIPMENT_STOPPAGES_SQL = f"""
WITH alarms AS (
  SELECT value->>'$.EqpID' AS eqp, try_strptime(value->>'$.Puttime', '%Y-%m-%d %H:%M:%S') AS alarm_time,
         arg_max(value->>'$.Data.{ALARM}', msg_offset) AS alarm_code
  FROM ({VALID_TELEMETRY_SQL})
  WHERE json_type(value, '$.Data.{ALARM}') = 'VARCHAR'
    AND regexp_full_match(value->>'$.Puttime', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(value->>'$.Puttime', '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL)
SELECT h."EqpID", start_time, end_time, date_diff('second', start_time, end_time) AS seconds,
       e.line_no, e.eqp_model, a.alarm_code, a.alarm_time
FROM ({EQUIPMENT_STATUS_HISTORY_SQL}) h
ASOF LEFT JOIN alarms a ON h."EqpID" = a.eqp AND h.start_time >= a.alarm_time
LEFT JOIN equipment e ON e.eqp_id = h."EqpID"
WHERE h."Status" = '{STOPPED}'
"""
LINE_PEAK_STOPS_SQL = f"""
WITH stops AS (
  SELECT e.line_no, h.start_time AS s,
         coalesce(h.end_time, (SELECT max(put_time) FROM ({VALID_STATUS_MESSAGES_SQL}))) AS e
  FROM ({EQUIPMENT_STATUS_HISTORY_SQL}) h JOIN equipment e ON e.eqp_id = h."EqpID" WHERE h."Status" = '{STOPPED}'),
days AS (
  SELECT line_no, day, greatest(s, day + INTERVAL 8 HOUR) AS s, least(e, day + INTERVAL 32 HOUR) AS e FROM (
    SELECT *, unnest(generate_series(date_trunc('day', s - INTERVAL 8 HOUR), e, INTERVAL 1 DAY)) AS day FROM stops)
  WHERE greatest(s, day + INTERVAL 8 HOUR) < least(e, day + INTERVAL 32 HOUR)),
moments AS (SELECT line_no, day, s AS t FROM days UNION SELECT line_no, day, e FROM days),
levels AS (
  SELECT m.line_no, m.day, m.t, count(d.s) AS level,
         lead(m.t) OVER (PARTITION BY m.line_no, m.day ORDER BY m.t) AS next
  FROM moments m LEFT JOIN days d ON d.line_no = m.line_no AND d.day = m.day AND d.s <= m.t AND m.t < d.e
  GROUP BY m.line_no, m.day, m.t),
top AS (SELECT line_no, day, max(level) AS peak FROM levels GROUP BY ALL)
SELECT line_no, CAST(day AS DATE) AS shift_day, peak, min(t) AS peak_start,
       CAST(sum(date_diff('second', t, next)) AS BIGINT) AS peak_seconds
FROM levels JOIN top USING (line_no, day) WHERE level = peak GROUP BY ALL
"""
TELEMETRY_BY_STATUS_SQL = f"""
SELECT t."EqpModel", t."Col", h."Status", count(*) AS n, count(DISTINCT t."EqpId") AS equipment,
       min(CAST(atom AS DOUBLE)) AS min_value, max(CAST(atom AS DOUBLE)) AS max_value,
       avg(CAST(atom AS DOUBLE)) AS avg_value
FROM (SELECT * FROM {TIMED_METRICS_SQL} WHERE jtype IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND put_time IS NOT NULL) t
ASOF JOIN ({EQUIPMENT_STATUS_HISTORY_SQL}) h ON t."EqpId" = h."EqpID" AND t.put_time >= h.start_time
GROUP BY ALL
"""
