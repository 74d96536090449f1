"""Change-log jobs for the plant database's water sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.changelog import decode_changes, keyed_changes, row_versions
from sluice.session import new_work_dir
from sluice.sources.keyed import KeyedTable
from sluice.sources.tables import read_table, written

SENSOR_ROW = "struct<id:string,ts:bigint,vc:int>"


def change_log_decode(
    spark: SparkSession, folder: str, db: str = "plant", table: str = "water_sensor"
) -> DataFrame:
    """Typed change rows of ``db.table`` from the change log, redeliveries included."""
    events = read_table(spark, folder, "cdc_events").select("event_seq", "value")
    return decode_changes(events, SENSOR_ROW, db, table).select(
        "event_seq", "op", "before", "after", "pos", "source_ts_ms", "ts_ms"
    )


def table_copy(folder: str) -> KeyedTable:
    """A stored copy of a table: for each row key the event with the greatest log position.

    Deletes stay as such, so that an older event that arrives later can't bring a row back.
    """
    return KeyedTable(folder, ["_k"], [F.max_by("event", F.col("event.pos")).alias("event")])


def present_rows(copy: DataFrame) -> DataFrame:
    """The rows that a :func:`table_copy` has now."""
    return copy.where("event.op <> 'd'").select("event.after.id", "event.after.ts", "event.after.vc", "event.pos")


def change_log_apply(
    spark: SparkSession, folder: str, db: str = "plant", table: str = "water_sensor", root: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of ``db.table`` and return its present rows.

    The copy in ``root`` is created if missing. Merging the same events again changes nothing.
    """
    copy = table_copy(f"{root or new_work_dir(spark, 'change_log_apply')}/table")
    copy.merge(keyed_changes(change_log_decode(spark, folder, db, table), "id"), copy.next_version(spark))
    return present_rows(copy.read(spark))


def change_log_history(
    spark: SparkSession, folder: str, db: str = "plant", table: str = "water_sensor"
) -> DataFrame:
    """Every version of every row of ``db.table`` with the time it was valid.

    The table as of any moment is the rows with ``valid_from`` at or before it and
    ``valid_to`` after it or null. Decoded changes are written once, as cutting the log
    into segments and following it both need them.
    """
    changes = change_log_decode(spark, folder, db, table).select("op", "before", "after", "pos", "source_ts_ms")
    return row_versions(written(changes, "changes"), "id").select(
        "id", "ts", "vc", "pos", "next_pos",
        F.timestamp_millis("since_ms").alias("valid_from"), F.timestamp_millis("until_ms").alias("valid_to"),
    )


# DuckDB statements of the change-log jobs, for tests.
CHANGE_LOG_DECODE_SQL = """
SELECT event_seq, value->>'$.op' AS op,
  CASE WHEN json_type(value, '$.before') = 'OBJECT' THEN {'id': value->>'$.before.id',
    'ts': CAST(value->>'$.before.ts' AS BIGINT), 'vc': CAST(value->>'$.before.vc' AS INTEGER)} END AS before,
  CASE WHEN json_type(value, '$.after') = 'OBJECT' THEN {'id': value->>'$.after.id',
    'ts': CAST(value->>'$.after.ts' AS BIGINT), 'vc': CAST(value->>'$.after.vc' AS INTEGER)} END AS after,
  CAST(value->>'$.source.pos' AS BIGINT) AS pos, CAST(value->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms,
  CAST(value->>'$.ts_ms' AS BIGINT) AS ts_ms
FROM cdc_events WHERE value->>'$.source.db' = 'plant' AND value->>'$.source.table' = 'water_sensor'
"""
CHANGE_LOG_APPLY_SQL = f"""
SELECT after.id AS id, after.ts AS ts, after.vc AS vc, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before.id ELSE after.id END
                               ORDER BY pos DESC) AS rn
  FROM ({CHANGE_LOG_DECODE_SQL})) WHERE rn = 1 AND op <> 'd'
"""
CHANGE_LOG_HISTORY_SQL = f"""
SELECT after.id AS id, after.ts AS ts, after.vc AS vc, pos, next_pos,
       make_timestamptz(source_ts_ms * 1000) AS valid_from, make_timestamptz(until_ms * 1000) AS valid_to
FROM (SELECT *, lead(pos) OVER w AS next_pos, lead(source_ts_ms) OVER w AS until_ms FROM (
    SELECT DISTINCT ON (key, pos) * FROM (
      SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS key FROM ({CHANGE_LOG_DECODE_SQL}))
    WHERE key IS NOT NULL)
  WINDOW w AS (PARTITION BY key ORDER BY pos))
WHERE op <> 'd'
"""
