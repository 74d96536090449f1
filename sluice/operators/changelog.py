"""Decoding a database change log and applying it to a table copy.

Events follow the common change-event JSON form: ``before`` and ``after`` row
images, ``op`` (``r`` snapshot read, ``c`` create, ``u`` update, ``d``
delete), ``ts_ms`` and a ``source`` block naming the database, the table and
the log position ``pos`` that orders changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.scan import Scan, running

SOURCE_SCHEMA = "struct<connector:string,name:string,ts_ms:bigint,snapshot:string,db:string,table:string,server_id:bigint,pos:bigint>"


def change_event_schema(row_schema: str) -> str:
    return (
        f"struct<before:{row_schema},after:{row_schema},source:{SOURCE_SCHEMA},"
        "op:string,ts_ms:bigint>"
    )


def decode_changes(
    events: DataFrame, row_schema: str | StructType, db: str, table: str, value: str = "value"
) -> DataFrame:
    """The events of ``db.table`` as typed rows: ``op, before, after, pos, source_ts_ms, ts_ms``.

    Other tables are dropped; ``before`` and ``after`` are null where the JSON
    has null. Every other column of ``events`` is kept.
    """
    rs = row_schema if isinstance(row_schema, str) else row_schema.simpleString()
    e = F.from_json(F.col(value), change_event_schema(rs))
    others = [c for c in events.columns if c != value]
    return (
        events.select(*others, e.alias("_e"))
        .where((F.col("_e.source.db") == F.lit(db)) & (F.col("_e.source.table") == F.lit(table)))
        .select(
            *others,
            F.col("_e.op").alias("op"),
            F.col("_e.before").alias("before"),
            F.col("_e.after").alias("after"),
            F.col("_e.source.pos").alias("pos"),
            F.col("_e.source.ts_ms").alias("source_ts_ms"),
            F.col("_e.ts_ms").alias("ts_ms"),
        )
    )


def change_key(key: str):
    """The row key of an event: from ``after``, or from ``before`` for deletes."""
    return F.when(F.col("op") == "d", F.col(f"before.{key}")).otherwise(F.col(f"after.{key}"))


def keyed_changes(changes: DataFrame, key: str) -> DataFrame:
    """Changes as ``_k`` (the row key) and ``event`` (``op``, ``after`` and ``pos``); those without a key are dropped."""
    return changes.select(change_key(key).alias("_k"), F.struct("op", "after", "pos").alias("event")).where(
        F.col("_k").isNotNull()
    )


def apply_changes(changes: DataFrame, key: str) -> DataFrame:
    """The table after all changes: per key, the event with the greatest ``pos`` decides.

    A delete removes the key; any other event sets the row to ``after``.
    Redelivered events share a ``pos`` and change nothing. One partial
    aggregate per key, so a busy key needs no single-task pass over its log.
    Result columns: the fields of ``after`` and ``pos``.
    """
    last = (
        changes.withColumn("_k", change_key(key))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.max_by(F.struct("op", "after", "pos"), F.col("pos")).alias("_last"))
    )
    return last.where(F.col("_last.op") != "d").select("_last.after.*", "_last.pos")


def row_versions(changes: DataFrame, key: str) -> DataFrame:
    """Every version that each row of the table has had, with the change that ended it.

    Each event but a delete starts a version, even if it alters nothing, and the key's
    next event ends it. Events that share a ``pos`` are copies of one change. Result
    columns: the fields of ``after``, ``pos`` and ``since_ms`` of the change that started
    the version, ``next_pos`` and ``until_ms`` of the one that ended it, null for versions
    still in place. Those versions are what :func:`apply_changes` returns.
    """
    rows = changes.select(change_key(key).alias("_k"), "pos", "op", "after", F.col("source_ts_ms").alias("since_ms"))
    copies = running(rows, [Scan("prev", "pos", "_before")], ["pos"], ["_k"])
    once = copies.where(F.col("_before").isNull() | (F.col("_before") != F.col("pos"))).drop("_before")
    ended = running(once, [Scan("next", "pos", "next_pos"), Scan("next", "since_ms", "until_ms")], ["pos"], ["_k"])
    return ended.where(F.col("op") != "d").select("after.*", "pos", "since_ms", "next_pos", "until_ms")


def snapshot_as_changes(
    snapshot: DataFrame, row_columns: list[str], pos: int = 0, ts_ms: int | None = None
) -> DataFrame:
    """Turn a table snapshot into change rows (``op`` ``r``) that :func:`apply_changes` merges.

    Every snapshot row becomes a read event at log position ``pos``; changes
    from the log with a greater position then win, as they do after a
    database snapshot.
    """
    return snapshot.select(
        F.lit("r").alias("op"),
        F.lit(None).cast(snapshot.select(F.struct(*row_columns)).schema[0].dataType).alias("before"),
        F.struct(*row_columns).alias("after"),
        F.lit(pos).cast("long").alias("pos"),
        F.lit(None).cast("long").alias("source_ts_ms"),
        F.lit(ts_ms).cast("long").alias("ts_ms"),
    )
