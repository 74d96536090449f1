"""Jobs pairing gate openings with gate flows.

``gate_openings`` (``seq``, gate ``key``, ``ts`` epoch seconds) and
``gate_flows`` (the same plus flow volume ``v``) are two event streams. Both
form one arrival order by ``seq``, openings first on equal ``seq``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import floor_to, to_instant
from sluice.operators import joins as J
from sluice.operators.scan import Scan, Segmentation, running, segment
from sluice.sources.tables import read_table

WINDOW_SECONDS = 5
LOWER_SECONDS = -2
UPPER_SECONDS = 2
DELAY_SECONDS = 3


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "gate_openings").select("seq", "key", "ts"),
        read_table(spark, folder, "gate_flows").select("seq", "key", "ts", "v"),
    )


def _prefixed(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        left.select(F.col("seq").alias("left_seq"), "key", F.col("ts").alias("left_ts")),
        right.select(F.col("seq").alias("right_seq"), "key", F.col("ts").alias("right_ts"), "v"),
    )


def _segments(spark: SparkSession, folder: str) -> Segmentation:
    left, right = _sides(spark, folder)
    return segment(left.select("seq").unionByName(right.select("seq")), "seq")


PAIR_COLUMNS = ["left_seq", "right_seq", "key", "left_ts", "right_ts"]


def window_join(spark: SparkSession, folder: str, size: int = WINDOW_SECONDS) -> DataFrame:
    """Openings and flows of the same gate in the same ``size``-second tumbling window."""
    left, right = _prefixed(*_sides(spark, folder))
    return J.window_join(left, right, "key", "ts", size).select(
        *PAIR_COLUMNS, "v", to_instant(F.col("_ws")).alias("window_start")
    )


def interval_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    lp, rp = _prefixed(left, right)
    return J.interval_join(lp, rp, "key", "ts", LOWER_SECONDS, UPPER_SECONDS)


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each opening with the flows of the same gate from 2 s before to 2 s after it."""
    return interval_pairs(*_sides(spark, folder)).select(*PAIR_COLUMNS, "v")


def interval_join_with_late(spark: SparkSession, folder: str) -> DataFrame:
    """The interval join under a 3 s joint watermark, late rows of each side set apart.

    Rows of ``kind`` ``pair`` are the matches of on-time rows; ``left_late``
    and ``right_late`` rows are the late rows of each side, which join
    nothing.
    """
    left, right = _sides(spark, folder)
    lm, rm = J.late_sides(left, right, "ts", "seq", DELAY_SECONDS, _segments(spark, folder))
    pairs = interval_pairs(lm.where(~F.col("late")), rm.where(~F.col("late"))).select(
        F.lit("pair").alias("kind"), *PAIR_COLUMNS
    )
    left_late = lm.where("late").select(
        F.lit("left_late").alias("kind"), F.col("seq").alias("left_seq"),
        F.lit(None).cast("bigint").alias("right_seq"), "key",
        F.col("ts").alias("left_ts"), F.lit(None).cast("int").alias("right_ts"),
    )
    right_late = rm.where("late").select(
        F.lit("right_late").alias("kind"), F.lit(None).cast("bigint").alias("left_seq"),
        F.col("seq").alias("right_seq"), "key",
        F.lit(None).cast("int").alias("left_ts"), F.col("ts").alias("right_ts"),
    )
    return pairs.unionByName(left_late).unionByName(right_late)


def window_join_closed(spark: SparkSession, folder: str, size: int = WINDOW_SECONDS) -> DataFrame:
    """The window join with rows dropped once the joint watermark has passed their window."""
    left, right = _sides(spark, folder)
    lm, rm = J.closed_window_drops(left, right, "ts", "seq", size, _segments(spark, folder))
    lp, rp = _prefixed(lm.where(~F.col("late")), rm.where(~F.col("late")))
    return J.window_join(lp, rp, "key", "ts", size).select(
        *PAIR_COLUMNS, "v", to_instant(F.col("_ws")).alias("window_start")
    )


def interval_join_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of :func:`interval_join_with_late`."""
    return interval_join_with_late(spark, folder).where(F.col("kind") == "pair").drop("kind")


def gate_join_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per gate and UTC hour of the opening: matched pairs, distinct openings, flow volume."""
    pairs = interval_pairs(*_sides(spark, folder))
    return pairs.groupBy("key", to_instant(floor_to(F.col("left_ts"), 3600)).alias("hour")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("left_seq").alias("openings"),
        F.sum(F.col("v").cast("long")).alias("volume"),
    )


def gate_opening_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Flows and volume of every gate opening until the gate opened again.

    A flow belongs to the latest opening at or before it, however long ago. Repeated
    deliveries count once, arrival order doesn't matter, and openings without a flow stay.
    Flows are added up by second first; openings and flows then form one feed in time, on
    which each flow meets the opening that the segmented scan carries along.
    """
    left, right = _sides(spark, folder)
    segments = segment(left.select("ts").unionByName(right.select("ts")), "ts")
    openings = left.select("key", "ts").distinct().withColumn("opened_ts", F.col("ts"))
    flows = (
        right.select("key", "ts", "v")
        .distinct()
        .groupBy("key", "ts")
        .agg(F.count("*").alias("flows"), F.sum(F.col("v").cast("long")).alias("volume"))
    )
    feed = openings.unionByName(flows, allowMissingColumns=True).withColumn("_flow", F.col("opened_ts").isNull())
    # openings come first within a second
    owned = running(feed, [Scan("last", "opened_ts", "_opening")], ["ts", "_flow"], ["key"], segments)
    volumes = (
        owned.where("_opening is not null")
        .groupBy("key", F.col("_opening").alias("opened_ts"))
        .agg(
            F.coalesce(F.sum("flows"), F.lit(0)).alias("flows"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        )
    )
    by_opening = replace(segments, column="opened_ts")
    return running(volumes, [Scan("next", "opened_ts", "next_ts")], ["opened_ts"], ["key"], by_opening).select(
        "key", "opened_ts", "next_ts", "flows", "volume"
    )


# DuckDB statements of the gate jobs, for tests.
WINDOW_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.key, l.ts AS left_ts, r.ts AS right_ts, r.v,
       to_timestamp(l.ts - l.ts % 5) AS window_start
FROM gate_openings l JOIN gate_flows r ON l.key = r.key AND l.ts - l.ts % 5 = r.ts - r.ts % 5
"""
INTERVAL_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.key, l.ts AS left_ts, r.ts AS right_ts, r.v
FROM gate_openings l JOIN gate_flows r ON l.key = r.key AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
"""
_BOTH = """(SELECT *, max(lt) OVER w AS ml, max(rt) OVER w AS mr FROM (
    SELECT seq, key, ts, NULL AS v, 0 AS side, ts AS lt, NULL AS rt FROM gate_openings
    UNION ALL SELECT seq, key, ts, v, 1, NULL, ts FROM gate_flows)
  WINDOW w AS (ORDER BY seq, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""
_MARKED = f"""(SELECT *, coalesce(ml IS NOT NULL AND mr IS NOT NULL AND ts < least(ml, mr) - 3, false) AS late
  FROM {_BOTH})"""
INTERVAL_JOIN_WITH_LATE_SQL = f"""
WITH m AS {_MARKED}
SELECT 'pair' AS kind, l.seq AS left_seq, r.seq AS right_seq, l.key, CAST(l.ts AS INTEGER) AS left_ts,
       CAST(r.ts AS INTEGER) AS right_ts
FROM m l JOIN m r ON l.side = 0 AND r.side = 1 AND NOT l.late AND NOT r.late AND l.key = r.key
  AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
UNION ALL SELECT 'left_late', seq, NULL, key, ts, NULL FROM m WHERE side = 0 AND late
UNION ALL SELECT 'right_late', NULL, seq, key, NULL, ts FROM m WHERE side = 1 AND late
"""
INTERVAL_JOIN_STREAM_SQL = f"""
SELECT left_seq, right_seq, key, left_ts, right_ts FROM ({INTERVAL_JOIN_WITH_LATE_SQL}) WHERE kind = 'pair'
"""
WINDOW_JOIN_STREAM_SQL = f"""
WITH m AS (SELECT *, coalesce(ml IS NOT NULL AND mr IS NOT NULL AND least(ml, mr) >= ts - ts % 5 + 5, false) AS late
  FROM {_BOTH})
SELECT l.seq AS left_seq, r.seq AS right_seq, l.key, CAST(l.ts AS INTEGER) AS left_ts,
       CAST(r.ts AS INTEGER) AS right_ts, CAST(r.v AS INTEGER) AS v, to_timestamp(l.ts - l.ts % 5) AS window_start
FROM m l JOIN m r ON l.side = 0 AND r.side = 1 AND NOT l.late AND NOT r.late AND l.key = r.key
  AND l.ts - l.ts % 5 = r.ts - r.ts % 5
"""
GATE_JOIN_HOURLY_SQL = f"""
SELECT key, to_timestamp(left_ts - left_ts % 3600) AS hour, count(*) AS pairs,
       count(DISTINCT left_seq) AS openings, CAST(sum(v) AS BIGINT) AS volume
FROM ({INTERVAL_JOIN_SQL}) GROUP BY ALL
"""
GATE_OPENING_VOLUMES_SQL = """
WITH o AS (SELECT key, ts, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS next_ts
           FROM (SELECT DISTINCT key, ts FROM gate_openings WHERE key IS NOT NULL)),
f AS (SELECT DISTINCT key, ts, v FROM gate_flows)
SELECT o.key, o.ts AS opened_ts, o.next_ts, count(f.ts) AS flows, CAST(coalesce(sum(f.v), 0) AS BIGINT) AS volume
FROM o LEFT JOIN f ON f.key = o.key AND f.ts >= o.ts AND (o.next_ts IS NULL OR f.ts < o.next_ts)
GROUP BY ALL
"""
