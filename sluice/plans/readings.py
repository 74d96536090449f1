"""Jobs over water-level readings.

``water_readings`` holds one row per delivered reading: ``seq`` (arrival
order), sensor ``id``, event time ``ts`` (epoch seconds), level ``vc``,
input partition ``src_partition`` and ingestion time ``arrived_at``. Running
jobs take readings per sensor in ``seq`` order, redelivered copies included,
and leave out rows with a null id or level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import floor_to, to_instant, utc_day
from sluice.operators import lateness as L
from sluice.operators import running as R
from sluice.operators import transforms as T
from sluice.operators import windows as W
from sluice.operators.scan import Scan, Segmentation, running, segment
from sluice.sources.tables import read_table

FIRST_SENSOR = "ws00000001"
SECOND_SENSOR = "ws00000002"
LEVEL_LIMIT = 10
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
DELAY_SECONDS = 3
LATENESS_SECONDS = 2


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "water_readings")


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an id and a level."""
    rows = readings(spark, folder).select("seq", "id", "ts", "vc")
    return rows.where(F.col("id").isNotNull() & F.col("vc").isNotNull())


def _keyed(spark: SparkSession, folder: str) -> tuple[DataFrame, Segmentation]:
    """Readings with an id and a level, and a segmentation of their arrival order."""
    return _complete(spark, folder), segment(readings(spark, folder), "seq")


def project_sensor_id(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor id of every reading."""
    return T.project_field(readings(spark, folder), "seq", "id")


def square_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The square of every level as a 64-bit integer."""
    return T.square_values(readings(spark, folder).select("seq", "vc"), "vc").select("seq", "square")


def filter_sensor(spark: SparkSession, folder: str, sensor: str = FIRST_SENSOR) -> DataFrame:
    """Readings of one sensor, matched exactly (the filter reaches the Parquet scan)."""
    return T.filter_by_key(readings(spark, folder).select("seq", "id", "ts", "vc"), "id", sensor)


def expand_by_rule(
    spark: SparkSession, folder: str, first: str = FIRST_SENSOR, second: str = SECOND_SENSOR
) -> DataFrame:
    """``first`` emits its ts; ``second`` emits ts then vc; other sensors emit nothing."""
    return T.expand_by_rule(
        readings(spark, folder),
        "id",
        {first: [F.col("ts")], second: [F.col("ts"), F.col("vc")]},
        keep=["seq"],
    )


def route_readings(
    spark: SparkSession, folder: str, first: str = FIRST_SENSOR, second: str = SECOND_SENSOR
) -> DataFrame:
    """Every reading tagged with exactly one route: ``first``, ``second`` or ``main``."""
    return T.route_rows(
        readings(spark, folder).select("seq", "id", "ts", "vc"),
        "id",
        {"first": first, "second": second},
    )


def threshold_alerts(spark: SparkSession, folder: str, limit: int = LEVEL_LIMIT) -> DataFrame:
    """One warning per reading with a level strictly above ``limit``."""
    _, alerts = T.threshold_alerts(readings(spark, folder).select("seq", "id", "ts", "vc"), "vc", limit)
    return alerts


def shard_by_modulo(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Each reading's shard: its level modulo ``n``, non-negative."""
    return T.shard_by_modulo(readings(spark, folder).select("seq", "vc"), "vc", n)


def replicate_to_shards(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Every reading once per shard ``0 .. n - 1``."""
    return T.replicate_to_shards(readings(spark, folder).select("seq", "id", "ts", "vc"), n).select(
        "seq", "shard", "id", "ts", "vc"
    )


def keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """At every reading: its own ts with the sensor's first level."""
    rows, seg = _keyed(spark, folder)
    return R.keyed_reduce(rows, "id", "vc", "seq", segments=seg).select("seq", "id", "ts", "vc")


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """At every reading: the 64-bit sum of the sensor's levels so far."""
    rows, seg = _keyed(spark, folder)
    return R.running_sum(rows, "id", "vc", "seq", segments=seg).select("seq", "id", "ts", "vc", "sum")


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """At every reading: the sensor's mean level so far."""
    rows, seg = _keyed(spark, folder)
    return R.running_avg(rows, "id", "vc", "seq", segments=seg).select("seq", "id", "ts", "vc", "avg")


def running_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading numbered 1, 2, 3, ... in arrival order, all sensors together."""
    raw = readings(spark, folder).select("seq")
    return R.running_row_count(raw, "seq", segments=segment(raw, "seq")).select("seq", "n")


def detect_jumps(
    spark: SparkSession, folder: str, limit: int = LEVEL_LIMIT, initial: int = 0
) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by more than ``limit``."""
    rows, seg = _keyed(spark, folder)
    return R.detect_jumps(rows, "id", "vc", "seq", limit, initial, segments=seg).select(
        "seq", "id", "ts", "current", "previous"
    )


def running_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """At every reading: the sensor's ``k`` highest levels so far, descending."""
    rows, seg = _keyed(spark, folder)
    return R.running_top_k(rows, "id", "vc", "seq", k, segments=seg).select("seq", "id", "top")


def sensor_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The last-arrived reading of every sensor, as a keyed table."""
    last = (
        readings(spark, folder)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("seq", "ts", "vc"), F.col("seq")).alias("r"))
    )
    return last.select("id", "r.seq", "r.ts", "r.vc")


def sensor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: number of readings and the 64-bit total of their levels."""
    rows = _complete(spark, folder)
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total")
    )


def sensor_outages(spark: SparkSession, folder: str, gap: int = 86400) -> DataFrame:
    """Stretches of more than ``gap`` seconds in which a sensor sent nothing.

    A sensor that has been silent for longer than that at the latest time of the whole
    table gets a row without ``next_ts``.
    """
    rows = readings(spark, folder)
    return W.silences(rows, "id", "ts", gap, latest=rows.agg(F.max("ts")).scalar())


def sensor_hourly_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: count, min, max and mean level."""
    rows = _complete(spark, folder)
    return W.level_stats(rows, ["id"], "ts", 3600, "vc").select(
        "id", "window_start", "n", "min_vc", "max_vc", "avg_vc"
    )


def sensor_daily_alerts(spark: SparkSession, folder: str, limit: int = LEVEL_LIMIT) -> DataFrame:
    """Per sensor and UTC day: readings, threshold alerts, level jumps and the top level."""
    rows, seg = _keyed(spark, folder)
    scanned = running(rows, [Scan("prev", "vc", "_prev")], ["seq"], ["id"], seg)
    jump = F.abs(F.col("vc").cast("long") - F.coalesce(F.col("_prev"), F.lit(0))) > F.lit(limit)
    return (
        scanned.withColumn("day", utc_day(F.col("ts")))
        .groupBy("id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("vc") > F.lit(limit)).alias("alerts"),
            F.count_if(jump).alias("jumps"),
            F.max("vc").alias("max_vc"),
        )
    )


def tumbling_summary(spark: SparkSession, folder: str, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per sensor and tumbling window: reading count and the sorted seqs of its readings."""
    rows = readings(spark, folder).select("seq", "id", "ts").where(F.col("id").isNotNull())
    return W.tumbling_summary(rows, ["id"], "ts", size, collect="seq")


def sliding_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each level in 10 s windows sliding every 5 s, all sensors together."""
    return W.sliding_value_counts(
        readings(spark, folder).select("ts", "vc"), "vc", "ts", WINDOW_SECONDS, SLIDE_SECONDS
    )


def window_top_n(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most frequent levels of each sliding window."""
    return W.window_top_n(sliding_value_counts(spark, folder), "vc", n)


def window_value_histogram(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The ``limit`` smallest levels of each sliding window, ascending, with counts."""
    return W.window_value_histogram(sliding_value_counts(spark, folder), "vc", limit)


def _ordered(spark: SparkSession, folder: str, *cols: str) -> tuple[DataFrame, Segmentation]:
    raw = readings(spark, folder)
    return raw.select("seq", "ts", *cols), segment(raw, "seq")


def ordered_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor 10 s window counts under a watermark that allows no disorder."""
    rows, seg = _ordered(spark, folder, "id")
    return L.watermarked_windows(rows, "id", "ts", "seq", WINDOW_SECONDS, 0, seg)


def out_of_order_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor 10 s window counts that wait 3 s for out-of-order readings."""
    rows, seg = _ordered(spark, folder, "id")
    return L.watermarked_windows(rows, "id", "ts", "seq", WINDOW_SECONDS, DELAY_SECONDS, seg)


def idle_tolerant_windows(spark: SparkSession, folder: str) -> DataFrame:
    """10 s window counts per input partition under one watermark over all partitions.

    The watermark follows the greatest event time of any partition, so a
    silent partition holds no window open.
    """
    rows, seg = _ordered(spark, folder, "src_partition")
    return L.watermarked_windows(rows, "src_partition", "ts", "seq", WINDOW_SECONDS, 0, seg)


def classified_readings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Readings with their 10 s window start ``_ws`` and lateness ``class`` (3 s delay, 2 s lateness)."""
    rows, seg = _ordered(spark, folder, *cols)
    return L.classify(rows, "ts", "seq", WINDOW_SECONDS, DELAY_SECONDS, LATENESS_SECONDS, seg)


def windows_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor 10 s window firings: after a 3 s delay, then once per straggler for 2 s more."""
    return L.firings(classified_readings(spark, folder, "id"), "id", "seq", WINDOW_SECONDS)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive after their 10 s window has closed."""
    c = classified_readings(spark, folder, "id", "vc")
    return c.where(F.col("class") == L.LATE).select(
        "seq", "id", "ts", "vc", to_instant(F.col("_ws")).alias("window_start")
    )


def lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per UTC day and lateness class (on_time, refire, late)."""
    c = classified_readings(spark, folder)
    return c.groupBy(utc_day(F.col("ts")).alias("day"), "class").agg(
        F.count(F.lit(1)).alias("readings")
    )


def keyed_timers(spark: SparkSession, folder: str, after: int = 5) -> DataFrame:
    """Event-time timers: one firing per sensor and distinct ``ts + after``."""
    return (
        readings(spark, folder)
        .where(F.col("id").isNotNull())
        .select("id", to_instant(F.col("ts") + F.lit(after)).alias("fire_time"))
        .distinct()
    )


def sliding_top_n(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Top-``n`` levels per sliding window, counting only rows that arrive before it closes.

    A reading counts in each of its two windows unless the greatest earlier
    event time already passed that window's end plus the 3 s delay.
    """
    rows, seg = _ordered(spark, folder, "vc")
    d = L.with_prior_max(rows, "ts", "seq", "_before", seg)
    per_window = d.where(F.col("vc").isNotNull()).select(
        "vc", "_before", F.explode(W.sliding_starts(F.col("ts"), WINDOW_SECONDS, SLIDE_SECONDS)).alias("_ws")
    ).where(~L.window_closed(F.col("_before"), F.col("_ws") + F.lit(WINDOW_SECONDS), DELAY_SECONDS))
    counts = per_window.groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("count")).select(
        to_instant(F.col("_ws") + F.lit(WINDOW_SECONDS)).alias("window_end"), "vc", "count"
    )
    return W.window_top_n(counts, "vc", n)


def approx_distinct_sensors_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per UTC hour (HyperLogLog++, ``rsd`` relative error)."""
    rows = readings(spark, folder).select("id", "ts").where(F.col("id").isNotNull())
    return rows.groupBy(to_instant(floor_to(F.col("ts"), 3600)).alias("hour")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("sensors")
    )


def approx_level_quantiles_daily(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Per sensor and UTC day: exact count and approximate median and 95th percentile.

    ``percentile_approx`` returns values that occur in the data, within a rank
    error of ``n / accuracy``, from a mergeable sketch per group.
    """
    rows = _complete(spark, folder)
    return (
        rows.groupBy("id", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("vc", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_top_levels(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Levels making up at least ``support`` of a UTC day's readings, with their counts.

    Levels are few, so per-day counts come from a partial aggregate per (day,
    level); these are exact, well within the allowed error, and the day totals
    join back as one row per day.
    """
    rows = readings(spark, folder).select("ts", "vc").where(F.col("vc").isNotNull())
    counts = rows.groupBy(utc_day(F.col("ts")).alias("day"), "vc").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("day").agg(F.sum("c").alias("n"))
    return (
        counts.join(totals, "day")
        .where(F.col("c") >= F.lit(support) * F.col("n"))
        .select("day", "vc", F.col("c").cast("double").alias("est_count"))
    )


# DuckDB statements of the reading jobs over the same tables, registered as
# views under their names. Tests compare the Spark jobs with them.
_KEYED = "(SELECT seq, id, ts, vc FROM water_readings WHERE id IS NOT NULL AND vc IS NOT NULL)"
_RUNNING = "WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _utc_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"


def _instant(seconds: str) -> str:
    return f"to_timestamp({seconds})"


PROJECT_SENSOR_ID_SQL = "SELECT seq, id FROM water_readings"
SQUARE_LEVELS_SQL = "SELECT seq, CAST(vc AS BIGINT) * vc AS square FROM water_readings"
FILTER_SENSOR_SQL = "SELECT seq, id, ts, vc FROM water_readings WHERE id = 'ws00000001'"
EXPAND_BY_RULE_SQL = """
SELECT seq, 0 AS pos, CAST(ts AS VARCHAR) AS value FROM water_readings
WHERE id IN ('ws00000001', 'ws00000002')
UNION ALL
SELECT seq, 1 AS pos, CAST(vc AS VARCHAR) AS value FROM water_readings WHERE id = 'ws00000002'
"""
ROUTE_READINGS_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 'ws00000001' THEN 'first'
  WHEN id = 'ws00000002' THEN 'second' ELSE 'main' END AS route FROM water_readings
"""
THRESHOLD_ALERTS_SQL = """
SELECT seq, id, ts, vc, 'water level above threshold' AS message FROM water_readings WHERE vc > 10
"""
SHARD_BY_MODULO_SQL = "SELECT seq, vc, CAST(((vc % 2) + 2) % 2 AS INTEGER) AS shard FROM water_readings"
REPLICATE_TO_SHARDS_SQL = """
SELECT seq, 0 AS shard, id, ts, vc FROM water_readings
UNION ALL SELECT seq, 1 AS shard, id, ts, vc FROM water_readings
"""
KEYED_REDUCE_SQL = f"SELECT seq, id, ts, first_value(vc) OVER w AS vc FROM {_KEYED} {_RUNNING}"
RUNNING_SUM_SQL = f"SELECT seq, id, ts, vc, CAST(sum(vc) OVER w AS BIGINT) AS sum FROM {_KEYED} {_RUNNING}"
RUNNING_AVG_SQL = f"SELECT seq, id, ts, vc, avg(vc) OVER w AS avg FROM {_KEYED} {_RUNNING}"
RUNNING_ROW_COUNT_SQL = "SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM water_readings"
DETECT_JUMPS_SQL = f"""
SELECT seq, id, ts, vc AS current, previous FROM (
  SELECT *, CAST(coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS INTEGER) AS previous
  FROM {_KEYED}) WHERE abs(vc - previous) > 10
"""
RUNNING_TOP_K_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) OVER w, 'DESC'), 1, 3) AS top FROM {_KEYED} {_RUNNING}
"""
SENSOR_LATEST_READING_SQL = """
SELECT id, seq, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM water_readings WHERE id IS NOT NULL) WHERE rn = 1
"""
SENSOR_TOTALS_SQL = f"""
SELECT id, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS total FROM {_KEYED} GROUP BY id
"""
SENSOR_HOURLY_LEVELS_SQL = f"""
SELECT id, {_instant("ts - ts % 3600")} AS window_start, count(*) AS n, min(vc) AS min_vc,
       max(vc) AS max_vc, avg(vc) AS avg_vc
FROM {_KEYED} GROUP BY ALL
"""
SENSOR_DAILY_ALERTS_SQL = f"""
SELECT id, {_utc_day("ts")} AS day, count(*) AS readings, count_if(vc > 10) AS alerts,
       count_if(abs(vc - coalesce(prev, 0)) > 10) AS jumps, max(vc) AS max_vc
FROM (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev FROM {_KEYED})
GROUP BY ALL
"""
_BEFORE = """(SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
  ts - ts % 10 AS ws FROM water_readings)"""


def _watermarked_sql(key: str, delay: int) -> str:
    return f"""
SELECT {key}, {_instant("ws")} AS window_start, {_instant("ws + 10")} AS window_end, count(*) AS count
FROM {_BEFORE} WHERE (before IS NULL OR before < ws + 10 + {delay}) AND {key} IS NOT NULL
GROUP BY ALL
"""


ORDERED_WINDOWS_SQL = _watermarked_sql("id", 0)
OUT_OF_ORDER_WINDOWS_SQL = _watermarked_sql("id", 3)
IDLE_TOLERANT_WINDOWS_SQL = _watermarked_sql("src_partition", 0)
_CLASSIFIED = f"""(SELECT *, CASE WHEN before >= ws + 15 THEN 'late' WHEN before >= ws + 13 THEN 'refire'
  ELSE 'on_time' END AS class FROM {_BEFORE})"""
LATE_ROWS_SQL = f"""
SELECT seq, id, ts, vc, {_instant("ws")} AS window_start FROM {_CLASSIFIED} WHERE class = 'late'
"""
LATENESS_REPORT_SQL = f"""
SELECT {_utc_day("ts")} AS day, class, count(*) AS readings FROM {_CLASSIFIED} GROUP BY ALL
"""
WINDOWS_WITH_LATENESS_SQL = f"""
WITH c AS (SELECT * FROM {_CLASSIFIED} WHERE class <> 'late' AND id IS NOT NULL),
base AS (SELECT id, ws, count_if(class = 'on_time') AS b FROM c GROUP BY ALL),
re AS (SELECT c.id, c.ws, row_number() OVER (PARTITION BY c.id, c.ws ORDER BY seq) AS j
       FROM c WHERE class = 'refire')
SELECT id, {_instant("ws")} AS window_start, {_instant("ws + 10")} AS window_end,
       CAST(1 AS INTEGER) AS firing, b AS count FROM base WHERE b > 0
UNION ALL
SELECT re.id, {_instant("re.ws")}, {_instant("re.ws + 10")},
       CAST(j + CASE WHEN b > 0 THEN 1 ELSE 0 END AS INTEGER), b + j
FROM re JOIN base ON re.id = base.id AND re.ws = base.ws
"""
KEYED_TIMERS_SQL = f"""
SELECT DISTINCT id, {_instant("ts + 5")} AS fire_time FROM water_readings WHERE id IS NOT NULL
"""
TUMBLING_SUMMARY_SQL = f"""
SELECT id, {_instant("ts - ts % 10")} AS window_start, {_instant("ts - ts % 10 + 10")} AS window_end,
       count(*) AS count, list(seq ORDER BY seq) AS seqs
FROM water_readings WHERE id IS NOT NULL GROUP BY id, ts - ts % 10
"""
_SLIDING = """(SELECT seq, ts, vc, ts - ts % 5 AS ws FROM water_readings WHERE vc IS NOT NULL
  UNION ALL SELECT seq, ts, vc, ts - ts % 5 - 5 AS ws FROM water_readings WHERE vc IS NOT NULL)"""
SLIDING_VALUE_COUNTS_SQL = f"""
SELECT {_instant("ws + 10")} AS window_end, vc, count(*) AS count FROM {_SLIDING} GROUP BY ws, vc
"""


def _ranked_sql(counts: str, order: str, limit: int) -> str:
    return f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, vc, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY {order}) AS rank FROM ({counts}))
WHERE rank <= {limit}
"""


WINDOW_TOP_N_SQL = _ranked_sql(SLIDING_VALUE_COUNTS_SQL, "count DESC, vc ASC", 2)
WINDOW_VALUE_HISTOGRAM_SQL = _ranked_sql(SLIDING_VALUE_COUNTS_SQL, "vc ASC", 100)
SLIDING_TOP_N_SQL = _ranked_sql(
    f"""SELECT {_instant("s.ws + 10")} AS window_end, s.vc, count(*) AS count FROM {_SLIDING} s
    JOIN {_BEFORE} b ON s.seq = b.seq WHERE b.before IS NULL OR b.before < s.ws + 13 GROUP BY s.ws, s.vc""",
    "count DESC, vc ASC",
    2,
)
SENSOR_OUTAGES_SQL = """
SELECT id, ts AS last_ts, next_ts, coalesce(next_ts, (SELECT max(ts) FROM water_readings)) - ts AS seconds
FROM (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT id, ts FROM water_readings WHERE id IS NOT NULL))
WHERE coalesce(next_ts, (SELECT max(ts) FROM water_readings)) - ts > 86400
"""
