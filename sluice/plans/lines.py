"""Jobs over raw reading lines (``reading_lines``: ``seq``, ``value`` = ``id,ts,vc`` text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.parsing import split_readings
from sluice.operators.transforms import connect_map as connect_inputs
from sluice.operators.transforms import union_all
from sluice.sources.tables import read_table


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the lines that parse; see :func:`sensor_line_quarantine`."""
    good, _ = split_readings(reading_lines(spark, folder))
    return good


def sensor_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse as ``id,ts,vc``, with their seq, for inspection."""
    _, bad = split_readings(reading_lines(spark, folder))
    return bad


def union_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels from typed readings, parsed lines and gate flows in one integer column."""
    readings = read_table(spark, folder, "water_readings").select(
        F.lit("water_readings").alias("source"), "seq", F.col("vc").alias("level")
    )
    good, _ = split_readings(reading_lines(spark, folder))
    lines = good.select(F.lit("reading_lines").alias("source"), "seq", F.col("vc").alias("level"))
    flows = read_table(spark, folder, "gate_flows").select(
        F.lit("gate_flows").alias("source"), "seq", F.col("v").alias("level")
    )
    return union_all(readings, lines, flows)


def connect_map(spark: SparkSession, folder: str) -> DataFrame:
    """Levels as text from typed readings and raw lines unchanged, in one text column."""
    return connect_inputs(
        read_table(spark, folder, "water_readings"),
        reading_lines(spark, folder),
        [F.lit("water_readings").alias("source"), "seq", F.col("vc").cast("string").alias("value")],
        [F.lit("reading_lines").alias("source"), "seq", "value"],
    )


# DuckDB statements of the line jobs, for tests.
_FIELDS = """(SELECT seq, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM reading_lines)"""
_ACCEPTED = f"""(SELECT seq, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc FROM {_FIELDS}
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)"""
PARSE_SENSOR_LINES_SQL = f"SELECT seq, id, ts, vc FROM {_ACCEPTED}"
UNION_LEVELS_SQL = f"""
SELECT 'water_readings' AS source, seq, vc AS level FROM water_readings
UNION ALL SELECT 'reading_lines', seq, vc FROM {_ACCEPTED}
UNION ALL SELECT 'gate_flows', seq, v FROM gate_flows
"""
CONNECT_MAP_SQL = """
SELECT 'water_readings' AS source, seq, CAST(vc AS VARCHAR) AS value FROM water_readings
UNION ALL SELECT 'reading_lines', seq, value FROM reading_lines
"""
READINGS_TABLE_SQL = f"SELECT id, ts, vc FROM {_ACCEPTED}"
PUBLISHED_LINES_SQL = "SELECT value FROM reading_lines"
SENSOR_LINE_QUARANTINE_SQL = f"SELECT seq, value FROM reading_lines WHERE seq NOT IN (SELECT seq FROM {_ACCEPTED})"
NUMBERED_LINES_SQL = "SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM reading_lines"
ARCHIVED_LINES_SQL = "SELECT unnest(string_split(value, chr(10))) AS value FROM reading_lines"
