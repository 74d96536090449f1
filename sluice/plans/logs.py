"""Jobs over operator log lines (``log_lines``: ``line_id``, ``file``, ``line_no``, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import words as Wd
from sluice.operators.scan import segment
from sluice.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line: ``line_id``, ``pos`` and ``word``."""
    return Wd.tokenize(_lines(spark, folder), keep=("line_id",))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return Wd.word_count(tokenize_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """At every token: occurrences of the same word so far, by line then position."""
    raw = _lines(spark, folder)
    return Wd.running_word_count(
        tokenize_lines(spark, folder), "line_id", segments=segment(raw, "line_id")
    ).select("line_id", "pos", "word", "count")


def log_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which files and lines hold each word, and how much the word says about each file."""
    raw = _lines(spark, folder)
    tokens = Wd.tokenize(raw, keep=("file", "line_no")).where("word != ''")
    return Wd.file_index(tokens, raw.agg(F.count_distinct("file")).scalar())


# DuckDB statements of the word jobs, for tests.
TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks FROM log_lines),
e AS (SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS i FROM t)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word FROM e
"""
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENIZE_LINES_SQL}) GROUP BY word"
RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count FROM ({TOKENIZE_LINES_SQL})
"""
LOG_SEARCH_INDEX_SQL = f"""
SELECT word, file, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines,
       count(*) * ln((SELECT count(DISTINCT file) FROM log_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM ({TOKENIZE_LINES_SQL}) JOIN log_lines USING (line_id) WHERE word <> '' GROUP BY word, file
"""
