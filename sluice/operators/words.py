"""Word tokens, word counts and running word counts over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import split_keep_leading
from sluice.operators.scan import Scan, Segmentation, running


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Lines split at each single space; leading and inner empty tokens stay and
    trailing ones go, so an empty line gives one empty token and an all-space
    line none. Case, punctuation, tabs and Unicode are kept exactly.
    """
    return lines.select(
        *keep, F.posexplode(split_keep_leading(F.col(value), " ")).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word; the partial aggregate absorbs very frequent words."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    tokens: DataFrame, line: str, segments: Segmentation | None = None
) -> DataFrame:
    """Add ``count``: occurrences of the same word at or before each token.

    Tokens are ordered by ``line`` then ``pos``. A frequent word (or the empty
    token) is split over segments of ``line``, so it is never counted in one
    task.
    """
    return running(tokens, [Scan("count", None, "count")], [line, "pos"], ["word"], segments)


def file_index(tokens: DataFrame, files: Column, file: str = "file", line: str = "line_no") -> DataFrame:
    """For each word and file: ``n`` occurrences, the ``lines`` that hold it and its ``weight`` there.

    The weight is n * ln(files / files with the word): 0 for a word that every file holds.
    ``files`` is the number of all files. Occurrences are added up by line first, so a
    frequent word is combined before it is shuffled, and no task holds all its files.
    """
    by_line = tokens.groupBy("word", file, line).agg(F.count("*").alias("n"))
    by_file = by_line.groupBy("word", file).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(line)).alias("lines"))
    spread = tokens.select("word", file).distinct().groupBy("word").agg(F.count("*").alias("_holding"))
    return by_file.join(spread, "word").select(
        "word", file, "n", "lines", (F.col("n") * F.ln(files / F.col("_holding"))).alias("weight")
    )
