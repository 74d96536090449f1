"""Intermediate tables in shared storage, and joins that broadcast only a side of checked size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_work_dir

BROADCAST_ROWS = 1_000_000
ARROW_ROWS = 512
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _short_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in small batches: the usual 10,000 rows can be too large for a worker."""
    before = spark.conf.get(_ARROW_ROWS)
    spark.conf.set(_ARROW_ROWS, min(ARROW_ROWS, int(before)) if int(before) > 0 else ARROW_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_ROWS, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files: work is not repeated, results that depend
    on the order of evaluation are fixed, and a lost executor costs no lineage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with _short_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slice_bits(rows: int) -> int:
    """How many bits of a hash to slice ``rows`` rows by, for totals in two levels.

    Slices grow with the square root of the rows, so that neither the slices nor
    the rows of one slice become many: 51,000 rows make 1,024 slices, 25 billion
    make a million.
    """
    return rows.bit_length() // 2 + 2


def join_narrow(df: DataFrame, narrow: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a stored table of a few short columns.

    The table is broadcast when it has at most ``BROADCAST_ROWS`` rows; a
    larger one is joined by shuffling both sides.
    """
    if narrow.count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return df.join(narrow, on, how)
