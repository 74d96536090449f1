"""A stored table with one row per key that takes in changes batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.files import child_numbers, delete_folder

CHANGED_BY = "changed_by"
_VERSION = "version="


class KeyedTable:
    """One row per key in ``folder``, merged with an aggregate.

    ``fold`` are aggregates that make one row of a key's stored row and its new rows, and
    that give the same result in any grouping: sums, or the row with the greatest
    position. Each names the column that it reads and writes.

    A merge writes a new version of the whole table beside the old one. A version counts
    only once it is complete, so readers and a merge that is tried again never see half of
    one, and merging a batch again gives the same version as before. Size batches so that
    the table is not much larger than what a batch changes.
    """

    def __init__(self, folder: str, keys: Sequence[str], fold: Sequence[Column]):
        self.folder, self.keys, self.fold = folder, list(keys), list(fold)
        self._made: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_VERSION}{version}"

    def _versions(self, spark: SparkSession) -> list[int]:
        return child_numbers(spark, self.folder, _VERSION, complete=True)

    def merge(self, rows: DataFrame, version: int) -> None:
        """Take in ``rows`` (the keys and the columns of ``fold``) as batch ``version``.

        Keeps the version before, which others may be reading, and deletes older ones that
        this object made.
        """
        spark = rows.sparkSession
        merged = rows.withColumn(CHANGED_BY, F.lit(version).cast("long"))
        earlier = [v for v in self._versions(spark) if v < version]
        if earlier:
            merged = spark.read.parquet(self._path(max(earlier))).unionByName(merged)
        merged.groupBy(*self.keys).agg(*self.fold, F.max(CHANGED_BY).alias(CHANGED_BY)).write.mode(
            "overwrite"
        ).parquet(self._path(version))
        for old in self._made[:-1]:
            delete_folder(spark, self._path(old))
        self._made = [*self._made[-1:], version]

    def next_version(self, spark: SparkSession) -> int:
        return max(self._versions(spark), default=-1) + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest complete version; ``changed_by`` is the last batch with rows of the key."""
        return spark.read.parquet(self._path(max(self._versions(spark))))
