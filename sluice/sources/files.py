"""Text files, generated sequences and partitioned file outputs.

Readers return one row per line in a ``value`` column. Writers put each value
of a partition column in its own ``col=value`` folder, which is how routed,
sharded and dated outputs are laid out; the streaming writers use Spark's
file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """A bounded scan of text files: one ``value`` row per line; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def generate_sequence(
    spark: SparkSession, count: int | None = None, per_second: int = 1, prefix: str = "Number:"
) -> DataFrame:
    """``prefix`` followed by 0, 1, 2, ...: ``count`` rows in batch, or an endless rate-limited stream.

    With ``count`` the rows come from ``spark.range`` in parallel; without it
    the ``rate`` source emits ``per_second`` rows each second.
    """
    if count is not None:
        return spark.range(count).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", per_second)
        .load()
        .select(F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"))
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` with one folder per value of ``by`` (routes, shards, dates)."""
    df.write.mode(mode).partitionBy(*by).format(fmt).save(path)


def dated_text_writer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    date: Column | None = None,
    max_records_per_file: int | None = None,
) -> DataStreamWriter:
    """A writer of ``value`` lines as UTF-8 text into one ``dt=yyyy-MM-dd`` folder per date.

    ``date`` defaults to the processing date. Every micro-batch starts new files,
    and ``max_records_per_file`` caps the rows of one. The file sink's commit log
    makes the output exactly-once.
    """
    d = date if date is not None else F.current_date()
    writer = (
        stream.select(F.col("value").cast("string").alias("value"), F.date_format(d, "yyyy-MM-dd").alias("dt"))
        .writeStream.format("text")
        .partitionBy("dt")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.option("maxRecordsPerFile", max_records_per_file) if max_records_per_file else writer


def write_dated_text(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    date: Column | None = None,
    trigger_seconds: int = 10,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Keep archiving a stream with :func:`dated_text_writer`, in new files every ``trigger_seconds``."""
    writer = dated_text_writer(stream, path, checkpoint, date, max_records_per_file)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, which may be in any store that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_numbers(spark: SparkSession, folder: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` in ``folder``, with ``complete`` only of finished writes."""
    location, files = file_system(spark, folder)
    if not files.exists(location):
        return []
    found = []
    for child in files.listStatus(location):
        name = child.getPath().getName()
        done = not complete or files.exists(file_system(spark, f"{folder}/{name}/_SUCCESS")[0])
        if name.startswith(prefix) and done:
            found.append(int(name.removeprefix(prefix)))
    return found


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    location, files = file_system(spark, path)
    files.delete(location, True)
