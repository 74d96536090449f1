"""Stream sources, idempotent micro-batch sinks and running a query to completion.

Sources are replayable file streams, so a query can stop and resume from its
checkpoint. A run takes all files that are there in one micro-batch, and jobs
that follow arrival order sort it by their order column, so neither the number
nor the times of the files matter. Message-log
sources (Kafka) are in :mod:`sluice.sources.kafka` and plug into the same
operators.

Sinks written from ``foreachBatch`` put each micro-batch under its own
``batch=<id>`` folder with overwrite semantics: a retried batch replaces its
own output instead of adding to it, which makes the write exactly-once
together with the checkpointed source offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluice.sources.files import child_numbers, delete_folder, file_system
from sluice.sources.keyed import KeyedTable
from sluice.sources.tables import table_path

BATCH = "batch"
_made: set[str] = set()  # state folders that this process wrote


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read stored table ``name`` of ``folder`` as a stream, all available files at once by default.

    ``max_files_per_trigger`` limits a micro-batch; jobs that depend on arrival
    order then need files that follow it, and raise where they do not. A table
    stored as a single Parquet file is picked out of ``folder`` with a file-name
    filter; a table stored as a folder of files is streamed whole.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location, files = file_system(spark, path)
    if files.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def state_path(root: str, part: str, batch_id: int) -> str:
    return f"{root}/state/{part}/{BATCH}={batch_id}"


def read_state(spark: SparkSession, root: str, part: str, batch_id: int, schema) -> DataFrame:
    """What the micro-batch before ``batch_id`` left under ``part``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(state_path(root, part, batch_id - 1))


def write_state(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Leave state for the next micro-batch.

    The state before stays, as this micro-batch may be tried again; older state that this
    process wrote is deleted.
    """
    path = state_path(root, part, batch_id)
    df.write.mode("overwrite").parquet(path)
    _made.add(path)
    old = state_path(root, part, batch_id - 2)
    if old in _made:
        delete_folder(df.sparkSession, old)
        _made.remove(old)


def last_batch(spark: SparkSession, root: str, part: str) -> int | None:
    """The last micro-batch that left state under ``part``, which every batch must write."""
    return max(child_numbers(spark, f"{root}/state/{part}", f"{BATCH}="), default=None)


def follow_order(
    batch: DataFrame, order: str, root: str, batch_id: int, partition: str | None = None
) -> int | None:
    """Check that a micro-batch continues after the previous one in ``order``.

    With ``partition`` each input partition has positions of its own, as in a message log.
    Returns the greatest value of earlier batches, or None. Raises when a row is at or
    below the last one of its partition, because results that depend on arrival order would
    be wrong.
    """
    spark = batch.sparkSession
    own = F.col(partition) if partition else F.lit(0)
    last = {r.part: r.last for r in read_state(spark, root, "position", batch_id, "part int, last bigint").collect()}
    before = max(last.values(), default=None)
    found = batch.groupBy(own.cast("int").alias("part")).agg(F.min(order).alias("low"), F.max(order).alias("high"))
    for part, low, high in found.where("low is not null").collect():
        if part in last and low <= last[part]:
            where = f" in partition {part}" if partition else ""
            raise ValueError(f"{order} {low} arrived after {last[part]}{where}: the input does not follow its order")
        last[part] = high
    write_state(spark.createDataFrame(list(last.items()), "part int, last bigint"), root, "position", batch_id)
    return before


def with_last_rows(rows: DataFrame, key: str, order: str, root: str, batch_id: int) -> DataFrame:
    """A micro-batch together with the last earlier row of every key.

    Running values over the result continue where the previous batch stopped. ``_new``
    tells the batch's own rows from earlier ones.
    """
    earlier = read_state(rows.sparkSession, root, "last_rows", batch_id, rows.schema)
    together = earlier.unionByName(rows)
    # A value for each column, unlike whole rows, can be aggregated without sorting.
    last = together.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in rows.columns if c != key])
    write_state(last.select(*rows.columns), root, "last_rows", batch_id)
    return earlier.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``folder/batch=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/{BATCH}={batch_id}")


def batch_sink(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) micro-batch idempotently."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, folder, batch_id)

    return sink


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All micro-batch outputs of a :func:`batch_sink`, with their ``batch`` id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def merging(stream: DataFrame, table: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """A writer that merges every micro-batch of ``stream`` into ``table``.

    The table is all the state there is: a micro-batch that is tried again after a stop
    starts from the version before it. Rows with the greatest ``changed_by`` are what the
    last micro-batch changed.
    """
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.merge)


def run_to_completion(writer: DataStreamWriter) -> None:
    """Process everything available now, however long it takes; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
