"""Keyed timers on a stream: each reading sets a timer for its sensor.

Timers are not cancelled by later readings, so this is not an inactivity
timeout: every reading produces a firing (readings of one sensor that set the
same timer time share one). Built on ``transformWithStateInPandas``, whose
timers live in the checkpointed state store and survive a restart.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.session import new_work_dir
from sluice.streaming.runner import table_stream

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIRING_SCHEMA = "id string, fire_time timestamp"


def timer_processor(after_ms: int) -> StatefulProcessor:
    """A processor registering a processing-time timer ``after_ms`` after each row's arrival.

    Defined inside a function so it is shipped to the Python workers by value.
    """

    class ProcessingTimeTimers(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            for _ in rows:
                pass
            self.handle.registerTimer(now + after_ms)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            fire_ms = expiredTimerInfo.getExpiryTimeInMs()
            yield pd.DataFrame({"id": [key[0]], "fire_time": [pd.Timestamp(fire_ms, unit="ms")]})

        def close(self) -> None:
            pass

    return ProcessingTimeTimers()


def _all_fired(query: StreamingQuery, after_seconds: float) -> bool:
    """Whether a micro-batch without input has ended that began after the last timer was due.

    A micro-batch takes all input there is, so one without input means that all
    has been read. Timers count from the start of the batch that read their row.
    """
    begun = [(pd.Timestamp(p["timestamp"]), p["numInputRows"]) for p in query.recentProgress]
    last_input = max((at for at, rows in begun if rows), default=begun[0][0] if begun else None)
    due = pd.Timedelta(seconds=after_seconds + 1)
    return any(not rows and at > last_input + due for at, rows in begun)


def processing_time_timers(
    spark: SparkSession, folder: str, root: str | None = None, after_seconds: int = 5,
    deadline_seconds: float | None = None,
) -> DataFrame:
    """Per sensor, a processing-time timer ``after_seconds`` after its readings arrive.

    Firings are appended to a file sink. The query runs with a one-second
    trigger until all input is read and every timer has fired, then stops. With
    ``deadline_seconds`` it raises if that takes longer. Timers need the RocksDB state store,
    which is selected for this query only.
    """
    root = root or new_work_dir(spark, "processing_time_timers")
    readings = table_stream(spark, folder, "water_readings").where(F.col("id").isNotNull()).select("id", "seq")
    firings = readings.groupBy("id").transformWithStateInPandas(
        statefulProcessor=timer_processor(after_seconds * 1000),
        outputStructType=FIRING_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        query = (
            firings.writeStream.format("parquet")
            .option("path", f"{root}/firings")
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(processingTime="1 second")
            .start()
        )
    finally:
        if previous:
            spark.conf.set(STATE_STORE_CONF, previous)
        else:
            spark.conf.unset(STATE_STORE_CONF)
    try:
        started = time.monotonic()
        while not _all_fired(query, after_seconds):
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            if deadline_seconds is not None and time.monotonic() - started > deadline_seconds:
                raise TimeoutError(f"timers still open after {deadline_seconds} s")
            time.sleep(0.3)
    finally:
        query.stop()
    return spark.read.schema(FIRING_SCHEMA).parquet(f"{root}/firings")
