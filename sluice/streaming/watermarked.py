"""Streams under an arrival-order watermark that carries over from batch to batch.

Spark advances a streaming watermark once per micro-batch, so which rows it
drops depends on where batches happen to begin and end. The jobs here apply
the rule row by row instead: within a micro-batch the greatest earlier event
time comes from the segmented scan, seeded with the maxima left by the
previous micro-batch. Each micro-batch then writes, under its batch id,

* its results (pairs, or windows that closed during the batch);
* ``state``: the new maxima (one row) and the rows or partial counts that may
  still take part in a future result.

The next micro-batch reads the state of batch ``id - 1`` (Structured Streaming
numbers batches consecutively, also across a restart). A retried batch reads
the same state and rewrites its own outputs, so the job is exactly-once. Only
rows that a future row can still match are buffered, which bounds the state
by the watermark span rather than by the input.

The two gate streams are unioned into one stream. Within a micro-batch rows are
ordered by ``seq``; a micro-batch with rows that belong before those of an
earlier one is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import to_instant
from sluice.operators.joins import interval_join, window_join
from sluice.operators.scan import Scan, running
from sluice.operators.windows import sliding_starts, top_per_window, window_start
from sluice.session import new_work_dir
from sluice.streaming.runner import (
    BATCH,
    follow_order,
    last_batch,
    read_batches,
    read_state,
    run_to_completion,
    state_path,
    table_stream,
    write_batch,
    write_state,
)

GATE_ROW = "seq bigint, key string, ts int, v int, _side int"
_MAXIMA = "ml bigint, mr bigint"


def _seed(spark: SparkSession, root: str, batch_id: int) -> tuple:
    rows = read_state(spark, root, "maxima", batch_id, _MAXIMA).collect()
    return (rows[0].ml, rows[0].mr) if rows else (None, None)


def gate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Gate openings (``_side`` 0) and flows (``_side`` 1) as one stream."""
    left = table_stream(spark, folder, "gate_openings").select(
        "seq", "key", "ts", F.lit(None).cast("int").alias("v"), F.lit(0).alias("_side")
    )
    right = table_stream(spark, folder, "gate_flows").select(
        "seq", "key", "ts", "v", F.lit(1).alias("_side")
    )
    return left.unionByName(right)


def _mark(batch: DataFrame, seed: tuple) -> DataFrame:
    """Add ``ml``/``mr``: the greatest left/right ts of all earlier rows, across batches."""
    d = batch.withColumn("_lt", F.when(F.col("_side") == 0, F.col("ts"))).withColumn(
        "_rt", F.when(F.col("_side") == 1, F.col("ts"))
    )
    scanned = running(
        d,
        [Scan("max", "_lt", "_ml", inclusive=False), Scan("max", "_rt", "_mr", inclusive=False)],
        ["seq", "_side"],
    )
    sl, sr = (F.lit(s).cast("bigint") for s in seed)
    return scanned.withColumn("ml", F.greatest(sl, F.col("_ml").cast("bigint"))).withColumn(
        "mr", F.greatest(sr, F.col("_mr").cast("bigint"))
    ).drop("_lt", "_rt", "_ml", "_mr")


def _maxima_after(batch: DataFrame, seed: tuple) -> DataFrame:
    sl, sr = (F.lit(s).cast("bigint") for s in seed)
    return batch.agg(
        F.greatest(sl, F.max(F.when(F.col("_side") == 0, F.col("ts"))).cast("bigint")).alias("ml"),
        F.greatest(sr, F.max(F.when(F.col("_side") == 1, F.col("ts"))).cast("bigint")).alias("mr"),
    )


def _joint_mark(maxima: DataFrame):
    """The maxima row and the joint watermark ``min(ml, mr)`` (None until both sides are seen)."""
    row = maxima.collect()[0]
    wm = None if row.ml is None or row.mr is None else min(row.ml, row.mr)
    return row, wm


def _both_seen() -> F.Column:
    return F.col("ml").isNotNull() & F.col("mr").isNotNull()


def _split_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = rows.where(F.col("_side") == 0).select(
        F.col("seq").alias("left_seq"), "key", F.col("ts").alias("left_ts"), *(
            [F.col("_new").alias("_lnew")] if "_new" in rows.columns else [])
    )
    right = rows.where(F.col("_side") == 1).select(
        F.col("seq").alias("right_seq"), "key", F.col("ts").alias("right_ts"), "v", *(
            [F.col("_new").alias("_rnew")] if "_new" in rows.columns else [])
    )
    return left, right


def interval_join_stream(
    spark: SparkSession, folder: str, root: str | None = None,
    lower: int = -2, upper: int = 2, delay: int = 3,
) -> DataFrame:
    """Streaming interval join of gate openings and flows with bounded join state.

    A row is late when both sides have earlier rows and its ts is below
    ``min(m_left, m_right) - delay``; late rows go to side outputs and join
    nothing. Pairs involving a row of the current micro-batch are emitted in
    that batch. A buffered row is dropped once no future on-time row of the
    other side can fall within its interval.
    """
    root = root or new_work_dir(spark, "interval_join_stream")
    out, late_out = f"{root}/pairs", f"{root}/late"

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "seq", root, batch_id)
        seed = _seed(spark, root, batch_id)
        marked = _mark(batch, seed).persist()
        late = _both_seen() & (F.col("ts") < F.least("ml", "mr") - F.lit(delay))
        write_batch(marked.where(late).select("seq", "key", "ts", "_side"), late_out, batch_id)
        buffered = read_state(spark, root, "rows", batch_id, GATE_ROW).withColumn("_new", F.lit(False))
        fresh = marked.where(~late).select("seq", "key", "ts", "v", "_side").withColumn("_new", F.lit(True))
        rows = buffered.unionByName(fresh)
        left, right = _split_sides(rows)
        pairs = interval_join(left, right, "key", "ts", lower, upper).where(F.col("_lnew") | F.col("_rnew"))
        write_batch(pairs.select("left_seq", "right_seq", "key", "left_ts", "right_ts"), out, batch_id)
        maxima = _maxima_after(batch, seed)
        row, wm = _joint_mark(maxima)
        # A future on-time row has ts >= wm - delay, so a row whose interval
        # ends before that can no longer match.
        keep = rows if wm is None else rows.where(
            F.col("ts") + F.lit(max(upper, -lower)) >= F.lit(wm - delay)
        )
        write_state(keep.select("seq", "key", "ts", "v", "_side"), root, "rows", batch_id)
        write_state(spark.createDataFrame([row], _MAXIMA), root, "maxima", batch_id)
        marked.unpersist()

    run_to_completion(
        gate_stream(spark, folder).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step)
    )
    return read_batches(spark, out).drop(BATCH)


def window_join_stream(
    spark: SparkSession, folder: str, root: str | None = None, size: int = 5
) -> DataFrame:
    """Streaming window join that emits each window's pairs once the window closes.

    A row is dropped when both sides have earlier rows and
    ``min(m_left, m_right)`` has reached its window end. Rows of open windows
    are buffered; when the joint watermark passes a window's end its pairs are
    emitted and its rows released. Windows still open at the end of the input
    are flushed by :func:`window_join_stream` when it returns.
    """
    root = root or new_work_dir(spark, "window_join_stream")
    out = f"{root}/pairs"

    def pairs_of(rows: DataFrame) -> DataFrame:
        left, right = _split_sides(rows)
        return window_join(left, right, "key", "ts", size).select(
            "left_seq", "right_seq", "key", "left_ts", "right_ts", "v",
            to_instant(F.col("_ws")).alias("window_start"),
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "seq", root, batch_id)
        seed = _seed(spark, root, batch_id)
        marked = _mark(batch, seed).persist()
        end = window_start(F.col("ts"), size) + F.lit(size)
        dropped = _both_seen() & (F.least("ml", "mr") >= end)
        buffered = read_state(spark, root, "rows", batch_id, GATE_ROW)
        rows = buffered.unionByName(marked.where(~dropped).select("seq", "key", "ts", "v", "_side"))
        row, wm = _joint_mark(_maxima_after(batch, seed))
        closed = F.lit(wm is not None) & (F.lit(wm) >= window_start(F.col("ts"), size) + F.lit(size))
        tagged = rows.withColumn("_closed", F.coalesce(closed, F.lit(False)))
        write_batch(pairs_of(tagged.where("_closed")), out, batch_id)
        write_state(tagged.where(~F.col("_closed")).select("seq", "key", "ts", "v", "_side"), root, "rows", batch_id)
        write_state(spark.createDataFrame([row], _MAXIMA), root, "maxima", batch_id)
        marked.unpersist()

    query_root = f"{root}/checkpoint"
    run_to_completion(gate_stream(spark, folder).writeStream.option("checkpointLocation", query_root).foreachBatch(step))
    return read_batches(spark, out).drop(BATCH).unionByName(pairs_of(_open_rows(spark, root)))


def _open_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows still buffered after the last micro-batch: the windows flushed at end of input."""
    last = last_batch(spark, root, "maxima")
    if last is None:
        return spark.createDataFrame([], GATE_ROW)
    return spark.read.schema(GATE_ROW).parquet(state_path(root, "rows", last))


COUNT_ROW = "_ws bigint, vc int, count bigint"
READING_ROW = "seq bigint, ts bigint, vc int"


def sliding_top_n_stream(
    spark: SparkSession, folder: str, root: str | None = None,
    n: int = 2, size: int = 10, slide: int = 5, delay: int = 3,
) -> DataFrame:
    """Streaming top-``n`` levels per sliding window, each window emitted once after it closes.

    A reading counts in a window unless the greatest earlier event time has
    already passed that window's end plus ``delay``. Partial counts of open
    windows are kept as state; a window is ranked and emitted in the batch
    that closes it. Windows open at the end of the input are flushed when the
    function returns.
    """
    root = root or new_work_dir(spark, "sliding_top_n_stream")
    out = f"{root}/top"

    def rank(counts: DataFrame) -> DataFrame:
        return top_per_window(
            counts.select(to_instant(F.col("_ws") + F.lit(size)).alias("window_end"), "vc", "count"),
            "vc", n,
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "seq", root, batch_id)
        prev = read_state(spark, root, "maxima", batch_id, "m bigint").collect()
        seed = prev[0].m if prev else None
        scanned = running(batch.select("seq", "ts", "vc"), [Scan("max", "ts", "_b", inclusive=False)], ["seq"])
        before = F.greatest(F.lit(seed).cast("bigint"), F.col("_b").cast("bigint"))
        counted = (
            scanned.where(F.col("vc").isNotNull())
            .select("vc", before.alias("_before"), F.explode(sliding_starts(F.col("ts"), size, slide)).alias("_ws"))
            .where(F.col("_before").isNull() | (F.col("_before") < F.col("_ws") + F.lit(size + delay)))
            .groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("count"))
        )
        pending = (
            read_state(spark, root, "counts", batch_id, COUNT_ROW).unionByName(counted)
            .groupBy("_ws", "vc").agg(F.sum("count").alias("count"))
        )
        pending = pending.persist()
        new_max = batch.agg(F.greatest(F.lit(seed).cast("bigint"), F.max("ts").cast("bigint")).alias("m"))
        m = new_max.collect()[0].m
        new_max = spark.createDataFrame([(m,)], "m bigint")
        closed = F.lit(m is not None) & (F.col("_ws") + F.lit(size + delay) <= F.lit(m))
        write_batch(rank(pending.where(closed)), out, batch_id)
        write_state(pending.where(~closed), root, "counts", batch_id)
        write_state(new_max, root, "maxima", batch_id)
        pending.unpersist()

    run_to_completion(
        table_stream(spark, folder, "water_readings").writeStream
        .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step)
    )
    last = last_batch(spark, root, "maxima")
    still_open = (
        spark.read.schema(COUNT_ROW).parquet(state_path(root, "counts", last))
        if last is not None else spark.createDataFrame([], COUNT_ROW)
    )
    return read_batches(spark, out).drop(BATCH).unionByName(rank(still_open))


PENDING_ROW = "id string, _ws bigint, base bigint"
FIRED_ROW = "id string, _ws bigint, base bigint, refires bigint"
LATE_ROW = "seq bigint, id string, ts bigint, vc int, window_start timestamp"


def windows_with_lateness_stream(
    spark: SparkSession, folder: str, root: str | None = None,
    size: int = 10, delay: int = 3, lateness: int = 2,
) -> DataFrame:
    """Per-sensor window firings with allowed lateness, and late rows, as a stream.

    Each reading is classified against the greatest earlier event time
    (carried across micro-batches): ``late`` rows go to their own output;
    a window fires with its on-time count once the watermark passes its end
    plus ``delay``; each later ``refire`` row adds a firing until the window
    closes at ``delay + lateness``. Windows still waiting to fire when the
    input ends are flushed when the function returns. Returns the firings;
    the late rows are under ``<root>/late``.
    """
    root = root or new_work_dir(spark, "windows_with_lateness")
    out, late_out = f"{root}/firings", f"{root}/late"

    def firing_rows(df: DataFrame) -> DataFrame:
        return df.select(
            "id", to_instant(F.col("_ws")).alias("window_start"),
            to_instant(F.col("_ws") + F.lit(size)).alias("window_end"),
            F.col("firing").cast("int").alias("firing"), F.col("count").cast("long").alias("count"),
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        follow_order(batch, "seq", root, batch_id)
        prev = read_state(spark, root, "maxima", batch_id, "m bigint").collect()
        seed = prev[0].m if prev else None
        rows = batch.select("seq", "id", "ts", "vc")
        scanned = running(rows, [Scan("max", "ts", "_b", inclusive=False)], ["seq"])
        before = F.greatest(F.lit(seed).cast("bigint"), F.col("_b").cast("bigint"))
        ws = window_start(F.col("ts"), size)
        cls = (
            F.when(F.coalesce(before >= ws + F.lit(size + delay + lateness), F.lit(False)), F.lit("late"))
            .when(F.coalesce(before >= ws + F.lit(size + delay), F.lit(False)), F.lit("refire"))
            .otherwise(F.lit("on_time"))
        )
        marked = scanned.withColumn("_ws", ws).withColumn("class", cls).persist()
        write_batch(
            marked.where(F.col("class") == "late").select(
                "seq", "id", "ts", "vc", to_instant(F.col("_ws")).alias("window_start")
            ),
            late_out, batch_id,
        )
        m = batch.agg(F.greatest(F.lit(seed).cast("bigint"), F.max("ts").cast("bigint")).alias("m")).collect()[0].m
        kept = marked.where((F.col("class") != "late") & F.col("id").isNotNull())
        pending = (
            read_state(spark, root, "pending", batch_id, PENDING_ROW)
            .unionByName(kept.where(F.col("class") == "on_time").groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("base")))
            .groupBy("id", "_ws").agg(F.sum("base").alias("base"))
            .persist()
        )
        fires = F.lit(m is not None) & (F.col("_ws") + F.lit(size + delay) <= F.lit(m))
        newly_fired = pending.where(fires)
        fired = read_state(spark, root, "fired", batch_id, FIRED_ROW).unionByName(
            newly_fired.withColumn("refires", F.lit(0).cast("long"))
        )
        first = newly_fired.where(F.col("base") > 0).select(
            "id", "_ws", F.lit(1).alias("firing"), F.col("base").alias("count")
        )
        # A re-firing row means its window has fired; one without on-time rows
        # is in no state yet and starts from a base of 0.
        j = F.row_number().over(Window.partitionBy("id", "_ws").orderBy("seq")) + F.col("refires")
        refires = (
            kept.where(F.col("class") == "refire").select("id", "_ws", "seq")
            .join(fired, on=["id", "_ws"], how="left")
            .fillna(0, subset=["base", "refires"])
            .withColumn("_j", j)
            .persist()
        )
        later = refires.select(
            "id", "_ws", (F.col("_j") + F.when(F.col("base") > 0, 1).otherwise(0)).alias("firing"),
            (F.col("base") + F.col("_j")).alias("count"),
        )
        write_batch(firing_rows(first.unionByName(later)), out, batch_id)
        counted = refires.groupBy("id", "_ws").agg(F.max("base").alias("base"), F.max("_j").alias("refires"))
        closed = F.lit(m is not None) & (F.col("_ws") + F.lit(size + delay + lateness) <= F.lit(m))
        fired_after = (
            fired.unionByName(counted)
            .groupBy("id", "_ws")
            .agg(F.max("base").alias("base"), F.max("refires").alias("refires"))
            .where(~closed)
        )
        write_state(pending.where(~fires), root, "pending", batch_id)
        write_state(fired_after, root, "fired", batch_id)
        write_state(spark.createDataFrame([(m,)], "m bigint"), root, "maxima", batch_id)
        refires.unpersist()
        pending.unpersist()
        marked.unpersist()

    run_to_completion(
        table_stream(spark, folder, "water_readings").writeStream
        .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step)
    )
    last = last_batch(spark, root, "maxima")
    waiting = (
        spark.read.schema(PENDING_ROW).parquet(state_path(root, "pending", last))
        if last is not None else spark.createDataFrame([], PENDING_ROW)
    )
    flushed = firing_rows(
        waiting.where(F.col("base") > 0).select("id", "_ws", F.lit(1).alias("firing"), F.col("base").alias("count"))
    )
    return read_batches(spark, out).drop(BATCH).unionByName(flushed)
