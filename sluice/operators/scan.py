"""Segmented scans: running values in arrival order that stay parallel.

Running values over an ordered feed (the running sum of a sensor, the previous
message of an equipment, the greatest event time seen so far across all
sensors) are window functions with an ``unboundedPreceding`` frame. Written
directly, ``Window.partitionBy(key).orderBy(order)`` sends a whole key to one
task, and an unkeyed window sends the whole table to one task. A hot sensor or
a global watermark would then serialise the job.

Here the order column is cut into ``segments`` of about equal row count:

1. every ``(key, segment)`` group gets a small summary (its sum, count,
   maximum, last or first value) from a partial aggregation;
2. a window over the summaries of each key (at most one row per segment)
   gives each group the value carried in from earlier segments;
3. the carry is joined back on ``(key, segment)`` and combined with a window
   inside the group, which is what is shuffled and sorted.

A key holding a third of all rows is thus spread over as many tasks as it has
segments, and a global prefix over ``n`` rows becomes ``n / rows_per_segment``
independent windows plus a summary table of that many rows. With a single
segment the plan is a plain window with no carry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SEGMENT = 1 << 21
ROWS_PER_SEGMENT_CONF = "sluice.scan.rowsPerSegment"

_SEG = "_seg"
_HAS_EARLIER = "_has_earlier"


@dataclass(frozen=True)
class Segmentation:
    """Equal-width ranges of an integral order column: ``(order - low) div width``.

    The segment number never decreases along the order, which is all the
    carried values rely on; numbers may be negative or sparse, as only
    non-empty segments get a summary. ``count`` is the planned number of
    segments over the bulk of the data.
    """

    column: str
    low: int
    width: int
    count: int

    def of(self) -> Column:
        return F.expr(f"(`{self.column}` - {self.low}L) div {self.width}L")


def segment(
    df: DataFrame, order_col: str, rows_per_segment: int | None = None
) -> Segmentation:
    """Plan segments of about ``rows_per_segment`` rows over ``order_col``.

    The default comes from the session setting ``sluice.scan.rowsPerSegment``
    (2 Mi rows when unset); size it so one segment's rows of the busiest key
    sort comfortably in one task. The width comes from the range between the
    approximate 1% and 99% quantiles, so outlying order values cannot stretch
    it; rows outside that range are cut at the same width, and an outlier
    simply falls in a segment of its own. Runs one aggregate over a single
    column and brings back three numbers. A segmentation planned on a table
    also serves any filtered subset of it.
    """
    if rows_per_segment is None:
        rows_per_segment = int(
            df.sparkSession.conf.get(ROWS_PER_SEGMENT_CONF, str(DEFAULT_ROWS_PER_SEGMENT))
        )
    row = df.agg(
        F.percentile_approx(order_col, [0.01, 0.99], 1000).alias("q"),
        F.count(order_col).alias("n"),
    ).first()
    n = row["n"]
    if not n:
        return Segmentation(order_col, 0, 1, 1)
    lo, hi = int(row["q"][0]), int(row["q"][1])
    n = max(1, round(n * 0.98))
    wanted = max(1, -(-n // rows_per_segment))
    span = hi - lo + 1
    width = max(1, -(-span // wanted))
    return Segmentation(order_col, lo, width, -(-span // width))


@dataclass(frozen=True)
class Scan:
    """One running value.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min`` (over the rows up to and
    including the current one, or strictly before it when ``inclusive`` is
    false; ``count`` with no column counts rows), ``prev`` (the value of the
    row just before, null for the first row of a key), ``next`` (that of the row
    just after, null for the last), ``last`` (the latest value that is not null, up
    to and including the current row) or ``first`` (the value of the key's first row).
    """

    kind: str
    column: str | None
    out: str
    inclusive: bool = True


def _summary(scan: Scan, order_key: Column, name: str) -> Column:
    c = F.col(scan.column) if scan.column else F.lit(1)
    agg = {
        "sum": F.sum(c),
        "count": F.count(c),
        "max": F.max(c),
        "min": F.min(c),
        "prev": F.max_by(c, order_key),
        "next": F.min_by(c, order_key),
        "last": F.max_by(c, F.when(c.isNotNull(), order_key)),
        "first": F.min_by(c, order_key),
    }[scan.kind]
    return agg.alias(name)


def _carry(scan: Scan, name: str, by_segment: Window) -> Column:
    before = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    c = F.col(name)
    return {
        "sum": F.sum(c).over(before),
        "count": F.sum(c).over(before),
        "max": F.max(c).over(before),
        "min": F.min(c).over(before),
        "prev": F.lag(c).over(by_segment),
        "next": F.lead(c).over(by_segment),
        "last": F.last(c, ignorenulls=True).over(before),
        "first": F.first(c).over(before),
    }[scan.kind].alias(name)


def _combine(scan: Scan, carry: Column, has_earlier: Column, group: Window) -> Column:
    frame = group.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if scan.inclusive else -1
    )
    c = F.col(scan.column) if scan.column else F.lit(1)
    if scan.kind == "sum":
        inner = F.sum(c).over(frame)
        return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    if scan.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.count(c).over(frame)
    if scan.kind == "max":
        return F.greatest(carry, F.max(c).over(frame))
    if scan.kind == "min":
        return F.least(carry, F.min(c).over(frame))
    if scan.kind == "prev":
        return F.when(F.row_number().over(group) == 1, carry).otherwise(F.lag(c).over(group))
    if scan.kind == "next":
        return F.when(F.lead(F.lit(1)).over(group).isNull(), carry).otherwise(F.lead(c).over(group))
    if scan.kind == "last":
        return F.coalesce(F.last(c, ignorenulls=True).over(frame), carry)
    if scan.kind == "first":
        whole = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(has_earlier, carry).otherwise(F.first(c).over(whole))
    raise ValueError(f"unknown scan kind {scan.kind!r}")


def running(
    df: DataFrame,
    scans: Sequence[Scan],
    order: Sequence[str],
    keys: Sequence[str] = (),
    segments: Segmentation | None = None,
    rows_per_segment: int | None = None,
) -> DataFrame:
    """Add one column per scan, computed per ``keys`` in ``order``.

    ``order[0]`` must be integral; the remaining order columns break ties
    inside it. Rows whose key is null are dropped; callers that need an
    unkeyed scan pass no keys.
    """
    keys, order = list(keys), list(order)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    seg = segments or segment(df, order[0], rows_per_segment)
    order_key = F.struct(*order) if len(order) > 1 else F.col(order[0])  # numbers aggregate without sorting

    if seg.count == 1:
        group = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        out = df
        for sc in scans:
            out = out.withColumn(sc.out, _combine(sc, F.lit(None), F.lit(False), group))
        return out

    d = df.withColumn(_SEG, seg.of())
    part = keys + [_SEG]
    names = [f"_c{i}" for i in range(len(scans))]
    summary = d.groupBy(*part).agg(*[_summary(sc, order_key, n) for sc, n in zip(scans, names)])
    by_segment = (Window.partitionBy(*keys) if keys else Window).orderBy(_SEG)
    carry = summary.select(
        *part,
        *[_carry(sc, n, by_segment) for sc, n in zip(scans, names)],
        F.lag(_SEG).over(by_segment).isNotNull().alias(_HAS_EARLIER),
    )
    # One row per non-empty segment (and key). Adaptive execution broadcasts
    # it when it measures it small; otherwise the join shares the exchange on
    # (key, segment) with the window below.
    joined = d.join(carry, on=part, how="inner")
    group = Window.partitionBy(*part).orderBy(*order)
    out = joined
    for sc, n in zip(scans, names):
        out = out.withColumn(sc.out, _combine(sc, F.col(n), F.col(_HAS_EARLIER), group))
    return out.drop(_SEG, _HAS_EARLIER, *names)


def chained_top(value: str, k: int, frame_of: Window) -> list[tuple[str, Column]]:
    """Columns whose last one holds the ``k`` largest values so far, descending.

    Level 1 is the running maximum. A row's candidate for level ``i + 1`` is
    the smaller of its value and the level-``i`` maximum of the rows before
    it; the running maximum of those candidates is the ``(i + 1)``-th largest
    value so far. Duplicates stay separate entries. Every level is one window
    with the same partitioning and order, so no extra shuffle or sort is added.
    """
    before = frame_of.rowsBetween(Window.unboundedPreceding, -1)
    cols: list[tuple[str, Column]] = []
    candidate = F.col(value)
    maxima = []
    for i in range(1, k + 1):
        cand_name, prev_name, max_name = f"_v{i}", f"_p{i}", f"_m{i}"
        cols.append((cand_name, candidate))
        cols.append((prev_name, F.max(F.col(cand_name)).over(before)))
        cols.append((max_name, F.greatest(F.col(prev_name), F.col(cand_name))))
        maxima.append(max_name)
        candidate = F.when(F.col(prev_name).isNotNull(), F.least(F.col(value), F.col(prev_name)))
    cols.append(("_top", F.array_compact(F.array(*[F.col(m) for m in maxima]))))
    return cols


def _apply(df: DataFrame, cols: list[tuple[str, Column]]) -> DataFrame:
    for name, c in cols:
        df = df.withColumn(name, c)
    return df.drop(*[n for n, _ in cols if n != "_top"])


def running_top(
    df: DataFrame,
    value: str,
    k: int,
    order: Sequence[str],
    keys: Sequence[str],
    out: str,
    segments: Segmentation | None = None,
    rows_per_segment: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``k`` largest ``value`` among the key's rows so far, descending.

    Inside each ``(key, segment)`` group the top values come from
    :func:`chained_top`. Each segment's final top list is a summary of at most
    ``k`` values; the same chaining over those summaries, ordered by segment,
    gives the top values of all earlier segments, which are merged into every
    row's own list. Per row this is a sort of at most ``2k`` values.
    """
    keys, order = list(keys), list(order)
    for k_ in keys:
        df = df.where(F.col(k_).isNotNull())
    df = df.where(F.col(value).isNotNull())
    dtype = dict(df.dtypes)[value]
    seg = segments or segment(df, order[0], rows_per_segment)

    if seg.count == 1:
        group = Window.partitionBy(*keys).orderBy(*order)
        return _apply(df, chained_top(value, k, group)).withColumnRenamed("_top", out)

    d = df.withColumn(_SEG, seg.of())
    part = keys + [_SEG]
    local = _apply(d, chained_top(value, k, Window.partitionBy(*part).orderBy(*order)))

    summary = local.groupBy(*part).agg(F.max_by("_top", F.struct(*order)).alias("_seg_top"))
    exploded = summary.select(*part, F.posexplode("_seg_top").alias("_rank", "_sv"))
    by_key = Window.partitionBy(*keys).orderBy(_SEG, "_rank")
    through = (
        _apply(exploded, chained_top("_sv", k, by_key))
        .groupBy(*part)
        .agg(F.max_by("_top", F.col("_rank")).alias("_through"))
    )
    carry = through.select(
        *part, F.lag("_through").over(Window.partitionBy(*keys).orderBy(_SEG)).alias("_carry")
    )
    merged = F.slice(
        F.sort_array(F.concat(F.coalesce(F.col("_carry"), F.array().cast(f"array<{dtype}>")), F.col("_top")), asc=False),
        1,
        k,
    )
    return (
        local.join(carry, on=part, how="inner")
        .withColumn(out, merged)
        .drop(_SEG, "_top", "_carry")
    )
