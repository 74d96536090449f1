"""A training mixture that takes words from sources in proportion to weights.

Documents of every source are shuffled and queue up as in weighted fair
queueing: a document's virtual finish time is the number of words of its source
up to and including it, divided by the source's target. A source may queue its
documents several times over. Taking documents in order of finish time until
the total budget is used brings every source close to its target.

Running totals are computed in two levels, totals of slices first and rows
within a slice second, so a source that holds most rows is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import slice_bits, stored


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order (null last) take the weights in turn and divide ``share``
    times all words among them. No source gives more than ``most`` times its
    size; what it cannot give is shared out again by weight. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    total = F.sum("source_size").over(Window.partitionBy())
    limits = sizes.select(
        "source",
        "source_size",
        weight.alias("weight"),
        (F.col("source_size") * most).alias("limit"),
        (total * share).alias("budget"),
    )
    # Sources reach their limit in order of limit / weight. With those before it
    # at their limits, the rest share `level` words per unit of weight.
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(onwards))
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.max(below).over(Window.partitionBy())
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", F.col("weight") * level), "limit").alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    size: str,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Choose how often the mixture takes each document.

    ``docs`` has ``doc_id``, ``source`` and the column named by ``size``, a
    document's number of words. Returns its columns with ``source_size``,
    ``target`` (words wanted from the document's source) and ``copies`` (0 to
    ``most``); columns of these names are replaced. Documents are taken whole,
    so a source misses its target by less than one document. The shuffle depends
    only on ``doc_id`` and ``seed``, so reruns agree. A null source is a source
    of its own, a null size counts as 0, and rows that repeat a ``doc_id`` queue
    one after the other.
    """
    bits = slice_bits(docs.count())
    queued = _queued(docs, size, weights, share, most, seed, bits)
    narrow = docs.select("doc_id", "source", size)
    last = _last_finish(_queued(narrow, size, weights, share, most, seed, bits), most, bits)
    copies = sum(F.when(f <= last, 1).otherwise(0) for f in _finish_times(most))
    return queued.withColumn("copies", copies).drop("_queue", "_slice", "_place", "_words", "_upto")


def _finish_times(most: int) -> list[Column]:
    """Virtual finish time of each copy of a document."""
    return [
        F.try_divide(F.col("_upto") + k * F.col("source_size"), F.col("target"))
        for k in range(most)
    ]


def _queued(docs, size, weights, share, most, seed, bits) -> DataFrame:
    """Documents with ``_upto``, the words of their source up to and including them."""
    place = F.xxhash64("doc_id", F.lit(seed))
    docs = docs.drop("source_size", "target", "copies").withColumns(
        {
            "_queue": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "_place": place,
            "_slice": F.shiftright(place, 64 - bits),
            "_words": F.coalesce(F.col(size), F.lit(0)).cast("long"),
        }
    )
    slices = docs.groupBy("_queue", "source", "_slice").agg(F.sum("_words").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    earlier = Window.partitionBy("_queue").orderBy("_slice")
    offsets = slices.select(
        "_queue", "_slice", (F.sum("words").over(earlier) - F.col("words")).alias("_upto")
    ).join(targets.drop("source"), "_queue")
    within = Window.partitionBy("_queue", "_slice").orderBy("_place", "doc_id", "_words")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return docs.join(offsets, ["_queue", "_slice"]).withColumn(
        "_upto", F.col("_upto") + F.sum("_words").over(within)
    )


def _last_finish(queued: DataFrame, most: int, bits: int) -> float:
    """The finish time at which the documents taken so far use up the budget.

    Orders all copies by finish time and cuts them off at the budget: totals of
    time slices find the slice of the cut, rows are ordered within it only.
    """
    copies = stored(
        queued.select("_words", F.explode(F.array(*_finish_times(most))).alias("finish"))
        .where("_words > 0")
        .withColumn("span", F.floor(F.col("finish") * (1 << bits))),
        "copies",
    )
    budget = queued.select("_queue", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    spans = copies.groupBy("span").agg(F.sum("_words").alias("words"))
    running = spans.withColumn("upto", F.sum("words").over(Window.orderBy("span")))
    cut = running.where(F.col("upto") > budget).orderBy("span").first()
    if cut is None:
        return float("inf")
    order = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.lit(cut.upto - cut.words) + F.sum("_words").over(order)
    inside = copies.where(F.col("span") == cut.span).withColumn("upto", upto)
    last = inside.where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return cut.span / (1 << bits) if last is None else last
