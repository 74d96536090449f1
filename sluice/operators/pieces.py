"""Joining intervals again that were cut at a daily boundary."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import local_epoch_seconds

DAY = 86400
CUT_DAYS = ("_opens", "_closes")


def with_cut_days(pieces: DataFrame, start: str, end: str, at_seconds: int = 8 * 3600) -> DataFrame:
    """Add the days at whose boundary a piece starts (``_opens``) or ends (``_closes``), as arrays."""

    def days(time: str):
        seconds = local_epoch_seconds(F.col(time)) - at_seconds
        day = F.when(F.pmod(seconds, F.lit(DAY)) == 0, F.floor(seconds / DAY).cast("int"))
        return F.array_compact(F.array(day))

    return pieces.withColumn("_opens", days(start)).withColumn("_closes", days(end))


def _chains(sets: Sequence[dict]) -> list[int | None]:
    """For every set of cut days of one key: the first day of the chain that it belongs to."""
    opened = {day for days in sets for day in days["_opens"]}
    closed = {day for days in sets for day in days["_closes"]}
    first = {day: day for day in opened & closed}

    def root(day: int) -> int:
        while first[day] != day:
            first[day] = first[first[day]]
            day = first[day]
        return day

    linked = [[day for day in (*days["_opens"], *days["_closes"]) if day in first] for days in sets]
    for days in linked:
        for day in days[1:]:
            low, high = sorted((root(days[0]), root(day)))
            first[high] = low
    return [root(days[0]) if days else None for days in linked]


def _chains_of_keys(keys: pa.Array) -> pa.Array:
    return pa.array([_chains(sets) for sets in keys.to_pylist()], pa.list_(pa.int32()))


def join_cut_pieces(pieces: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Join pieces of one ``key`` of which one ends at the boundary at which the other starts.

    Takes the columns of :func:`with_cut_days` and returns the same columns, so joined
    intervals can be joined again with pieces that come later, in any order and any number
    of times. Columns other than these are dropped, and repeated pieces count once.

    Chains are found on days instead of pieces: a key gathers each distinct set of cut days
    once, which grows with the calendar and not with the number of pieces.
    """
    key = list(key)
    pieces = pieces.select(*key, start, end, *CUT_DAYS)
    sets = (
        pieces.where("size(_opens) + size(_closes) > 0")
        .groupBy(*key)
        .agg(F.collect_set(F.struct(*CUT_DAYS)).alias("_sets"))
    )
    chain = F.arrow_udf(_chains_of_keys, "array<int>")
    chains = sets.select(*key, F.inline(F.arrays_zip("_sets", chain("_sets").alias("_chain")))).select(
        *key, "_sets.*", "_chain"
    )
    alone = F.when(F.col("_chain").isNull(), F.struct(start, end))
    return (
        pieces.join(chains, [*key, *CUT_DAYS], "left")
        .groupBy(*key, "_chain", alone.alias("_alone"))
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(days)))).alias(days) for days in CUT_DAYS],
        )
        .drop("_chain", "_alone")
    )
