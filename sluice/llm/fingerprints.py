"""Text fingerprints by one-permutation MinHash, in SQL expressions only.

Every run of five words is hashed once. The top bits of a hash choose one of
``BINS`` bins and a bin keeps its smallest hash, so one pass gives ``BINS``
minima. An empty bin borrows from another: it tries bins in an order that
depends only on its own number until it meets a filled one (optimal
densification). Eight low-order bits of each minimum are stored, eight bins to a
64-bit integer. The share of equal bins estimates the Jaccard similarity of two
texts after correcting for bins that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import join_narrow, stored

SHINGLE_WORDS = 5
BINS = 256
ATTEMPTS = 8
SEGMENT_ROWS = 2048
QUANTILES = 1024

_SPACE = " \t\n\x0b\f\r"
_REST = (1 << 56) - 1  # the bits of a hash below its bin


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text, an array of ``BINS / 8`` integers.

    Words are separated by white space and compared in lower case. A text of
    fewer than five words has one shingle; texts without words, and null, share
    the fingerprint of the empty set.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))
    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: _let(_minima(_shingles(hashes)), _densified_bytes),
    )


def _shingles(hashes: Column) -> Column:
    count = F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.least(F.size(hashes), F.lit(1)))
    return F.transform(
        F.slice(hashes, F.lit(1), count),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]),
    )


def _minima(shingles: Column) -> Column:
    """The smallest hash of every bin, in order of bins.

    Each bin also gets its greatest possible hash, which comes first only where
    the bin is empty.
    """
    marks = F.array(*[F.lit((b << 56) | _REST) for b in range(-BINS // 2, BINS // 2)])
    return _let(
        F.sort_array(F.concat(shingles, marks)),
        lambda ordered: F.filter(
            ordered,
            lambda h, i: F.coalesce(
                F.shiftrightunsigned(h.bitwiseXOR(F.get(ordered, i - 1)), 56) != 0, F.lit(True)
            ),
        ),
    )


def _densified_bytes(minima: Column) -> Column:
    """Fill empty bins and pack the low-order bits of eight bins into each integer.

    A bin that has met ``ATTEMPTS`` empty ones, as happens in short texts, takes
    the filled minimum that hashes lowest together with its number.
    """

    def dense(sparse: Column) -> Column:
        return _let(
            F.array_compact(sparse),
            lambda filled: F.transform(
                sparse,
                lambda h, i: F.xxhash64(
                    F.coalesce(
                        h,
                        *[F.get(sparse, F.get(bins, i)) for bins in _attempts()],
                        F.array_min(F.transform(filled, lambda v: F.xxhash64(v, i))),
                    ),
                    i,
                ).bitwiseAND(F.lit(255)),
            ),
        )

    def packed(low: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(BINS), F.lit(8)),
            lambda at: F.aggregate(
                F.slice(low, at, F.lit(8)),
                F.lit(0).cast("long"),
                lambda sofar, b: F.shiftleft(sofar, 8).bitwiseOR(b),
            ),
        )

    sparse = F.transform(minima, lambda h: F.when(h.bitwiseAND(F.lit(_REST)) != _REST, h))
    return _let(_let(sparse, dense), packed)


def _attempts() -> list[Column]:
    """For each attempt, the bin that every bin tries."""
    random = Random(5)
    return [F.array(*[F.lit(random.randrange(BINS)) for _ in range(BINS)]) for _ in range(ATTEMPTS)]


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints."""

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    unequal = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - chance) / (1 - chance))


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.lower(F.array_join(F.transform(packed, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def _id_range(placed: DataFrame) -> Column:
    """A number for ranges of ``_place`` that hold about ``SEGMENT_ROWS`` rows each, in ascending order.

    Quantiles, at most ``QUANTILES``, follow the distribution of ids, so distant
    clusters of ids do not share a range. Between two of them ranges have equal widths.
    """
    ranges = placed.count() // SEGMENT_ROWS + 1
    steps = min(QUANTILES, 1 << (ranges - 1).bit_length())
    parts = -(-ranges // steps)
    shares = [k / steps for k in range(steps + 1)]
    bounds = placed.agg(F.percentile_approx("_place", shares, 10 * QUANTILES)).first()[0] or [0] * (steps + 1)
    edges, place = F.lit(bounds).cast("array<bigint>"), F.col("_place")
    # binary search for the last quantile that is not above the place
    halves = F.lit([steps >> k for k in range(1, steps.bit_length())]).cast("array<int>")
    found = F.aggregate(
        halves, F.lit(0), lambda at, half: F.when(F.get(edges, at + half) <= place, at + half).otherwise(at)
    )

    def within(at: Column) -> Column:
        low, high = (F.get(edges, at + k).cast("decimal(19, 0)") for k in (0, 1))
        above, width = ((end.cast("decimal(19, 0)") - low).cast("double") for end in (place, high))
        part = F.floor(F.try_divide(above, width) * parts)
        return at * F.lit(parts).cast("long") + F.greatest(F.lit(0), F.least(F.coalesce(part, F.lit(0)), F.lit(parts - 1)))

    return _let(found, within)


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``.

    The smallest is followed by the greatest; rows without ``doc_id`` come last
    and equal ids are ordered by text. Documents are split into ranges of ids of
    about ``SEGMENT_ROWS`` rows, and the first document of each range is copied to the end of
    the range before it, so a sort within ranges is enough.
    """
    placed = docs.withColumn("_place", F.coalesce(F.col("doc_id"), F.lit(-(2**63))))
    placed = placed.withColumn("_range", _id_range(placed))
    ranges = placed.groupBy("_range").agg(F.max("_place").alias("_place"))
    above = F.lead("_range").over(Window.orderBy("_range"))
    lowest = F.min("_range").over(Window.partitionBy())
    firsts = stored(ranges.select("_place", F.coalesce(above, lowest).alias("_above")), "ranges")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("_above").alias("range"), F.lit(True).alias("copy"))
    spread = join_narrow(placed, firsts, "_place", "left").withColumn(
        "_at", F.explode(F.when(F.col("_above").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.col("_place").desc(), "text")
    return (
        spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where("not _at.copy")
        .drop("_place", "_range", "_above", "_at")
    )
