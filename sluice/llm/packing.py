"""Documents packed into training sequences of fixed length with little padding.

Packing is solved on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are:

1. A configuration linear program asks how often to use each combination of
   lengths that fits a sequence. Multiplicative weights solve it: each step adds
   the combination worth most under the current weights, found by dynamic
   programming over the capacity, and lowers the weights of the lengths covered.
2. Its solution is rounded down to whole sequences, and the pieces left over go
   best-fit, longest first, into the remaining room and new sequences.

The plan lists for each length which ranks of its pieces go where. Pieces are
ranked in two levels, so that a common length is spread over many tasks, and
look up their place in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sluice.llm.tables import slice_bits
from sluice.llm.tokens import Encoder

STEPS = 1200
STRIDE = 0.5
END_ID = 0


def token_pieces(docs: DataFrame, folder: str, name: str, capacity: int = 2048) -> DataFrame:
    """Tokenize whole documents and cut only those longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length`` and ``ids`` (packed little-endian 32-bit integers). A
    document ends with id 0; a null text is empty and has that id alone. All
    pieces of a longer document are full but the first. Rows that repeat a
    ``doc_id`` are cut separately.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(folder, name).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    should be a stored table, as it is read four times. Adds ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps. Other
    columns are kept, and columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    slices = 1 << slice_bits(pieces.count())
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    counts = pieces.groupBy("length", "_slice").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[row[0]] = row[1]
    firsts, places = plan_places(histogram)

    @F.arrow_udf(LongType())
    def position(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        out = np.empty(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[order])) + 1
        for at in np.split(order, edges) if len(order) else []:
            first, place = firsts[lengths[at[0]]], places[lengths[at[0]]]
            slot = np.searchsorted(first, ranks[at], "right") - 1
            out[at] = place[slot] + (ranks[at] - first[slot]) * capacity
        return pa.array(out)

    earlier = Window.partitionBy("length").orderBy("_slice")
    offsets = counts.select(
        "length", "_slice", (F.sum("count").over(earlier) - F.col("count")).alias("_before")
    )
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    return (
        pieces.withColumn("_rank", F.row_number().over(within) - 1)
        .join(offsets, ["length", "_slice"])
        .withColumn("_at", position("length", F.col("_before") + F.col("_rank")))
        .withColumn("sequence_id", F.floor(F.col("_at") / capacity))
        .withColumn("offset", F.col("_at") % capacity)
        .select(*columns, "sequence_id", "offset")
    )


def plan_places(histogram: np.ndarray) -> tuple[dict, dict]:
    """For each length, sorted first ranks of runs and the place of each run's first piece.

    A place is ``sequence * capacity + offset``; following ranks of a run go to
    the same offset of the following sequences.
    """
    capacity = len(histogram) - 1
    firsts, places = defaultdict(list), defaultdict(list)
    used = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for combination, times in plan_sequences(histogram):
        offset = 0
        for length in combination:
            firsts[length].append(used[length])
            places[length].append(sequence * capacity + offset)
            used[length] += times
            offset += length
        sequence += times
    return (
        {n: np.array(v, np.int64) for n, v in firsts.items()},
        {n: np.array(v, np.int64) for n, v in places.items()},
    )


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each, covering ``histogram`` exactly."""
    left = histogram.copy()
    rooms: dict[int, list] = defaultdict(list)
    capacity = len(histogram) - 1
    for combination, times in sorted(_fractional(histogram).items(), key=lambda x: (-x[1], x[0])):
        lengths, per = np.unique(combination, return_counts=True)
        whole = int(min(times + 1e-9, (left[lengths] // per).min()))
        if whole:
            left[lengths] -= whole * per
            rooms[capacity - sum(combination)].append((combination, whole))
    _best_fit(left, rooms, capacity)
    return [use for uses in rooms.values() for use in uses]


def _fractional(histogram: np.ndarray) -> dict[tuple[int, ...], float]:
    """Solve the configuration linear program by multiplicative weights."""
    lengths = np.flatnonzero(histogram)
    wanted = histogram.astype(float)
    covered = np.zeros(len(histogram))
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(STEPS if len(lengths) else 0):
        worth = np.zeros(len(histogram))
        open_ = lengths[covered[lengths] < 1 - 1e-9]
        if not len(open_):
            break
        worth[open_] = open_ * np.exp(-4 * covered[open_])
        combination = _most_worth(worth)
        parts, per = np.unique(combination, return_counts=True)
        step = (wanted[parts] / per * np.minimum(STRIDE, 1 - covered[parts])).min()
        uses[combination] += step
        covered[parts] += step * per / wanted[parts]
    return uses


def _most_worth(worth: np.ndarray) -> tuple[int, ...]:
    """The combination of lengths within the capacity whose worths add up to most."""
    capacity = len(worth) - 1
    best, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        value = worth[1 : room + 1] + best[room - 1 :: -1][:room]
        chosen[room] = value.argmax() + 1
        best[room] = value[chosen[room] - 1]
    parts, room = [], capacity
    while room > 0 and best[room] > 0:
        if worth[chosen[room]] > 0:
            parts.append(int(chosen[room]))
        room -= int(chosen[room])
    return tuple(sorted(parts, reverse=True))


def _best_fit(left: np.ndarray, rooms: dict[int, list], capacity: int) -> None:
    """Put the pieces left over, longest first, where they leave the least room."""
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in range(length, capacity):
            while count and rooms.get(room):
                combination, times = rooms[room].pop()
                some = min(times, count)
                if times > some:
                    rooms[room].append((combination, times - some))
                rooms[room - length].append(((*combination, length), some))
                count -= some
        each = capacity // length
        if count >= each:
            rooms[capacity - each * length].append(((length,) * each, count // each))
        if count % each:
            rooms[capacity - count % each * length].append(((length,) * (count % each), 1))
