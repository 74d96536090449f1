"""Log-likelihood of whole documents under a recurrent language model and a unigram base.

Word counts cover every training document. The most frequent words, a bounded
number of them, travel with the scoring tasks; the others are looked up by a
join on 64-bit hashes of the words. The recurrent model predicts the
``VOCABULARY`` most frequent words and the class of all others, which then keep
their unigram share of that class, so any text has a probability.

The model learns from every training document once. Hashes deal the documents to
``ROUNDS`` rounds. In each round every task trains a copy of the model on the
documents it reads, and the mean of the copies starts the next round. The number
of copies grows with the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import gru
from sluice.llm.tables import stored
from sluice.llm.words import as_bytes, split_words

VOCABULARY = 4096
CARRIED_WORDS = 1 << 18
ROUNDS = 4
COPY_WORDS = 1 << 19  # a round has at most one copy for so many words
END = b""  # the token after the last word; no word is empty
_FLUSH = 1 << 19
_BUFFER = 1 << 21
_STRETCH = 1 << 11  # longer texts are learned in stretches of so many words, which fill the lanes evenly
_PART = 1 << 12
PART = "part int, words long, value binary"


def score_documents(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every document, learning only from rows where ``held_out`` is not true.

    ``docs`` has ``doc_id``, ``text`` and the boolean column named by
    ``held_out``. Tokens are the text's words and one end. Returns one row per
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed unigram) and ``score``
    (recurrent model), both log10 probabilities of the whole text. A null text is
    empty and has only its end.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
    )
    counts = stored(_word_counts(docs.where("not held_out")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ranks, weights = _frequent(counts)
    rest = total + 0.5 * (distinct + 1) - weights[:VOCABULARY].sum()
    model = _train(docs.where("not held_out"), ranks, weights, rest)
    scored = stored(_score(docs, ranks, weights, model), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("hash"))
        .join(counts.select("hash", "count"), "hash", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("weight"),
        )
    )
    others = F.col("other_weight") + F.coalesce("weight", F.lit(0.0))
    everything = total + 0.5 * (distinct + 1)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("vocabulary_weight") + others - F.col("n_tokens") * float(np.log10(everything))).alias(
            "base_score"
        ),
        (F.col("model_score") + others - F.col("n_others") * float(np.log10(rest))).alias("score"),
    )


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``hash`` and ``count`` of every token; tasks add up their own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                sums.update(split_words(text))
                sums[END] += 1
                if len(sums) >= _FLUSH:
                    yield listed(sums)
                    sums.clear()
        yield listed(sums)

    def listed(sums: Counter[bytes]) -> pa.RecordBatch:
        columns = [
            pa.array(list(sums), pa.binary()),
            pa.array(map(_hash, sums), pa.int64()),
            pa.array(sums.values(), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["word", "hash", "count"])

    partial = docs.select("text").mapInArrow(count, "word binary, hash long, count long")
    return partial.groupBy("word", "hash").agg(F.sum("count").alias("count"))


def _frequent(counts: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Ranks and smoothed counts of the words above the count that leaves at most ``CARRIED_WORDS``."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("words"))
    upto = F.sum("words").over(Window.orderBy(F.col("count").desc()))
    least = sizes.select("count", upto.alias("upto")).where(F.col("upto") <= CARRIED_WORDS)
    least = least.agg(F.min("count")).first()[0]
    found = counts.where(F.col("count") >= F.lit(least)).select("word", "count").toArrow()
    words, sums = found["word"].to_pylist(), found["count"].to_numpy()
    order = sorted(range(len(words)), key=lambda k: (-sums[k], words[k]))
    return {words[k]: rank for rank, k in enumerate(order)}, sums[order] + 0.5


def _train(docs: DataFrame, ranks: dict[bytes, int], weights: np.ndarray, rest: float) -> gru.Weights:
    padded = np.zeros(VOCABULARY)
    padded[: len(weights[:VOCABULARY])] = weights[:VOCABULARY]
    model = gru.initial_weights(padded, rest)
    vocabulary = {word: rank for word, rank in ranks.items() if rank < VOCABULARY}
    turn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(ROUNDS))
    copies = 1 + int((padded.sum() + rest) / ROUNDS / COPY_WORDS)
    for k in range(ROUNDS):
        texts = docs.where(turn == k).select("text").coalesce(copies)
        trained = texts.mapInArrow(_copy(model, vocabulary), PART)
        # in two steps, so that no task needs one part of every copy
        group = F.spark_partition_id() % (isqrt(copies) + 1)
        some = trained.groupBy("part", group.alias("group")).applyInArrow(_mean, PART)
        found = sorted(stored(some.groupBy("part").applyInArrow(_mean, PART), "model").collect())
        if found:
            row = np.concatenate([np.frombuffer(r.value, np.float32) for r in found])
            model = gru.unpacked(row, model)
    return model


def _copy(model: gru.Weights, vocabulary: dict[bytes, int]):
    """A task that trains a copy of ``model``; returns it in parts, with the number of words learned."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, held, size, words = model, [], 0, 0
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                ranked = _ranked([*split_words(text), END], vocabulary, VOCABULARY)
                held += np.split(ranked, range(_STRETCH, len(ranked), _STRETCH))
                size += len(ranked)
                if size >= _BUFFER:
                    trained = gru.train(trained, held)
                    held, size, words = [], 0, words + size
        if words + size:
            row = gru.packed(gru.train(trained, held))
            parts = [row[k : k + _PART].tobytes() for k in range(0, len(row), _PART)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(len(parts)), pa.int32()),
                    pa.array([words + size] * len(parts), pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                ["part", "words", "value"],
            )

    return copy


def _mean(copies: pa.Table) -> pa.Table:
    """The mean of one part of some copies, weighted by the words they learned."""
    values = np.stack([np.frombuffer(v, np.float32) for v in copies["value"].to_pylist()])
    words = copies["words"].to_numpy()
    mean = np.average(values, axis=0, weights=words).astype(np.float32)
    return pa.table(
        {"part": copies["part"][:1], "words": pa.array([words.sum()]), "value": pa.array([mean.tobytes()], pa.binary())}
    )


def _ranked(words: list[bytes], ranks: dict[bytes, int], missing: int) -> np.ndarray:
    return np.fromiter(map(ranks.get, words, repeat(missing)), np.int32, len(words))


def _score(docs: DataFrame, ranks: dict[bytes, int], weights: np.ndarray, model: gru.Weights) -> DataFrame:
    """Everything about a document that does not need the counts of rare words."""
    logs = np.log10(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, doc_id, out, text in zip(
                batch.column(0).to_pylist(),
                batch.column(1).to_pylist(),
                batch.column(2).to_pylist(),
                as_bytes(batch.column(3)),
            ):
                tokens = [*split_words(text), END]
                words = _ranked(tokens, ranks, -1)
                held.append((row, doc_id, out, words, [_hash(tokens[k]) for k in np.flatnonzero(words < 0)]))
                size += len(words)
                if size >= _BUFFER:
                    yield finished(held)
                    held, size = [], 0
        yield finished(held)

    def finished(held: list[tuple]) -> pa.RecordBatch:
        likely = gru.log_likelihood(
            model, [np.where((w < 0) | (w >= VOCABULARY), VOCABULARY, w) for *_, w, _ in held]
        )
        rows = []
        for (row, doc_id, out, words, rare), found in zip(held, likely / np.log(10)):
            inside = words[(words >= 0) & (words < VOCABULARY)]
            others = words[words >= VOCABULARY]
            rows.append(
                (row, doc_id, out, len(words), len(words) - len(rare), len(words) - len(inside))
                + (float(logs[inside].sum()), float(logs[others].sum()), float(found), rare)
            )
        columns = list(zip(*rows)) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, schema.types)], schema.names
        )

    long, double = pa.int64(), pa.float64()
    schema = pa.schema(
        {
            "row": long,
            "doc_id": long,
            "held_out": pa.bool_(),
            "n_tokens": long,
            "n_known": long,
            "n_others": long,
            "vocabulary_weight": double,
            "other_weight": double,
            "model_score": double,
            "rare": pa.list_(long),
        }
    )
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text"
    ).mapInArrow(
        score,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_others long, "
        "vocabulary_weight double, other_weight double, model_score double, rare array<long>",
    )
