"""The tokens of every line under a table of merges, from one encoding of the whole text.

A text is encoded once, as a whole, because a line encoded on its own gives other tokens.
Where each token begins then tells its line: one that reaches into the next line belongs to
the line of its first character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

MOST_MERGES = 1_000_000
BATCH_TOKENS = 200_000
SCHEMA = "doc_id long, line_no int, tokens array<string>"


def _encoder(merges: Sequence[tuple[str, str]], characters: set[str]) -> Tokenizer:
    """An encoder for texts of ``characters``; it would leave out characters it doesn't know."""
    known = dict.fromkeys([*sorted(characters), *(part for merge in merges for part in (*merge, "".join(merge)))])
    return Tokenizer(BPE({token: n for n, token in enumerate(known)}, list(merges), cache_capacity=0))


def split_tokens(tokens: Sequence[str], text: str) -> list[Sequence[str]]:
    """``tokens`` of ``text`` by the line in which they begin; a line ends with its line feed."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    if text.endswith("\n"):
        ends = ends[:-1]
    begins = np.cumsum([0, *map(len, tokens)])[:-1]
    upto = np.searchsorted(begins, ends, "left")
    return [tokens[a:b] for a, b in zip([0, *upto], upto)]


def line_tokens(docs: DataFrame, merges: DataFrame) -> DataFrame:
    """The tokens of every line: ``doc_id``, ``line_no`` (from 1) and ``tokens``.

    At first every character is a token. Of neighbouring tokens that ``merges``
    (``merge_rank``, ``left``, ``right``) joins, the pair with the least rank is joined
    first, the leftmost one if there are several. All tokens of a text in order give back
    the text. A line in which none begins has an empty list; null and empty texts have no
    lines. Rows that repeat a ``doc_id`` each give their lines.

    Every task gets the merges, so there may be ``MOST_MERGES`` at most; more raise an error.
    """
    rows = merges.select("merge_rank", "left", "right").orderBy("merge_rank").take(MOST_MERGES + 1)
    if len(rows) > MOST_MERGES:
        raise ValueError(f"more than {MOST_MERGES} merges")
    pairs = [(left, right) for _, left, right in rows]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        encoder = _encoder(pairs, known)
        for batch in batches:
            ids, numbers, lines, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not known.issuperset(text):
                    known.update(text)
                    encoder = _encoder(pairs, known)
                tokens = encoder.encode(text, add_special_tokens=False).tokens
                found = split_tokens(tokens, text)
                ids += [doc_id] * len(found)
                numbers += range(1, len(found) + 1)
                lines += found
                size += len(tokens)
                if size >= BATCH_TOKENS:
                    yield _batch(ids, numbers, lines)
                    ids, numbers, lines, size = [], [], [], 0
            yield _batch(ids, numbers, lines)

    texts = docs.where("text != ''").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(encode, SCHEMA)


def _batch(ids: list, numbers: list, lines: list) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(lines, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "tokens"])
