"""Tokens of every line of a document, from one encoding of the whole text.

Lines encoded on their own would give other tokens than the text they stand in.
A whole document is encoded once, the spans of its tokens are joined with the
spans of its lines, and a token that crosses a line boundary counts for the
line that holds its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tokens import Encoder


def line_token_counts(docs: DataFrame, folder: str, name: str) -> DataFrame:
    """Count the tokens of every line of every document.

    ``folder`` and ``name`` choose the vocabulary. Returns ``doc_id``, ``line`` (from
    0), ``n_chars`` (code points, with the newline that ends the line) and
    ``n_tokens``. The counts of a document add up to the tokens of its whole
    text. A null or empty text is one empty line.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder, name)
        for batch in batches:
            ids, numbers, sizes, tokens = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                lines = [line + "\n" for line in lines[:-1]] + lines[-1:]
                if len(lines) > 1 and not lines[-1]:
                    lines.pop()
                ids += [doc_id] * len(lines)
                numbers += range(len(lines))
                sizes += map(len, lines)
                tokens += _tokens_by_span(encoder, text or "", [len(x.encode()) for x in lines])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(numbers, pa.int32()),
                    pa.array(sizes, pa.int64()),
                    pa.array(tokens, pa.int64()),
                ],
                ["doc_id", "line", "n_chars", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, line int, n_chars long, n_tokens long"
    )


def _tokens_by_span(encoder: Encoder, text: str, lengths: list[int]) -> list[int]:
    """How many tokens begin in each of the consecutive spans of ``lengths`` bytes."""
    ends = encoder.byte_ends(encoder.ids(text))
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    upto = np.searchsorted(begins, np.cumsum(lengths), "left")
    return np.diff(upto, prepend=0).tolist()
