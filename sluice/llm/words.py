"""Words and word shingles of texts, as used inside Arrow functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    large = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    shingles = hashes[:count].copy()
    for k in range(1, width):
        shingles *= _FACTOR
        shingles += hashes[k : k + count]
    return np.unique(shingles)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text, 0 for null."""
    return pa.array([len(t.split()) if t else 0 for t in as_bytes(texts)], pa.int64())
