"""Byte-level tokenization of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The published split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class Encoder:
    """Token ids of texts under the vocabulary ``name`` in ``folder``.

    ``<name>.json`` defines the ids. The same vocabulary as merge ranks in
    ``<name>.tiktoken`` gives the same ids about three times faster and is used
    for every text that does not spell out the special token, the one id that
    has no rank. Building an encoder takes about a tenth of a second; a task
    makes one.
    """

    def __init__(self, folder: str, name: str):
        path = os.path.join(folder, name)
        with open(path + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path = path + ".json"
        self._lengths = np.full(len(ranks) + 1, len(SPECIAL))
        self._lengths[list(ranks.values())] = [len(t) for t in ranks]

    @cached_property
    def _full(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def ids(self, text: str) -> np.ndarray:
        if SPECIAL in text:
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self._fast.encode_ordinary(text), "<u4")

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text's UTF-8 bytes."""
        return np.cumsum(self._lengths[ids])

