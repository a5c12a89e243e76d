"""Column functions for tokenizing text with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import tiktoken
from pyspark.sql import Column

from shoptrail.llm.frames import apply_text_udf

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pre-tokenizer fails on runs of a million similar characters, so long texts are encoded in blocks.
_SPLIT_BLOCK_SIZE = 100_000


class Tokenizer:
    """Tokenizer loaded from a ``.tiktoken`` rank file, by default ``byte_bpe_50k`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and the vocabulary is serialized with the tasks. Every non-empty text is
    terminated with ``end_of_text``, the first id after the vocabulary.
    """

    def __init__(self, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            file.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_of_text = max(ranks.values()) + 1

    def encode_text(self, text: str) -> list[int]:
        """Encode a single string as token ids."""
        ids: list[int] = []
        for start in range(0, len(text), _SPLIT_BLOCK_SIZE):
            ids += self._encoding.encode_ordinary(
                text[start : start + _SPLIT_BLOCK_SIZE]
            )
        return ids + [self.end_of_text] if ids else ids

    def encode(self, text: Column) -> Column:
        """Encode a text column as arrays of token ids."""
        return apply_text_udf(self.encode_text, "array<int>", text)

    def count(self, text: Column) -> Column:
        """Count the tokens in each value of a text column."""
        return apply_text_udf(
            lambda value: len(self.encode_text(value)), "bigint", text
        )
