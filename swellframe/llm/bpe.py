"""Byte-level BPE as a tree reduction over a monoid of encoded text spans.

A text is recursively halved into short spans. Each span is encoded independently, and adjacent
spans are merged by re-encoding a window around their boundary. The window expands until the tokens
outside it are provably unchanged. Merging is associative with the empty text as its identity, so
the result equals the encoding of the whole text regardless of the split points, and no step
processes more than one leaf or window.

Tokens beyond a window edge are unchanged if two conditions hold at that edge:

1. The edge is a *safe split point*: splitting the text there changes none of the pre-tokens matched
   by the split pattern, except by dividing one of them.
2. The re-encoded window has the same outermost token as before. A token sequence is the BPE
   encoding of a pre-token if and only if every adjacent pair is the encoding of its own bytes
   (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), and every adjacent pair now
   occurs in a valid encoding.
"""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import sanitize_text, with_computed_columns

# Matches contractions, then letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN is context-sensitive only near an apostrophe and at the end of a whitespace run.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?s)(?<!'.?)(?!')(?:(?<!\p{White_Space})|(?=\p{White_Space}))"
)

# Matches long whitespace runs. A run of a million characters overflows the leaf encoder's regex.
_LONG_WHITESPACE_PATTERN = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{10000,})(?!\P{White_Space})"
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer defined by a mapping of token bytes to ranks and the tree's leaf size."""

    ranks: Mapping[bytes, int]
    leaf_size: int = 1_024

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Tokenizer":
        """Load a local rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def _leaves(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces",
            pat_str=pattern,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs, without special tokens."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes by recursively decoding and concatenating both halves."""
        if len(ids) <= self.leaf_size:
            return self._leaves.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_size:
            return self._leaves.encode_ordinary(text[start:end])
        boundary = (start + end) // 2
        halves = self._encode(text, start, boundary), self._encode(text, boundary, end)
        return self._join(text, boundary, *halves)

    def _join(
        self, text: str, boundary: int, left: list[int], right: list[int]
    ) -> list[int]:
        """Merge the encodings of two adjacent spans that meet at ``boundary``."""
        n_left = n_right = 2
        while True:
            n_left, start = self._edge(text, boundary, left, n_left, -1)
            n_right, end = self._edge(text, boundary, right, n_right, +1)
            window = self._encode_window(text[start:end])
            left_stable = n_left == len(left) or window[0] == left[-n_left]
            right_stable = n_right == len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _encode_window(self, text: str) -> list[int]:
        """Encode the window around a boundary. Unlike a leaf, it can be arbitrarily long."""
        ids = []
        for index, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            ids += (self._blanks if index % 2 else self._leaves).encode_ordinary(part)
        return ids

    def _edge(
        self, text: str, boundary: int, ids: list[int], n_tokens: int, direction: int
    ) -> tuple[int, int]:
        """Find a safe split point at least ``n_tokens`` from the boundary, or the span's far end."""
        while True:
            n_tokens = min(n_tokens, len(ids))
            window_bytes = self._leaves.decode_bytes(
                ids[:n_tokens] if direction > 0 else ids[-n_tokens:]
            )
            window_text = window_bytes.decode(errors="ignore")
            position = boundary + direction * len(window_text)
            is_char_boundary = len(window_text.encode()) == len(window_bytes)
            if n_tokens == len(ids) or (
                is_char_boundary and _SAFE_SPLIT_PATTERN.match(text, position)
            ):
                return n_tokens, position
            n_tokens += 1 + n_tokens // 8


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full into a ``token_ids`` column, without a shuffle.

    Null text is treated as empty and has no tokens. Special token strings are encoded as ordinary
    text. All rows are kept, including duplicates, and an existing ``token_ids`` is overwritten.
    """
    encode = partial(_encode_batch, tokenizer)
    return with_computed_columns(
        docs, sanitize_text(docs[text_col]), encode, {"token_ids": "array<int>"}
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, whose values may end mid-character.

    A null list is treated as empty. A list containing a null or unknown ID decodes to null. All
    rows are kept, and an existing ``decoded`` column is overwritten.
    """
    ids = F.coalesce(df[ids_col], F.array())
    return with_computed_columns(
        df, ids, partial(_decode_batch, tokenizer), {"decoded": "binary"}
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_batch(tokenizer, texts)
        return ids + _decode_batch(tokenizer, *ids)

    output_types = {"token_ids": "array<int>", "decoded": "binary"}
    return with_computed_columns(
        docs, sanitize_text(docs[text_col]), encode_and_decode, output_types
    )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    encoded = [np.array(tokenizer.encode(text), np.int32) for text in texts.to_pylist()]
    return [pa.array(encoded, pa.list_(pa.int32()))]


def _decode_batch(tokenizer: Tokenizer, lists: pa.Array) -> list[pa.Array]:
    def try_decode(ids: pa.Array) -> bytes | None:
        try:
            return tokenizer.decode(ids.fill_null(-1).to_numpy())
        except (KeyError, OverflowError):
            return None

    return [pa.array([try_decode(row.values) for row in lists], pa.binary())]
