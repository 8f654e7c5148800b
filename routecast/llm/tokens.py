"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex, applied before BPE merges. Whitespace is matched 1,000 characters at a
# time because a run of a million would overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1000}(?!\S)|\s+"
)

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\x0b\x0c\r\xc2\xe1\xe2\xe3"

# Each distinct word is encoded once per chunk of this size. Larger is faster but uses more memory.
_BYTES_PER_DICTIONARY = 2**21


class Tokenizer:
    """BPE tokenizer whose token rank file is read once on the driver and serialised with tasks.

    If no path is given, ``DEFAULT_VOCABULARY`` is loaded from the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._ranks = vocab_path.read_bytes()

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding for this vocabulary, without special tokens."""
        entries = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def ids(self, text: Column) -> Column:
        """Return the token ids of the full text, or an empty array for null."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                token_ids = (
                    encoding.encode_ordinary(text.as_py() or "") for text in texts
                )
                yield pa.array(
                    [np.array(row, np.int32) for row in token_ids], pa.list_(pa.int32())
                )

        return encode(F.make_valid_utf8(text))

    def count(self, text: Column) -> Column:
        """Return the token count. Faster than ``ids`` as each distinct word is encoded once."""

        @F.arrow_udf("bigint")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                chunk_size = max(
                    1, len(texts) * _BYTES_PER_DICTIONARY // max(texts.nbytes, 1)
                )
                chunks = (
                    texts[start : start + chunk_size]
                    for start in range(0, len(texts), chunk_size)
                )
                yield pa.array(
                    np.concatenate([_count(chunk, encoding) for chunk in chunks])
                )

        return count(F.make_valid_utf8(text))


def _count(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    """Count tokens per text by dictionary-encoding its words.

    Texts are split before each space that precedes a word, where ``SPLIT_PATTERN`` always splits.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(raw_texts)
    text_offsets = np.cumsum([0, *map(len, raw_texts)])
    byte_values = np.frombuffer(data, np.uint8)
    starts_word = np.array([byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)])
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[space_offsets] = starts_word[byte_values[space_offsets + 1]]
    is_boundary[text_offsets] = True

    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    token_counts = map(
        len, map(encoding.encode_ordinary, words.dictionary.to_numpy(False))
    )
    cumulative_counts = np.cumsum(
        np.fromiter(token_counts, np.int64)[words.indices.to_numpy()]
    )
    return np.diff(
        np.concatenate([[0], cumulative_counts])[
            np.searchsorted(word_offsets, text_offsets)
        ]
    )
