"""Vectorised 64-bit hashing of words and shingles, applied to batches of texts on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from routecast.llm.expressions import WHITESPACE_CHARS

# Texts are hashed in chunks of about this many bytes, so the working arrays fit in the CPU cache.
_CHUNK_BYTES = 2**18

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table from byte to character class: a word is a run of bytes of the same non-zero class.
WHITESPACE_BYTE_CLASSES = np.array(
    [chr(byte) not in WHITESPACE_CHARS for byte in range(256)], np.uint8
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays of hashes element-wise into one order-sensitive hash."""
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = combined * _GOLDEN_RATIO_64 + hashes
    return mix64(combined)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def locate(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning a membership mask and the indices of the values found."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(0, np.intp)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    found = sorted_values[indices] == values
    return found, indices[found]


def word_hashes(
    texts: pa.Array,
    byte_classes: np.ndarray = WHITESPACE_BYTE_CLASSES,
    max_bytes: int | None = None,
) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text after ASCII lowercasing; a null yields an empty array.

    If ``max_bytes`` is set, each word is truncated to that length before hashing.
    """
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1]) + 1
        if chunk_bytes >= _CHUNK_BYTES:
            yield from _hash_chunk(chunk, byte_classes, max_bytes)
            chunk, chunk_bytes = [], 0
    if chunk:
        yield from _hash_chunk(chunk, byte_classes, max_bytes)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``width`` words.

    A shorter text is a single shingle, and a text without words has none.
    """
    for words in word_hashes(texts):
        span = min(width, len(words))
        n_shingles = len(words) - span + 1
        shingles = (
            combine_hashes(
                [words[offset : offset + n_shingles] for offset in range(span)]
            )
            if span
            else words
        )
        yield distinct(shingles.view(np.int64))


def to_arrow_lists(arrays: Sequence[np.ndarray], dtype: type = np.int64) -> pa.Array:
    """Convert NumPy arrays to an Arrow list column with one array per row."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.zeros(0, dtype), *arrays])
    )


def _hash_chunk(
    texts: list[bytes], byte_classes: np.ndarray, max_bytes: int | None
) -> list[np.ndarray]:
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    class_ids = np.frombuffer(data.translate(byte_classes.tobytes()), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    is_word = class_ids[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    lengths = (boundaries[1:][is_word] - starts).clip(max=max_bytes)

    # A word's hash is the sum over its 8-byte blocks, each mixed with the word's remaining length.
    n_blocks = (lengths + 7) // 8
    first_block_idx = np.cumsum(n_blocks) - n_blocks
    block_offsets = 8 * (
        np.arange(n_blocks.sum()) - np.repeat(first_block_idx, n_blocks)
    )
    remaining_bytes = (np.repeat(lengths, n_blocks) - block_offsets).astype(np.uint64)
    sliding_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    blocks = sliding_windows[np.repeat(starts, n_blocks) + block_offsets] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(blocks + remaining_bytes * _GOLDEN_RATIO_64), first_block_idx
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts[:-1]], dtype=np.intp)
    return np.split(hashes, np.searchsorted(starts, text_ends))
