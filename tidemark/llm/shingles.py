"""Vectorized tokenization, shingling and MinHash signatures for batches of texts within a task.

Words are split on ASCII whitespace, with A-Z lowercased. Words and word n-grams are represented
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm import arrays

SHINGLE_WORDS = 5
_BLOCK_BYTES = 8


class TokenizedTexts(NamedTuple):
    """A batch of texts as word hashes, per-text word counts, and each line's first word index."""

    hashes: np.ndarray
    counts: np.ndarray
    line_starts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 constants."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def is_non_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are not ASCII whitespace."""
    return (codes != 32) & ((codes < 9) | (codes > 13))


def split_words(texts: pa.Array) -> TokenizedTexts:
    data, lengths = arrays.from_binary(texts)
    offsets = arrays.lengths_to_offsets(lengths)
    in_word = is_non_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    text_offsets = np.searchsorted(starts, offsets)
    line_offsets = np.union1d(
        text_offsets, np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    )
    return TokenizedTexts(
        _hash_words(data, starts, sizes), np.diff(text_offsets), line_offsets[:-1]
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word in eight-byte blocks. Most words fit in a single block."""
    lowercased = data.tobytes().lower() + bytes(_BLOCK_BYTES)
    blocks = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(_BLOCK_BYTES - bytes_left, 0).view(np.uint64)
        return mix64(
            mix64(blocks[positions] << excess_bits) + bytes_left.view(np.uint64)
        )

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > _BLOCK_BYTES)
    extra_blocks = (sizes[long_words] - 1) // _BLOCK_BYTES
    word_indices = np.repeat(long_words, extra_blocks)
    block_offsets = _BLOCK_BYTES * arrays.concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, sizes[word_indices] - block_offsets
        ),
    )
    return hashes


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of `width` values by combining two smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words."""
    return sliding_window_reduce(
        hashes, width, lambda left, right: mix64(left * np.uint64(3) + right)
    )


def build_shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each word span and their count per span.

    A span shorter than a shingle produces one shingle, and an empty span produces none.
    """
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(lengths, SHINGLE_WORDS))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = hashes[
        arrays.concat_ranges(starts, lengths)
    ]
    shingles = hash_ngrams(padded, SHINGLE_WORDS)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]

    offsets = arrays.lengths_to_offsets(counts)
    for span_shingles in np.split(shingles, offsets[1:-1]):
        span_shingles.sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]].view(np.int64), arrays.row_sums(is_new[:-1], counts)


def hash_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit fingerprint of each shingle set."""
    sums = [
        arrays.row_sums(part, sizes)
        for part in (shingles, mix64(shingles).view(np.int64))
    ]
    return arrays.to_binary(np.stack(sums, axis=1).ravel(), np.full(len(sizes), 2))


def compute_minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return MinHash signatures with shape (sets, `num_hashes`). Empty sets get all zeros."""
    values = shingles.astype(np.uint32)
    starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(values)
    min_hashes = np.empty((num_hashes, len(starts)), np.uint32)
    for i, multiplier in enumerate(mix64(np.arange(num_hashes)).astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=min_hashes[i]
        )
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    signatures[sizes > 0] = mix64(
        min_hashes.T + (np.arange(num_hashes, dtype=np.uint64) << 32)
    )
    return signatures
