"""Deterministic 64-bit hashes of integers, strings and sliding windows, stable across processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tillroll.llm.kernels.ragged import lengths_to_offsets, ranges
from tillroll.llm.kernels.texts import SPACE_BYTE, TextBuffer

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``. The data is zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def string_hashes(texts: TextBuffer) -> np.ndarray:
    """Return one hash per text."""
    block_counts = texts.lengths // 8 + 1
    positions = np.repeat(texts.offsets[:-1], block_counts) + 8 * ranges(
        0, block_counts
    )
    remaining = np.repeat(texts.offsets[1:], block_counts) - positions
    values = (
        sliding_uint64(texts.data)[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64)),
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes. The high bits of each hash are the best mixed."""
    width = min(length, 8)
    hashes = (sliding_uint64(data)[:-width] & _BYTE_MASKS[width]) * GOLDEN_RATIO_64
    while width < length:
        step = min(width, length - width)
        hashes ^= hashes >> 32
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        width += step
    return hashes


def ngram_hash_slots(
    words: TextBuffer, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """For each order n, yield the hash slot of the n-gram starting one byte before each position.

    ``words`` must be space-terminated, so n-grams capture both word boundaries. N-grams that extend past the
    trailing space get the sentinel slot ``2**bits``.
    """
    values = sliding_uint64(np.append(np.uint8(SPACE_BYTE), words.data))[
        : len(words.data)
    ].copy()
    remaining = (
        np.repeat(words.offsets[1:], words.lengths) - np.arange(len(words.data)) + 1
    )
    for order in orders:
        slots = ((values & _BYTE_MASKS[order]) * _MULTIPLIERS[0] >> 64 - bits).view(
            np.int64
        )
        slots[remaining < order] = 2**bits
        yield slots
