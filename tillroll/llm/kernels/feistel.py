"""A keyed pseudorandom permutation of an integer range of any size, computed independently for each index."""

from __future__ import annotations

import numpy as np

from tillroll.llm.kernels.hashing import mix64

ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes a domain of ``size`` rounded up to a power of four. Out-of-range results are
    permuted again until they fall in range (cycle walking; Black and Rogaway, CT-RSA 2002).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = 2**half_bits - 1
    round_keys = mix64(
        mix64(np.array([key % 2**64], np.uint64)) + np.arange(ROUNDS, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.view(np.int64)
