"""Weighted MinHash sketches and exact similarity for sets with positive weights.

The weighted Jaccard similarity of two sets is the sum of the element-wise minimum weights divided by the sum of
the element-wise maximum weights.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.kernels.hashing import mix64
from tillroll.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    batch_ranges,
    ranges,
    row_sums,
    run_offsets,
)

# A set's minimum hash value times its total weight is exponentially distributed and exceeds this in 2% of samples.
LIKELY_BID = 4.0

_ROUNDING_MARGIN = 1.01
_MATRIX_CELLS = 2**20
# If at most 1 in this many sets contain a layer, enumerating its pairs is faster than the matrix product.
_RARE_ONE_IN = 16


def consistent_weighted_samples(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Draw ``count`` samples per non-empty set using improved consistent weighted sampling (Ioffe, ICDM 2010).

    The probability that a sample collides for two sets equals their similarity. Each sample is a 32-bit hash of
    an element and its quantized log weight. All random values are derived deterministically from the element's key.

    The element with the minimum hash value is selected. A lower bound that needs no logarithms prunes most
    elements; their hash values are only computed if no remaining candidate falls within the cutoff.
    """
    salts = np.random.default_rng(seed).integers(2**63, size=count + 6)
    *base_hashes, element_ids = (
        mix64(keys ^ salt).astype(np.uint32) for salt in salts[count:]
    )
    log_weights = np.log(weights).astype(np.float32)
    multipliers = salts[:count].astype(np.uint32) | 1

    def compute_hashes(indices: np.ndarray, multiplier: np.ndarray) -> np.ndarray:
        u1, u2, u3, u4, beta = (
            _bits_to_uniform(base_hash[indices] * multiplier)
            for base_hash in base_hashes
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[indices] / r + beta)
        # Positive floats sort like their bit patterns, so the minimum packed value also holds the selected sample.
        packed = np.empty((len(indices), 2), "<u4")
        packed[:, 0] = (
            element_ids[indices] + t.astype(np.int32).view(np.uint32) * multiplier
        )
        packed[:, 1] = (c * np.exp(r * (beta - t - 1))).view(np.uint32)
        return packed.view("<u8").ravel()

    sizes = np.diff(offsets)
    rows = element_row_indices(sizes)
    cutoffs = (LIKELY_BID / row_sums(weights, offsets)).astype(np.float32)
    element_cutoffs = (_ROUNDING_MARGIN * cutoffs[rows] * weights).astype(np.float32)
    min_hashes = np.full((count, len(sizes)), np.iinfo(np.uint64).max, np.uint64)
    for sample, multiplier in enumerate(multipliers):
        u1, u2, u3, u4 = (
            _bits_to_uniform(base_hash * multiplier) for base_hash in base_hashes[:4]
        )
        # Lower bound: the hash value is at least c * exp(-r) / weight, and c is at least 1 - u3 * u4.
        candidates = np.flatnonzero(u1 * u2 * (1 - u3 * u4) <= element_cutoffs)
        np.minimum.at(
            min_hashes[sample], rows[candidates], compute_hashes(candidates, multiplier)
        )

    samples, sets = np.nonzero(min_hashes >> 32 > cutoffs.view(np.uint32))
    fallback_hashes = compute_hashes(
        ranges(offsets[sets], sizes[sets]), np.repeat(multipliers[samples], sizes[sets])
    )
    min_hashes[samples, sets] = np.minimum.reduceat(
        fallback_hashes, lengths_to_offsets(sizes[sets])[:-1]
    )
    return min_hashes.T.astype(np.uint32, order="C")


def pairwise_weighted_jaccard(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix of a small number of non-empty sets, with a zero diagonal.

    Each key is decomposed into layers, one per increment between its sorted distinct weights. The overlap of two
    sets is the total height of the layers they share, so all overlaps reduce to one matrix product. Layers that
    occur in few sets are accumulated pairwise instead.
    """
    num_sets = len(offsets) - 1
    totals = row_sums(weights, offsets)
    order = np.lexsort([weights, keys])
    rows = element_row_indices(np.diff(offsets))[order]
    keys = keys[order]
    weights = weights[order]
    key_offsets = run_offsets(keys)
    layer_offsets = run_offsets(keys, weights)
    previous_weights = np.append(0, weights[:-1])
    previous_weights[key_offsets[:-1]] = 0
    starts = layer_offsets[:-1]
    set_counts = np.repeat(key_offsets[1:], np.diff(key_offsets))[starts] - starts
    heights = weights[starts] - previous_weights[starts]
    is_rare = set_counts * _RARE_ONE_IN <= num_sets
    overlap = np.zeros((num_sets, num_sets))
    for add_overlap, mask in (
        (_add_overlap_pairwise, is_rare & (set_counts > 1)),
        (_add_overlap_matmul, ~is_rare & (set_counts > 1)),
    ):
        add_overlap(overlap, rows, starts[mask], set_counts[mask], heights[mask])
    np.fill_diagonal(overlap, 0)
    return overlap / (totals[:, None] + totals - overlap)


def _add_overlap_pairwise(
    overlap: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    holders: np.ndarray,
    heights: np.ndarray,
) -> None:
    """Add each layer's height to ``overlap``, in place, for every pair of sets that contain the layer.

    The sets that contain layer i are ``rows[starts[i]:starts[i] + holders[i]]``.
    """
    for start, stop in batch_ranges(lengths_to_offsets(holders**2), _MATRIX_CELLS):
        layers = start + element_row_indices(holders[start:stop])
        left_rows = rows[ranges(starts[start:stop], holders[start:stop])]
        pair_counts = holders[layers]
        flat_indices = (
            np.repeat(left_rows * len(overlap), pair_counts)
            + rows[ranges(starts[layers], pair_counts)]
        )
        np.add.at(
            overlap.ravel(), flat_indices, np.repeat(heights[layers], pair_counts)
        )


def _add_overlap_matmul(
    overlap: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    holders: np.ndarray,
    heights: np.ndarray,
) -> None:
    """Apply the same update as :func:`_add_overlap_pairwise` using matrix multiplication."""
    chunk_size = max(_MATRIX_CELLS // len(overlap), 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(starts), chunk_size)
    ):
        incidence = np.zeros((len(starts[chunk]), len(overlap)))
        incidence[
            element_row_indices(holders[chunk]),
            rows[ranges(starts[chunk], holders[chunk])],
        ] = 1
        overlap += incidence.T * heights[chunk] @ incidence


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the high 23 bits of each 32-bit value to a float in the open interval (0, 1)."""
    return (bits >> 9 | np.float32(1).view(np.uint32)).view(np.float32) - np.float32(
        1 - 2**-24
    )
