"""Approximate substring matching: find text windows within a small edit distance of part of an indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a string. Each step emits
the current byte, and a random bit keyed by the step and the byte decides whether to advance. Two walks misaligned by
an edit drift until they resynchronise, so a small edit distance maps to a small Hamming distance. Sampling
coordinates gives a locality-sensitive hash (LSH) for that distance (Zhang and Zhang, KDD 2017).

Window sizes are powers of two. Texts use a stride of a quarter of the window size, and items a stride of one byte.
Each item uses the largest size that allows for the text stride, so every copy of it contains a complete window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.kernels.ragged import element_row_indices, ranges
from tillroll.llm.kernels.texts import TextBuffer, translate

STRIDES_PER_WINDOW = 4
TABLES = 12
SAMPLED_STEPS = 16

# On average, the random walk advances one byte every two steps.
_STEPS_PER_BYTE = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def window_sizes(lengths: np.ndarray, max_size: int) -> list[int]:
    """Return the window sizes needed for items of the given ``lengths``, in ascending order."""
    size_limits = (lengths + 1) * STRIDES_PER_WINDOW // (STRIDES_PER_WINDOW + 1)
    return sorted(
        {min(1 << size.bit_length() - 1, max_size) for size in size_limits.tolist()}
    )


def embed_random_walk(
    data: np.ndarray, pointers: np.ndarray, step_tables: Sequence[bytes]
) -> np.ndarray:
    """Run one step per table in ``step_tables``, advancing ``pointers`` in place. Return one row of bytes per step."""
    embeddings = np.empty((len(step_tables), len(pointers)), np.uint8)
    for step_bytes, table in zip(embeddings, step_tables):
        data.take(pointers, out=step_bytes, mode="clip")
        pointers += translate(step_bytes, table)
    return embeddings


@dataclass(frozen=True)
class LshTable:
    """An LSH table of item windows, sorted by the hash of sampled embedding coordinates."""

    steps: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    # Bitmap indexed by the leading bits of a key. It filters out most text windows before the binary search.
    presence: np.ndarray

    @classmethod
    def build(
        cls, embeddings: np.ndarray, starts: np.ndarray, steps: np.ndarray
    ) -> LshTable:
        """Index the windows at ``starts``. ``embeddings`` has one column per window."""
        keys = _hash_steps(embeddings, steps)
        prefix_bits = min(len(keys).bit_length() + 5, 32)
        is_present = np.zeros(2**prefix_bits, bool)
        is_present[keys >> 32 - prefix_bits] = True
        order = np.argsort(keys)
        return cls(
            steps,
            keys[order],
            starts[order].astype(np.int32),
            np.packbits(is_present, bitorder="little"),
        )

    def collisions(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``embeddings`` column index and the item window offset of each hash collision."""
        keys = _hash_steps(embeddings, self.steps)
        prefixes = keys >> 30 - len(self.presence).bit_length()
        columns = np.flatnonzero(
            (
                self.presence.take(prefixes >> 3) >> (prefixes.astype(np.uint8) & 7) & 1
            ).view(bool)
        )
        bucket_starts = np.searchsorted(self.keys, keys[columns])
        is_hit = self.keys.take(bucket_starts, mode="clip") == keys[columns]
        columns = columns[is_hit]
        bucket_starts = bucket_starts[is_hit]
        counts = np.searchsorted(self.keys, keys[columns], "right") - bucket_starts
        return np.repeat(columns, counts), self.starts[ranges(bucket_starts, counts)]


@dataclass(frozen=True)
class WalkIndex:
    """An LSH index over one random walk, with ``TABLES`` hash tables per window size.

    Longer walks extend shorter ones, so texts are embedded once for all sizes. Long items are also
    indexed at the smaller sizes, which adds no embedding cost for the texts.
    """

    coins: list[bytes]
    tables: dict[int, list[LshTable]]

    @classmethod
    def build(
        cls, items: TextBuffer, sizes: Sequence[int], rng: np.random.Generator
    ) -> WalkIndex:
        """Generate the walk's random bits, sample the coordinates to hash, and index ``items``."""
        step_tables = [
            row.tobytes()
            for row in rng.integers(
                2, size=(_STEPS_PER_BYTE * sizes[-1], 256), dtype=np.uint8
            )
        ]
        tables = {}
        for size in sizes:
            starts = ranges(items.offsets[:-1], np.maximum(items.lengths - size + 1, 0))
            embeddings = embed_random_walk(
                items.data, starts.copy(), step_tables[: _STEPS_PER_BYTE * size]
            )
            # The first table only samples steps that cannot read past the window, so exact matches are never missed.
            samples = [
                rng.choice(n_steps, SAMPLED_STEPS, False)
                for n_steps in [size] + [len(embeddings)] * (TABLES - 1)
            ]
            tables[size] = [
                LshTable.build(embeddings, starts, steps) for steps in samples
            ]
        return cls(step_tables, tables)

    def collisions(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets of colliding text windows and item windows, one pair of arrays per table."""
        stride = min(self.tables) // STRIDES_PER_WINDOW
        counts = texts.lengths // stride
        rows = element_row_indices(counts)
        positions = ranges(0, counts) * stride
        starts = texts.offsets[rows] + positions
        remaining = texts.lengths[rows] - positions
        pointers = starts
        embeddings = np.empty((0, len(starts)), np.uint8)
        for size, tables in self.tables.items():
            active = np.flatnonzero(
                (positions % (size // STRIDES_PER_WINDOW) == 0) & (remaining >= size)
            )
            positions = positions[active]
            starts = starts[active]
            remaining = remaining[active]
            pointers = pointers[active]
            extension = embed_random_walk(
                texts.data,
                pointers,
                self.coins[len(embeddings) : _STEPS_PER_BYTE * size],
            )
            embeddings = np.concatenate([embeddings.take(active, axis=1), extension])
            for table in tables:
                columns, item_starts = table.collisions(embeddings)
                yield starts[columns], item_starts


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-vector algorithm of Myers (JACM 1999). ``vp``/``vn`` and ``hp``/``hn`` are the positive and negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for byte in text:
        matches = match_masks[byte]
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | (full_mask & ~(d0 | vp)), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        hp <<= 1
        vp = full_mask & (hn << 1 | ~(d0 | hp))
        vn = full_mask & hp & d0
    return min_distance


def _hash_steps(embeddings: np.ndarray, steps: np.ndarray) -> np.ndarray:
    keys = np.zeros(embeddings.shape[1], np.uint32)
    for step in steps:
        keys += embeddings[step]
        keys *= _HASH_MULTIPLIER
    return keys
