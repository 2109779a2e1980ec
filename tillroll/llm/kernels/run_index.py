"""A run-length compressed Burrows-Wheeler index of a set of texts (Gagie, Navarro and Prezza, JACM 2020).

The Burrows-Wheeler transform (BWT) lists the symbol preceding each suffix, in sorted suffix order. For repetitive
text it has few runs of equal symbols. The index stores one entry per run and samples the suffix array only at run
ends, which is enough to compute matching statistics in a backward pass (Bannai, Gagie and I, TCS 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.llm.kernels.hashing import sliding_uint64
from tillroll.llm.kernels.ragged import lengths_to_offsets, ranges, run_offsets
from tillroll.llm.kernels.texts import TextBuffer

# Suffix sorting packs two ranks and a position into a 64-bit key, which limits the input size.
MAX_SYMBOLS = 2**21 - 257


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index. Positions refer to the concatenated texts, each followed by a unique terminator.

    Terminator i sorts before all bytes and before terminator i + 1, so it is in row i, and no match crosses it.
    """

    data: np.ndarray
    terminators: np.ndarray
    # Bit vector of the rows that start a run, and cumulative run counts per 64-bit word for fast rank queries.
    start_bits: np.ndarray
    earlier_runs: np.ndarray
    # Per run: its first row, the LF mapping of that row, and the suffix array sample at the end of the run
    # whose rows map to the range immediately above that target.
    first_rows: np.ndarray
    first_targets: np.ndarray
    samples_above: np.ndarray

    @classmethod
    def build(cls, texts: TextBuffer) -> RunLengthIndex:
        """Build the index by sorting the suffixes and run-length encoding the BWT."""
        terminators = texts.offsets[1:] + np.arange(len(texts))
        data = np.insert(texts.data, texts.offsets[1:], 0)
        symbols = data.astype(np.uint64) + len(texts)
        symbols[terminators] = np.arange(len(texts))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_bounds = run_offsets(bwt)
        first_rows = run_bounds[:-1]
        symbol_order = np.argsort(
            bwt[first_rows].astype(np.min_scalar_type(len(texts) + 255)), kind="stable"
        )
        first_targets, samples_above = np.empty((2, len(first_rows)), np.int64)
        first_targets[symbol_order] = lengths_to_offsets(
            np.diff(run_bounds)[symbol_order]
        )[:-1]
        samples_above[symbol_order] = np.roll(
            suffixes[run_bounds[1:] - 1][symbol_order], 1
        )
        is_run_start = np.zeros(-(-len(data) // 64) * 64, bool)
        is_run_start[first_rows] = True
        start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        earlier_runs = lengths_to_offsets(np.bitwise_count(start_bits))
        return cls(
            data,
            terminators,
            start_bits,
            earlier_runs,
            first_rows,
            first_targets,
            samples_above,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.terminators, prepend=-1) - 1

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All texts are traversed backwards together. Within a run, the current match is extended by one symbol. At
        the first row of a run, a new match is taken from the suffix array sample and its length is computed directly.
        """
        pointers = np.zeros(len(self.data), np.int64)
        is_new_match = np.ones(len(self.data), bool)
        rows = np.argsort(-self.lengths)
        positions = self.terminators[rows]
        pointer = self.terminators[rows - 1]
        for num_active in np.cumsum(np.bincount(self.lengths)[:0:-1])[::-1]:
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            runs = self._runs(rows)
            offset_in_run = rows - self.first_rows[runs]
            is_run_start = offset_in_run == 0
            pointer = (
                np.where(is_run_start, self.samples_above[runs], pointer[:num_active])
                - 1
            )
            rows = self.first_targets[runs] + offset_in_run
            pointers[positions], is_new_match[positions] = pointer, is_run_start
        breakpoints = np.flatnonzero(is_new_match)
        match_ends = breakpoints + self._common_lengths(
            breakpoints, pointers[breakpoints] % len(self.data)
        )
        return pointers, np.repeat(
            match_ends, np.diff(breakpoints, prepend=-1)
        ) - np.arange(len(self.data))

    def repeated_windows(self, length: int) -> np.ndarray:
        """Return whether each sliding window of ``length`` bytes, in text order, also occurs at an earlier position."""
        pointers, match_lengths = self.matching_statistics()
        window_starts = ranges(
            self.terminators - self.lengths, np.maximum(self.lengths - length + 1, 0)
        )
        window_ids = np.arange(len(window_starts))
        position_to_window = np.empty(len(self.data), np.int64)
        position_to_window[window_starts] = window_ids
        # Equal windows are adjacent in suffix order, so following matches of at least `length` leads to one root.
        roots = np.where(
            match_lengths[window_starts] >= length,
            position_to_window[pointers[window_starts]],
            window_ids,
        )
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        first_occurrence = window_ids.copy()
        np.minimum.at(first_occurrence, roots, window_ids)
        return first_occurrence[roots] < window_ids

    def _runs(self, rows: np.ndarray) -> np.ndarray:
        words = rows >> 6
        return (
            self.earlier_runs[words]
            + np.bitwise_count(self.start_bits[words] << (~rows & 63).view(np.uint64))
            - 1
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, comparing eight bytes at a time."""
        text_ends = np.repeat(self.terminators, self.lengths + 1)
        max_lengths = np.minimum(text_ends[left] - left, text_ends[right] - right)
        blocks = sliding_uint64(self.data).copy()
        lcp = np.zeros(len(left), np.int64)
        active_pairs = np.flatnonzero(max_lengths)
        offset = 0
        while len(active_pairs):
            diff_bits = (
                blocks[left[active_pairs] + offset]
                ^ blocks[right[active_pairs] + offset]
            )
            lcp[active_pairs] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lengths[active_pairs] > offset)
            ]
        return np.minimum(lcp, max_lengths)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS:,} symbols.")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.copy()
    max_rank = int(symbols.max())
    prefix_length = 1
    sorted_ranks = np.zeros(size, np.uint64)
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, prefix_length * ranks_per_key, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = (keys & 2**position_bits - 1).view(np.int64)
        keys >>= position_bits
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        max_rank = int(sorted_ranks[-1])
        prefix_length = prefix_length * ranks_per_key
        if max_rank == size - 1:
            return suffixes
        ranks[suffixes] = sorted_ranks
