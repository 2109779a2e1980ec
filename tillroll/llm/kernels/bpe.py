"""Speculative byte pair encoding (BPE) with verification.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is the encoding of its own bytes
(Berglund and van der Merwe, NCMA 2023). The encoder proposes greedy longest-match tokens for all words at once,
verifies every adjacent pair, and falls back to rank-ordered merging only for words with an invalid pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.kernels.pretokens import split_pretokens
from tillroll.llm.kernels.ragged import (
    from_arrow_lists,
    lengths_to_offsets,
    element_row_indices,
    batch_ranges,
    ranges,
    run_offsets,
    to_arrow_lists,
)
from tillroll.llm.kernels.texts import TextBuffer

# Vectorised code iterates once per byte of the longest word, so longer words are matched in chunks and heap-merged.
LONG_WORD_THRESHOLD = 64

_BATCH_BYTES = 2**18
_DECODE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary. A merge's rank is its index in the merge list."""

    spellings: pa.Array
    specials: dict[bytes, int]
    byte_tokens: np.ndarray
    # The left, right and merged token ids of each merge, then rank lookups by token pair and by merged token.
    merges: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    # Trie: edge i, keyed by parent * 256 + byte, leads to node i + 1, whose token id is ``edge_tokens[i]`` (-1 if none).
    edges: pd.Index | None = None
    edge_tokens: np.ndarray | None = None

    @classmethod
    def build(
        cls,
        vocabulary: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: dict[bytes, int],
    ) -> BytePairCodec:
        """Build the lookup tables. Each merge must create a new token from single bytes or earlier merged tokens."""
        bytes_by_id = {
            token: token_bytes
            for token_bytes, token in [*vocabulary.items(), *specials.items()]
        }
        spellings = pa.array(
            [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )
        merge_table = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges],
            np.int64,
        )
        left_ids, right_ids, merged_ids = merge_table = merge_table.reshape(
            -1, 3
        ).T.copy()
        ranks = np.full(len(spellings), -1)
        merge_order = np.arange(len(merges))
        ranks[merged_ids] = merge_order
        if (ranks[merged_ids] != merge_order).any() or (
            np.maximum(ranks[left_ids], ranks[right_ids]) >= merge_order
        ).any():
            raise ValueError("Each token must come from one merge of earlier tokens.")
        byte_tokens = np.array([vocabulary[bytes([byte])] for byte in range(256)])
        codec = cls(
            spellings,
            specials,
            byte_tokens,
            merge_table,
            pd.Index(left_ids * len(spellings) + right_ids),
            ranks,
        )

        # A token whose bytes don't encode back to it is unreachable. Exclude it from the trie so it is never proposed.
        tokens = np.append(byte_tokens, merged_ids)
        encodings = codec.merge(TextBuffer.of(spellings.take(tokens)))
        node_by_edge: dict[int, int] = {}
        token_by_node = {}
        for token in tokens[encodings.value_lengths().to_numpy() == 1].tolist():
            node = 0
            for byte in bytes_by_id[token]:
                node = node_by_edge.setdefault(node * 256 + byte, len(node_by_edge) + 1)
            token_by_node[node] = token
        edge_tokens = np.array(
            [token_by_node.get(node, -1) for node in node_by_edge.values()]
        )
        return replace(
            codec, edges=pd.Index(list(node_by_edge)), edge_tokens=edge_tokens
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text. Words are deduplicated so that each is encoded only once."""
        texts = TextBuffer.of(column)
        words = split_pretokens(texts, list(self.specials))
        unique_words, inverse = words.distinct()
        word_array = unique_words.to_arrow()
        encodings = [
            pa.array(
                [[token] for token in self.specials.values()], pa.list_(pa.int32())
            )
        ]
        for start, stop in batch_ranges(unique_words.offsets, _BATCH_BYTES):
            encodings.append(self._encode_words(TextBuffer.of(word_array[start:stop])))
        special_idx = (
            pc.index_in(word_array, pa.array(list(self.specials), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        encoding_idx = np.where(
            special_idx < 0,
            np.arange(len(unique_words), dtype=np.int32) + len(self.specials),
            special_idx,
        )
        encoded = pa.concat_arrays(encodings).take(encoding_idx[inverse])
        return to_arrow_lists(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(words.offsets, texts.offsets)],
        )

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        decoded = []
        for start, stop in batch_ranges(offsets, _DECODE_BATCH_SIZE):
            ids = column[start:stop].flatten().fill_null(-1).to_numpy()
            pieces = TextBuffer.of(
                self.spellings.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
                )
            )
            texts = TextBuffer(
                pieces.data, pieces.offsets[offsets[start : stop + 1] - offsets[start]]
            )
            decoded.append(
                pa.array(
                    [texts[row].decode(errors="replace") for row in range(len(texts))],
                    pa.string(),
                )
            )
        return pa.concat_arrays(decoded)

    def propose(self, words: TextBuffer) -> pa.Array:
        """Tokenize each word by greedy longest match, from left to right."""
        chunk_counts = -(-words.lengths // LONG_WORD_THRESHOLD)
        starts = (
            np.repeat(words.offsets[:-1], chunk_counts)
            + ranges(0, chunk_counts) * LONG_WORD_THRESHOLD
        )
        ends = np.append(starts, len(words.data))[1:]
        token_at = np.full(len(words.data), -1, np.int32)
        token_lengths = TextBuffer.of(self.spellings).lengths
        while len(starts):
            match_starts = starts
            limits = ends
            node = np.zeros_like(starts)
            depth = 0
            while len(match_starts):
                node = (
                    self.edges.get_indexer(
                        node * 256 + words.data[match_starts + depth]
                    )
                    + 1
                )
                token = np.where(node > 0, self.edge_tokens[node - 1], -1)
                matched = np.flatnonzero(token >= 0)
                token_at[match_starts[matched]] = token[matched]
                depth += 1
                active = np.flatnonzero((node > 0) & (match_starts + depth < limits))
                match_starts = match_starts[active]
                limits = limits[active]
                node = node[active]
            starts = starts + token_lengths[token_at[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        positions = np.flatnonzero(token_at >= 0)
        return to_arrow_lists(
            token_at[positions], np.searchsorted(positions, words.offsets)
        )

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated bytes of each token pair encode back to the same pair.

        Merges are undone in reverse order. A pair is incompatible if, at any step, the two tokens at the
        boundary have a merge that takes priority over the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), len(self.pairs))
        while len(pending):
            has_conflict = self._pair_ranks(left, right) < rank_limit
            compatible[pending[has_conflict]] = False
            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            )
            pending = pending[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.merges[1][left_rank], left[active])
            right = np.where(undo_left, right[active], self.merges[0][right_rank])
        return compatible

    def merge(self, words: TextBuffer) -> pa.Array:
        """Encode non-empty words with standard BPE: repeatedly apply the lowest-rank merge, leftmost first."""
        long_rows = np.flatnonzero(words.lengths > LONG_WORD_THRESHOLD)
        short_rows = np.flatnonzero(words.lengths <= LONG_WORD_THRESHOLD)
        long_encodings = pa.array(
            [self._merge_by_heap(words[row]) for row in long_rows], pa.list_(pa.int32())
        )
        short_encodings = self._merge_in_step(
            words.excerpts(words.offsets[short_rows], words.lengths[short_rows])
        )
        return pa.concat_arrays([long_encodings, short_encodings]).take(
            np.argsort(np.append(long_rows, short_rows), kind="stable")
        )

    def _encode_words(self, words: TextBuffer) -> pa.Array:
        proposed = self.propose(words)
        tokens, offsets = from_arrow_lists(proposed)
        word_idx = element_row_indices(np.diff(offsets))
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_compatible = self.are_compatible(
            tokens[pair_starts].astype(np.int64),
            tokens[pair_starts + 1].astype(np.int64),
        )
        failed_rows = np.flatnonzero(np.bincount(word_idx[pair_starts[~is_compatible]]))
        encoding_idx = np.arange(len(words))
        encoding_idx[failed_rows] = len(words) + np.arange(len(failed_rows))
        return pa.concat_arrays(
            [proposed, self.merge(TextBuffer.of(words.to_arrow().take(failed_rows)))]
        ).take(encoding_idx)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, using the number of merges as a sentinel for pairs with no merge."""
        ranks = self.pairs.get_indexer(left * len(self.spellings) + right)
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _merge_in_step(self, words: TextBuffer) -> pa.Array:
        """Apply one merge per word per iteration. Each token and its pair rank are stored at its first byte offset."""
        no_merge_rank = len(self.pairs)
        tokens = np.append(self.byte_tokens[words.data], 0)
        is_word_start = np.zeros(len(tokens), bool)
        is_word_start[words.offsets] = True
        ranks = np.where(
            is_word_start[1:], no_merge_rank, self._pair_ranks(tokens[:-1], tokens[1:])
        )
        next_pos = np.arange(1, len(tokens))
        positions = np.arange(len(words.data))
        word_idx = element_row_indices(words.lengths)
        while len(positions):
            word_offsets = run_offsets(word_idx)
            min_keys = np.minimum.reduceat(
                ranks[positions] << 32 | np.arange(len(positions)), word_offsets[:-1]
            )
            can_merge = min_keys >> 32 < no_merge_rank
            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            left = positions[merge_idx]
            right = positions[merge_idx + 1]
            tokens[left], tokens[right], next_pos[left] = (
                self.merges[2][ranks[left]],
                -1,
                next_pos[right],
            )
            changed = np.append(left, positions[merge_idx - 1][~is_word_start[left]])
            successors = next_pos[changed]
            ranks[changed] = np.where(
                is_word_start[successors],
                no_merge_rank,
                self._pair_ranks(tokens[changed], tokens[successors]),
            )
            is_active = np.repeat(can_merge, np.diff(word_offsets))
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            word_idx = word_idx[is_active]
        positions = np.flatnonzero(tokens[:-1] >= 0)
        return to_arrow_lists(
            tokens[positions].astype(np.int32),
            np.searchsorted(positions, words.offsets),
        )

    def _merge_by_heap(self, word: bytes) -> list[int]:
        tokens = [*self.byte_tokens[list(word)].tolist(), None]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if merge := self._merges_by_pair.get((tokens[pos], tokens[next_pos[pos]])):
                heapq.heappush(heap, (*merge, pos))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, merged_id, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._merges_by_pair.get((tokens[pos], tokens[right])) == (
                rank,
                merged_id,
            ):
                tokens[pos], tokens[right] = merged_id, None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return [token for token in tokens if token is not None]

    @cached_property
    def _merges_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(self.merges.T.tolist())
        }
