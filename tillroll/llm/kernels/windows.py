"""Split texts into sliding word windows and compute hashed word features for embedding."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.kernels.hashing import ngram_hash_slots, string_hashes
from tillroll.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    pack_pair,
    ranges,
    run_offsets,
    unpack,
)
from tillroll.llm.kernels.texts import split_words

NGRAM_ORDERS = (4, 6, 8)

_KEY_BITS = 62


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows: ``windows`` has one row of word IDs per window, and ``offsets`` delimits each text's windows.

    ``features`` maps each feature type (whole words and UTF-8 byte n-grams) to the feature hashes of the
    vocabulary and their offsets per word ID.
    """

    # Padding ID for the single window of a short text. It has no features.
    NO_WORD: ClassVar[int] = 0

    windows: np.ndarray
    offsets: np.ndarray
    features: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def cut(cls, column: pa.Array, window: int, stride: int) -> WordWindows:
        """Split each text into windows, aligning the last one to its last word. Texts without words have none."""
        words, offsets = split_words(column)
        vocabulary, word_ids = words.distinct()
        word_counts = np.diff(offsets)
        last_starts = np.maximum(word_counts - window, 0)
        window_counts = -(-last_starts // stride) + (word_counts > 0)
        rows = element_row_indices(window_counts)
        starts = offsets[rows] + np.minimum(
            ranges(0, window_counts) * stride, last_starts[rows]
        )
        windows = sliding_window_view(np.pad(word_ids + 1, (0, window)), window)[starts]
        windows[np.arange(window) >= word_counts[rows, None]] = cls.NO_WORD

        ngrams = np.column_stack(
            list(ngram_hash_slots(vocabulary, NGRAM_ORDERS, _KEY_BITS))
        ).ravel()
        is_valid = ngrams < 2**_KEY_BITS
        features = {
            "words": (
                string_hashes(vocabulary),
                np.append(0, np.arange(len(vocabulary) + 1)),
            ),
            "ngrams": (
                ngrams[is_valid],
                np.append(
                    0,
                    lengths_to_offsets(is_valid)[
                        vocabulary.offsets * len(NGRAM_ORDERS)
                    ],
                ),
            ),
        }
        return cls(windows, lengths_to_offsets(window_counts), features)

    def document_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word ID among the texts selected by ``text_mask``."""
        rows = element_row_indices(np.diff(self.offsets))
        pairs = np.sort(
            pack_pair(rows[:, None], self.windows)[text_mask[rows]], axis=None
        )
        return np.bincount(
            unpack(pairs[run_offsets(pairs)[:-1]])[1],
            minlength=len(self.features["words"][0]) + 1,
        )
