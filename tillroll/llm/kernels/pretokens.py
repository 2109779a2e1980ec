"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Splits follow the standard byte-level pattern: a contraction; a run of letters, numbers or symbols with an optional
leading space; or a run of whitespace, whose last character is split off when more text follows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from tillroll.llm.kernels.ragged import ranges
from tillroll.llm.kernels.texts import SPACE_BYTE, SPACE, TextBuffer, character_classes

# Contraction suffixes that, together with the preceding apostrophe, form a separate pre-token.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_pretokens(texts: TextBuffer, special_tokens: Sequence[bytes]) -> TextBuffer:
    """Return the pre-tokens of all texts, in order. Each special token is one pre-token and acts as a text boundary."""
    data = texts.data
    special_starts, special_ends = _find_special_tokens(texts, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([texts.offsets, special_starts, special_ends])] = True

    classes = character_classes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace_end = (classes == SPACE) & is_start[1:] & ~is_boundary[1:]
    is_start[1:] &= ~(is_whitespace_end & (data == SPACE_BYTE))
    is_start[:-1] |= is_whitespace_end & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_whitespace_end & (data >= 0x80))
    is_start[multibyte_ends - 1 - (data[multibyte_ends - 1] < 0xC0)] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    is_start[ranges(special_starts + 1, special_ends - special_starts - 1)] = False
    return TextBuffer(data, np.flatnonzero(is_start))


def _find_special_tokens(
    texts: TextBuffer, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest special token matches."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = []
    if special_tokens and pattern.search(texts.data.data):
        for start, end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
            spans += [
                match.span() for match in pattern.finditer(texts.data.data, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2).T
