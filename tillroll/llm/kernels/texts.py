"""Contiguous UTF-8 buffers for batches of texts, and word tokenization."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.kernels.ragged import lengths_to_offsets, batch_ranges

LETTER, NUMBER, SYMBOL, SPACE = range(4)
SPACE_BYTE = ord(" ")

_ASCII_CLASSES = bytes(
    (
        LETTER
        if byte.isalpha()
        else NUMBER if byte.isdigit() else SPACE if byte.isspace() else SYMBOL
    )
    for byte in (bytes([value]) for value in range(256))
)


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts in one byte array, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Return a buffer with one text per given byte range of ``data``. Ranges may overlap."""
        views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(self.data))
        return TextBuffer(views.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.Array:
        """Return a view of the buffer as an Arrow binary column."""
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def distinct(self) -> tuple[TextBuffer, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBuffer.of(encoded.dictionary), encoded.indices.to_numpy()


def iter_batch_slices(
    column: pa.Array, batch_size: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` pairs of about ``batch_size`` bytes or list elements, without splitting rows."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    for start, stop in batch_ranges(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), batch_size
    ):
        yield start, column[start:stop]


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with its character's class: ``LETTER``, ``NUMBER``, ``SYMBOL`` or ``SPACE``."""
    classes = translate(data, _ASCII_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        characters = TextBuffer(
            data[non_ascii],
            np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)),
        )
        strings = characters.to_arrow().view(pa.string())
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        masks = [
            predicate(strings).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ]
        classes[non_ascii] = np.repeat(
            np.select(masks, [LETTER, NUMBER, SPACE], SYMBOL), characters.lengths
        )
    return classes


def split_words(
    column: pa.Array, max_char_class: int = NUMBER
) -> tuple[TextBuffer, np.ndarray]:
    """Return all words, lowercased and each followed by one space, and the word offsets of each text.

    A word is a run of characters whose class is at most ``max_char_class``.
    """
    texts = TextBuffer.of(
        pc.binary_join_element_wise(pc.utf8_lower(column.cast(pa.string())), "", " ")
    )
    in_word = character_classes(texts.data) <= max_char_class
    ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
    data = texts.data.copy()
    data[ends], in_word[ends] = SPACE_BYTE, True
    data = data[in_word]
    return TextBuffer(
        data, np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
    ), np.searchsorted(ends, texts.offsets)
