"""Substring deduplication using content-defined chunking.

A gear rolling hash places a chunk boundary wherever the last few bytes match a rare pattern (Xia et al., USENIX
ATC 2016). Boundaries depend only on local content, so an insertion affects only nearby boundaries, and a repeated
passage splits into the same chunks regardless of its offset. Chunks are compared by 64-bit digest, and the first
occurrence is retained.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, struct

from tillroll.llm.kernels.hashing import mix64, string_hashes
from tillroll.llm.kernels.ragged import pack_pair, ranges
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.postings import find_shared_postings
from tillroll.llm.rows import deduplicate_by_key, text_bytes
from tillroll.llm.spans import attach_spans, compute_duplicate_spans
from tillroll.workspace import materialize, temporary_tables

# Each byte shifts the hash by one bit, so a 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW_BYTES = 16


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker based on a gear hash.

    Each byte whose hash has ``mask_bits`` leading zeros is a candidate boundary, and is skipped if it is less than
    ``min_size`` bytes after the previous candidate. Oversized chunks are split every ``max_size`` bytes. A boundary
    inside a UTF-8 character moves to the start of that character. The defaults give chunks of about 45 bytes.
    """

    mask_bits: int = 4
    min_size: int = 16
    max_size: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.mask_bits < GEAR_WINDOW_BYTES
            and 0 < self.min_size <= self.max_size
        ):
            raise ValueError(
                "Expected 0 < mask_bits < 16 and 0 < min_size <= max_size."
            )

    def cut(self, texts: TextBuffer) -> TextBuffer:
        """Split all texts into chunks, preserving order."""
        candidates = (
            np.flatnonzero(
                gear_hashes(texts.data) >> GEAR_WINDOW_BYTES - self.mask_bits == 0
            )
            + 1
        )
        # Drop candidates near the start of a text, where the hash window still overlaps the previous text.
        candidates = candidates[
            candidates - texts.offsets[np.searchsorted(texts.offsets, candidates) - 1]
            >= GEAR_WINDOW_BYTES
        ]
        candidates = _sorted_union(candidates, texts.offsets)
        boundaries = _sorted_union(
            candidates[1:][np.diff(candidates) >= self.min_size], texts.offsets
        )
        chunk_counts = -(-np.diff(boundaries) // self.max_size)
        boundaries = (
            np.repeat(boundaries[:-1], chunk_counts)
            + ranges(0, chunk_counts) * self.max_size
        )
        text_starts = texts.offsets[
            np.searchsorted(texts.offsets, boundaries, "right") - 1
        ]
        for _ in range(3):
            boundaries -= (texts.data[boundaries] & 0xC0 == 0x80) & (
                boundaries > text_starts
            )
        return TextBuffer(texts.data, _sorted_union(boundaries, texts.offsets))

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, digest and packed byte range of each chunk."""
        texts = TextBuffer.of(column)
        chunks = self.cut(texts)
        row_indices = np.searchsorted(texts.offsets, chunks.offsets[:-1], "right") - 1
        return (
            row_indices,
            string_hashes(chunks),
            pack_pair(chunks.offsets[:-1] - texts.offsets[row_indices], chunks.lengths),
        )


def with_repeated_chunks(
    docs_df: DataFrame, chunker: Chunker = Chunker(), min_span: int = 100
) -> DataFrame:
    """Add ``spans``, the byte ranges of consecutive duplicate chunks that total at least ``min_span`` bytes.

    A chunk is a duplicate if it also occurs in a document with a smaller ``doc_id``, or earlier in the same
    document. ``min_span`` filters out short chunks that match by chance. Use
    :func:`tillroll.llm.spans.text_outside_spans` to remove the spans.

    Null or empty texts and rows with a null ``doc_id`` have no spans. Rows with the same ID are treated as one
    document, represented by their maximum text; only the rows with that text get its spans.
    """
    texts_df = deduplicate_by_key(docs_df, "doc_id", text_bytes())
    with temporary_tables(docs_df.sparkSession) as persist:
        postings_df = find_shared_postings(
            texts_df, chunker.postings, chunker.min_size + 2**chunker.mask_bits
        )
        shared_df = persist(
            postings_df.select("doc_id", "keys", col("values").alias("ranges"))
        )
        chunks_df = shared_df.select(
            "doc_id", inline(arrays_zip("keys", "ranges")).alias("digest", "range")
        )
        first_seen_df = (
            chunks_df.groupBy("digest")
            .agg(F.min(struct("doc_id", "range")).alias("first"))
            .select("first.*")
        )
        spans_df = materialize(
            compute_duplicate_spans(
                shared_df.drop("keys"), first_seen_df, min_length=min_span
            )
        )
    return attach_spans(docs_df, spans_df)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling the window size."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated union of two sorted offset arrays."""
    merged = np.sort(np.append(left, right), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]
