"""Compute duplicate spans (byte ranges) of documents and remove them from the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    octet_length,
    when,
    xxhash64,
)

from tillroll.llm.kernels.ragged import (
    from_arrow_lists,
    element_row_indices,
    pack_pair,
    run_offsets,
    to_arrow_lists,
    unpack,
)
from tillroll.llm.kernels.texts import TextBuffer
from tillroll.llm.rows import (
    attach,
    has_duplicate_keys,
    deduplicate_by_key,
    unused_column_name,
    text_bytes,
)

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def compute_duplicate_spans(
    candidates: DataFrame,
    first_occurrences: DataFrame,
    reach: int = 0,
    min_length: int = 1,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: the ranges in ``candidates`` minus those in ``first_occurrences``.

    A range is a packed start and length. ``candidates`` has a ``ranges`` array per document, and
    ``first_occurrences`` one ``range`` per row. The remaining ranges are extended by ``reach`` bytes and merged;
    spans shorter than ``min_length`` are dropped.
    """

    @arrow_udf(SPANS_TYPE)
    def subtract_ranges(included: pa.Array, excluded: pa.Array) -> pa.Array:
        (starts, ends), (gap_starts, gap_ends) = _unpack_ranges(
            included
        ), _unpack_ranges(excluded)
        starts, ends = merge_intervals(
            np.append(starts, gap_ends), np.append(ends, gap_starts)
        )
        starts, ends = merge_intervals(starts, ends + reach)
        is_long_enough = ends - starts >= min_length
        (rows, starts), (_, ends) = unpack(starts[is_long_enough]), unpack(
            ends[is_long_enough]
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return to_arrow_lists(
            spans, np.searchsorted(rows, np.arange(len(included) + 1))
        )

    first_ranges_by_doc = first_occurrences.groupBy("doc_id").agg(
        collect_list("range").alias("firsts")
    )
    return attach(candidates, first_ranges_by_doc, "doc_id").select(
        "doc_id", subtract_ranges("ranges", "firsts").alias("spans")
    )


def attach_spans(
    docs: DataFrame, spans: DataFrame, output_col: str = "spans"
) -> DataFrame:
    """Add each document's ``spans`` as ``output_col``; unmatched rows get an empty array.

    Among rows with a duplicate id, only those with the maximum text receive the spans.
    """
    row_spans = coalesce(output_col, array().cast(SPANS_TYPE))
    docs_with_spans = attach(
        docs, spans.withColumnRenamed("spans", output_col), "doc_id"
    ).withColumn(output_col, row_spans)
    if not has_duplicate_keys(docs, "doc_id"):
        return docs_with_spans
    hash_col = unused_column_name(docs_with_spans)
    canonical_hashes = deduplicate_by_key(docs, "doc_id", text_bytes()).select(
        "doc_id", xxhash64("text").alias(hash_col)
    )
    row_spans = when(
        col(hash_col) == xxhash64(text_bytes()), col(output_col)
    ).otherwise(array().cast(SPANS_TYPE))
    return (
        attach(docs_with_spans, canonical_hashes, "doc_id")
        .withColumn(output_col, row_spans)
        .drop(hash_col)
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each document's ``text``, dropping rows that a single span covers entirely."""
    spans_col = unused_column_name(docs)
    is_fully_covered = exists(
        spans_col, lambda span: span["end"] - span["start"] == octet_length("text")
    )
    return (
        attach_spans(docs, spans, spans_col)
        .filter(~is_fully_covered)
        .withColumn("text", text_outside_spans(spans_col))
        .drop(spans_col)
    )


def bytes_outside_spans(spans_col: str = "spans") -> Column:
    """Return the bytes of ``text`` outside the spans. A span may split a character, so they may be invalid UTF-8."""

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(segments) for segments in _iter_retained_segments(texts, spans)],
            pa.binary(),
        )

    return strip_spans(text_bytes(), spans_col)


def text_outside_spans(spans_col: str = "spans") -> Column:
    """Return ``text`` without the spans or any characters that they split. Nulls are preserved."""

    @arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(texts, spans)
        ]
        return pa.array(stripped, pa.string())

    return when(col("text").isNotNull(), strip_spans(text_bytes(), spans_col))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the maximal intervals where a sweep line has passed more ``starts`` than ``ends``."""
    events = np.append(starts, ends)
    order = np.argsort(events)
    last_at_position = run_offsets(events[order])[1:] - 1
    is_inside = np.cumsum(np.where(order < len(starts), 1, -1))[last_at_position] > 0
    boundaries = events[order[last_at_position]][np.diff(is_inside, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def _unpack_ranges(range_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of every row's ranges, with the row index packed into the high bits."""
    packed, offsets = from_arrow_lists(range_lists)
    starts, lengths = unpack(packed)
    starts = pack_pair(element_row_indices(np.diff(offsets)), starts)
    return starts, starts + lengths


def _iter_retained_segments(column: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    texts = TextBuffer.of(column)
    for row, row_spans in enumerate(spans.to_pylist()):
        text = texts[row]
        boundaries = [
            0,
            *(offset for span in row_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
