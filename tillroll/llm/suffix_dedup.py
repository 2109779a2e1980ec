"""Exact deduplication of long substrings with run-length compressed suffix indexes.

A corpus is too large to index on one machine, so it is partitioned to co-locate identical windows. The *anchor*
of a window is its minimizer, the shorter substring with the smallest hash (Roberts et al., Bioinformatics 2004).
Consecutive windows with the same anchor form a *phrase*. Identical windows have identical anchors, so:

1. phrases whose anchor is unique in the corpus contain no duplicates, and their text is never shuffled;
2. the rest are deduplicated into a dictionary that keeps each phrase's earliest position, as in prefix-free
   parsing (Boucher et al., WABI 2018);
3. the dictionary is grouped by anchor, and each task indexes a few groups at a time;
4. the matching statistics of an index flag the windows that also occur earlier. Only unflagged ones are kept.

An anchor inside boilerplate would produce a skewed group, so its phrases are split again with a longer anchor. In
the worst case the anchor grows to the whole window, at which point every group is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from tillroll.llm.groups import map_groups
from tillroll.llm.kernels.hashing import window_hashes
from tillroll.llm.kernels.ragged import (
    from_arrow_lists,
    element_row_indices,
    pack_pair,
    ranges,
    run_offsets,
    unpack,
)
from tillroll.llm.kernels.run_index import RunLengthIndex
from tillroll.llm.kernels.texts import TextBuffer, iter_batch_slices
from tillroll.llm.postings import find_shared_postings
from tillroll.llm.rows import deduplicate_by_key, text_bytes
from tillroll.llm.spans import (
    attach_spans,
    merge_intervals,
    remove_spans,
    compute_duplicate_spans,
)
from tillroll.workspace import PersistFn, materialize, temporary_tables

MAX_LENGTH = 10_000

# Whole groups are added to an index until it reaches INDEX_BYTES. No group exceeds MAX_GROUP_BYTES.
INDEX_BYTES = 2**17
MAX_GROUP_BYTES = 2**20

# Anchor length as a fraction of the window length, at each level of splitting.
_ANCHOR_SHARES = (0.32, 0.8, 1.0)
_PORTION_BYTES = 2**17
_PHRASE_SCHEMA = "anchor bigint, doc_id bigint, start bigint, text binary"
_FIRST_SCHEMA = "doc_id bigint, range bigint"


def with_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by substrings of ``length`` bytes that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one, even if the
    occurrences overlap. Matches never cross document boundaries.

    Null, empty and short texts, and rows with a null ``doc_id``, have no spans. Rows with a duplicate id are
    treated as one document with their maximum text; only the rows with that text receive its spans.
    """
    return attach_spans(docs, find_repeated_spans(docs, length))


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans`, dropping rows that they cover entirely."""
    return remove_spans(docs, find_repeated_spans(docs, length))


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for candidate documents; ``spans`` may be empty."""
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(f"The length must be from 1 to {MAX_LENGTH:,}.")
    anchor_lengths = [max(int(length * fraction), 1) for fraction in _ANCHOR_SHARES]
    texts = deduplicate_by_key(docs, "doc_id", text_bytes())
    with temporary_tables(docs.sparkSession) as persist:
        postings = find_shared_postings(
            texts,
            partial(find_phrases, length, anchor_lengths[0]),
            (length - anchor_lengths[0] + 2) / 2,
        )
        candidates = persist(postings.select("doc_id", col("values").alias("ranges")))

        def extract_candidate_phrases(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _split_into_phrases(
                length,
                anchor_lengths[0],
                map(partial(_extract_candidate_passages, length), batches),
            )

        phrases = texts.join(candidates.hint("shuffle_hash"), "doc_id").mapInArrow(
            extract_candidate_phrases, _PHRASE_SCHEMA
        )
        first_occurrences = [
            persist(
                map_groups(
                    groups,
                    "anchor",
                    partial(_find_first_occurrences, length),
                    _FIRST_SCHEMA,
                    INDEX_BYTES,
                )
            )
            for groups in _split_skewed_groups(
                phrases, length, anchor_lengths[1:], persist
            )
        ]
        return materialize(
            compute_duplicate_spans(
                candidates, reduce(DataFrame.union, first_occurrences), reach=length - 1
            )
        )


def find_phrases(
    length: int, anchor: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's row index, anchor hash and packed range of window start offsets."""
    texts = TextBuffer.of(column)
    hashes = window_hashes(texts.data, anchor)
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width, hashes_per_window = 1, length - anchor + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate([run_offsets(minimizers), texts.offsets, start_limits]),
        kind="stable",
    )
    rows = np.searchsorted(texts.offsets[:-1], boundaries[:-1], "right") - 1
    is_phrase = (boundaries[:-1] < start_limits[rows]) & (np.diff(boundaries) > 0)
    rows = rows[is_phrase]
    starts = boundaries[:-1][is_phrase]
    window_counts = np.diff(boundaries)[is_phrase]
    return (
        rows,
        hashes[minimizers[starts] & 0xFFFFFFFF],
        pack_pair(starts - texts.offsets[rows], window_counts),
    )


def _split_skewed_groups(
    phrases: DataFrame,
    length: int,
    longer_anchor_lengths: list[int],
    persist: PersistFn,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of phrases per level of splitting, with at most ``MAX_GROUP_BYTES`` per anchor.

    Identical windows end up in the same DataFrame, and the first occurrence of every window is preserved.
    """
    for anchor_length in chain(longer_anchor_lengths, repeat(length)):
        earliest = phrases.groupBy("anchor", "text").agg(
            F.min(struct("doc_id", "start")).alias("origin")
        )
        phrases = persist(
            earliest.select(
                "anchor", "origin.*", "text", (octet_length("text") + 1).alias("load")
            )
        )
        group_sizes = phrases.groupBy("anchor").agg(F.sum("load").alias("load"))
        skewed_anchors = persist(
            group_sizes.filter(col("load") > MAX_GROUP_BYTES).select("anchor")
        )
        if skewed_anchors.isEmpty():
            yield phrases
            return
        yield phrases.join(skewed_anchors, "anchor", "left_anti")
        passages = phrases.join(skewed_anchors, "anchor", "left_semi")
        phrases = passages.mapInArrow(
            partial(_split_into_phrases, length, anchor_length), _PHRASE_SCHEMA
        )


def _extract_candidate_passages(length: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the text covered by each run of consecutive candidate windows."""
    texts = TextBuffer.of(docs["text"])
    packed, offsets = from_arrow_lists(docs["ranges"])
    starts, window_counts = unpack(packed)
    starts = pack_pair(element_row_indices(np.diff(offsets)), starts)
    (rows, starts), (_, ends) = map(
        unpack, merge_intervals(starts, starts + window_counts)
    )
    passages = texts.excerpts(
        texts.offsets[rows] + starts, ends - starts + length - 1
    ).to_arrow()
    return pa.record_batch(
        [docs["doc_id"].take(rows), starts, passages], ["doc_id", "start", "text"]
    )


def _split_into_phrases(
    length: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages, each with a ``doc_id`` and ``start``, into phrases."""
    for passages in batches:
        doc_ids = passages["doc_id"].to_numpy()
        passage_starts = passages["start"].to_numpy()
        for row_offset, column in iter_batch_slices(passages["text"], _PORTION_BYTES):
            texts = TextBuffer.of(column)
            rows, anchor_hashes, packed = find_phrases(length, anchor, column)
            starts, window_counts = unpack(packed)
            phrases = texts.excerpts(
                texts.offsets[rows] + starts, window_counts + length - 1
            ).to_arrow()
            columns = [
                anchor_hashes.view(np.int64),
                doc_ids[row_offset + rows],
                passage_starts[row_offset + rows] + starts,
                phrases,
            ]
            yield pa.record_batch(columns, ["anchor", "doc_id", "start", "text"])


def _find_first_occurrences(length: int, phrases: pa.RecordBatch) -> pa.RecordBatch:
    """Index complete groups of phrases and return the ranges of windows that have no earlier occurrence."""
    phrases = phrases.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = TextBuffer.of(phrases["text"])
    is_repeat = RunLengthIndex.build(texts).repeated_windows(length)
    window_counts = texts.lengths - length + 1
    rows = element_row_indices(window_counts)
    starts = ranges(phrases["start"].to_numpy(), window_counts)
    run_bounds = run_offsets(rows, is_repeat)
    is_first = ~is_repeat[run_bounds[:-1]]
    run_starts = run_bounds[:-1][is_first]
    run_lengths = np.diff(run_bounds)[is_first]
    return pa.record_batch(
        [
            phrases["doc_id"].take(rows[run_starts]),
            pack_pair(starts[run_starts], run_lengths),
        ],
        ["doc_id", "range"],
    )
