"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in a corpus.

Texts and items are normalized to lowercase alphanumeric words separated by single spaces, then compared as UTF-8
bytes. The items are indexed in blocks of bounded size. Each block's index is shipped to the tasks, which scan the
documents against it, so no document text is shuffled. :mod:`tillroll.llm.kernels.cgk` generates candidate match
positions, which are then verified by exact edit distance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from tillroll.llm.kernels.cgk import WalkIndex, substring_edit_distance, window_sizes
from tillroll.llm.kernels.texts import TextBuffer, iter_batch_slices, split_words
from tillroll.llm.rows import sanitized_text
from tillroll.operators.bounded import create_small_dataframe
from tillroll.workspace import materialize

log = logging.getLogger(__name__)

# Items shorter than this after normalization are skipped, as they would match by chance throughout a corpus.
MIN_ITEM_BYTES = 20
MAX_WALKS = 16

_MAX_WINDOW_SIZE = 1024
_BATCH_BYTES = 2**18
_RECALL_TRIALS = 400
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, edit_distance bigint, item_bytes bigint"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    An item has leaked if a text contains it with at most ``max_edit_share`` edits per byte of the item.

    Exact matches are always found. Random walks are added until the target ``recall`` is reached on perturbed copies
    of the items with ``trial_edit_share`` random edits per byte. Recall is lower for copies with more edits.

    The documents are scanned once per ``block_bytes`` of items. Each walk's index uses about 250 times
    ``block_bytes`` of memory.
    """

    max_edit_share: float = 0.15
    trial_edit_share: float = 0.05
    recall: float = 0.9
    block_bytes: int = 2**19
    seed: int = 0


@dataclass(frozen=True)
class ItemIndex:
    """A block of normalized benchmark items and the random walk indexes used to search for them."""

    item_ids: list[int | None]
    items: TextBuffer
    max_edits: np.ndarray
    walks: tuple[WalkIndex, ...] = ()

    @classmethod
    def build(
        cls, item_ids: list[int | None], items: TextBuffer, config: LeakSearchConfig
    ) -> ItemIndex:
        """Index ``items``, adding random walks until the target recall is reached."""
        index = cls(
            item_ids, items, (items.lengths * config.max_edit_share).astype(int)
        )
        rng = np.random.default_rng(config.seed)
        sample_indices = rng.integers(len(items), size=_RECALL_TRIALS)
        trial_texts = TextBuffer.of(
            pa.array(
                [
                    _make_perturbed_copy(items[i], config.trial_edit_share, rng)
                    for i in sample_indices
                ]
            )
        )
        missed = set(enumerate(sample_indices.tolist()))
        for _ in range(MAX_WALKS):
            walk = WalkIndex.build(
                items, window_sizes(items.lengths, _MAX_WINDOW_SIZE), rng
            )
            index = replace(index, walks=(*index.walks, walk))
            missed -= replace(index, walks=(walk,)).candidates(trial_texts).keys()
            if 1 - len(missed) / _RECALL_TRIALS >= config.recall:
                log.info(
                    "%d walks miss %d of %d trial copies",
                    len(index.walks),
                    len(missed),
                    _RECALL_TRIALS,
                )
                return index
        raise ValueError(f"{MAX_WALKS} walks don't reach the recall of {config}.")

    def candidates(self, texts: TextBuffer) -> dict[tuple[int, int], list[int]]:
        """Map each colliding (text index, item index) pair to the item's sorted candidate start positions."""
        hits = [hit for walk in self.walks for hit in walk.collisions(texts)]
        starts, item_starts = map(np.concatenate, zip(*hits))
        row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        item_indices = np.searchsorted(self.items.offsets, item_starts, "right") - 1
        positions = (
            starts
            - texts.offsets[row_indices]
            - (item_starts - self.items.offsets[item_indices])
        )
        positions_by_pair: dict[tuple[int, int], list[int]] = {}
        for row, item, position in sorted(
            set(zip(row_indices.tolist(), item_indices.tolist(), positions.tolist()))
        ):
            positions_by_pair.setdefault((row, item), []).append(position)
        return positions_by_pair

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, item index and edit distance of each leak found in ``column``."""
        texts = normalize_texts(column)
        for (row, item), positions in self.candidates(texts).items():
            text = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            max_edits = int(self.max_edits[item])
            distance = _min_edit_distance(self.items[item], text, positions, max_edits)
            if distance <= max_edits:
                yield row, item, distance

    def report(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply :meth:`leaks` to batches of documents and yield the matches as record batches."""
        for batch in batches:
            doc_ids, item_lengths = batch["doc_id"].to_pylist(), self.items.lengths
            leaks = [
                (
                    doc_ids[row_offset + row],
                    self.item_ids[item],
                    distance,
                    item_lengths[item],
                )
                for row_offset, texts in iter_batch_slices(batch["text"], _BATCH_BYTES)
                for row, item, distance in self.leaks(texts)
            ]
            if leaks:
                columns = [pa.array(column, pa.int64()) for column in zip(*leaks)]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "edit_distance", "item_bytes"]
                )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) that has leaked into it.

    The output columns are ``doc_id``, ``item_id``, ``edit_distance`` (the minimum found) and ``item_bytes``.

    Null or empty texts never match, nor do items that are null or shorter than ``MIN_ITEM_BYTES``. Documents are
    checked row by row, so duplicate rows produce duplicate matches, and null IDs are passed through. Benchmark
    rows are deduplicated. The result is empty if either input is empty.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), sanitized_text())
    leak_dfs = [
        materialize(texts_df.mapInArrow(index.report, _LEAK_SCHEMA))
        for index in build_item_indexes(benchmark_df, config)
    ]
    return reduce(
        DataFrame.unionByName,
        leak_dfs or [create_small_dataframe(docs_df.sparkSession, [], _LEAK_SCHEMA)],
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows of ``docs_df`` in which :func:`find_leaks` finds a match, leaving the rest unchanged."""
    digest = xxhash64(sanitized_text())
    contaminated_df = (
        find_leaks(docs_df.select(digest.alias("doc_id"), "text"), benchmark_df, config)
        .select("doc_id")
        .distinct()
    )
    return docs_df.join(
        contaminated_df, digest == contaminated_df["doc_id"], "left_anti"
    )


def build_item_indexes(
    benchmark_df: DataFrame, config: LeakSearchConfig
) -> Iterator[ItemIndex]:
    """Yield an index per benchmark block of about ``config.block_bytes``, collecting one block at a time."""
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / config.block_bytes
    )
    for block in range(num_blocks):
        block_table = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        block_table = block_table.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        texts = normalize_texts(block_table["text"].combine_chunks())
        # Exclude the trailing space that normalization adds after the last word.
        valid_indices = np.flatnonzero(texts.lengths - 1 >= MIN_ITEM_BYTES)
        if len(valid_indices):
            trimmed = texts.excerpts(
                texts.offsets[valid_indices], texts.lengths[valid_indices] - 1
            )
            yield ItemIndex.build(
                block_table["item_id"].take(valid_indices).to_pylist(), trimmed, config
            )


def normalize_texts(column: pa.Array) -> TextBuffer:
    """Normalize each text to lowercase words, each followed by a space."""
    words, offsets = split_words(column)
    return TextBuffer(words.data, words.offsets[offsets])


def _min_edit_distance(
    item: bytes, text: np.ndarray, positions: list[int], margin: int
) -> int:
    """Return the minimum edit distance from ``item`` to a substring within ``margin`` bytes of a candidate match."""
    regions: list[list[int]] = []
    for position in positions:
        if not regions or position - margin > regions[-1][1]:
            regions.append([max(position - margin, 0), 0])
        regions[-1][1] = position + len(item) + margin
    return min(
        substring_edit_distance(item, text[start:end].tobytes())
        for start, end in regions
    )


def _make_perturbed_copy(
    item: bytes, edit_rate: float, rng: np.random.Generator
) -> bytes:
    """Apply random insertions, deletions and substitutions to ``item``, then pad it with its own shuffled bytes."""
    perturbed = bytearray(item)
    for _ in range(round(len(item) * edit_rate)):
        edit_pos = rng.integers(len(perturbed) + 1)
        source_pos = rng.integers(len(item))
        num_deleted, num_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        perturbed[edit_pos : edit_pos + num_deleted] = item[
            source_pos : source_pos + num_inserted
        ]
    padding = rng.permutation(np.frombuffer(item, np.uint8)).tobytes()
    return padding[: rng.integers(len(padding))] + perturbed + padding
