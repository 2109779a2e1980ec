"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

TF-IDF down-weights boilerplate and emphasizes rare wording. The steps are:

1. Compute each shingle's document frequency over the whole corpus. Identical texts are shingled once, but every
   copy is counted.
2. Collapse the shingles unique to a text into one element. This preserves all similarities and allows pruning
   texts with too much unique content to match anything.
3. Sketch the remaining texts with consistent weighted sampling, and assign one representative of each group of
   exact duplicates to locality-sensitive hashing (LSH) buckets by band.
4. Compute exact similarities within each bucket. Members of a large bucket are first compared with its leader and
   their own block. They are compared with other clusters only if they pass a prefix filter on their rarest
   shingles, and then once across all buckets with the same leader.
5. Cluster the matching pairs into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillroll.llm.components import connected_components, local_connected_components
from tillroll.llm.groups import (
    block_count,
    assign_block,
    collapse_exact_duplicates,
    replicate_to_tiles,
    map_groups,
    find_candidate_buckets,
)
from tillroll.llm.kernels.hashing import GOLDEN_RATIO_64, mix64, string_hashes
from tillroll.llm.kernels.ragged import (
    from_arrow_lists,
    lengths_to_offsets,
    element_row_indices,
    pack_pair,
    batch_ranges,
    ranges,
    row_sums,
    run_offsets,
    to_arrow_lists,
    unpack,
)
from tillroll.llm.kernels.texts import SYMBOL, split_words
from tillroll.llm.kernels.weighted_sets import (
    consistent_weighted_samples,
    pairwise_weighted_jaccard,
)
from tillroll.llm.postings import UNCOUNTED, count_hot_keys, find_shared_postings
from tillroll.llm.rows import (
    attach,
    has_duplicate_keys,
    deduplicate_by_key,
    unused_column_name,
    sanitized_text,
)
from tillroll.workspace import PersistFn, materialize, temporary_tables

# Target load per block. A document adds one unit of load per _SHINGLES_PER_LOAD shingles, rounded up.
BLOCK_LOAD = 128
_SHINGLES_PER_LOAD = 1024
# Blocks that are compared pairwise are larger by this factor, which reduces shuffle replication by the same factor.
_PAIRED_BLOCK_FACTOR = 4

# Broadcast up to this many IDs of duplicate texts to avoid shuffling the texts.
MAX_BROADCAST_COPIES = 1_000_000

_LOAD_AT_ONCE = 16
_SHINGLES_AT_ONCE = 2**15
_BYTES_PER_WORD = 7
# Floating-point tolerance for weight sums, so that a pair exactly at the threshold still matches.
_ROUNDING = 1e-12
# The prefix filter's bounds use long cumulative sums, so they need a much larger tolerance.
_BOUND_MARGIN = 1 - 1e-6
_VECTOR_SCHEMA = "id bigint, keys array<bigint>, weights array<double>, counts array<bigint>, buckets array<bigint>, load bigint"
_PREFIX_SCHEMA = "id bigint, class_id bigint, key bigint, total double, reach double"


@dataclass(frozen=True)
class WeightedMinHash:
    """MinHash settings. Documents match if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    Words are lowercased runs of non-whitespace characters, and a text shorter than a shingle forms a single shingle.
    In n documents, a shingle with term frequency tf and document frequency df weighs tf * (1 + ln((1 + n) / (1 + df))).
    With the default bands, the false negative rate is 1 in 4,500 at a similarity of 0.8, and 1 in 26 million at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 16
    samples_per_band: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "Expected a threshold above 0 and up to 1, and positive counts."
            )


def with_duplicate_clusters(
    docs: DataFrame, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the row's cluster, and ``kept``, whether that is the row's own ID.

    Texts that are null or have no words never match. Rows with a null ``doc_id`` are kept and get a null ``class_id``.
    Rows that share an ID are treated as one document, represented by the maximum text, and all get its cluster.
    """
    class_id = coalesce("class_id", col("doc_id").cast("bigint"))
    clustered = attach(docs, find_duplicates(docs, settings), "doc_id")
    return clustered.withColumns(
        {"class_id": class_id, "kept": class_id.eqNullSafe(col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return the unmodified row with the smallest ``doc_id`` in each cluster, plus all rows with a null ID.

    If several rows share an ID, one row with the maximum text is retained.
    """
    retained = docs.join(find_duplicates(docs, settings), "doc_id", "left_anti").to(
        docs.schema
    )
    if not has_duplicate_keys(docs, "doc_id"):
        return retained
    row_col = unused_column_name(docs)
    max_row = max_by(struct("*"), struct(sanitized_text(), to_json(struct("*")))).alias(
        row_col
    )
    deduplicated = (
        retained.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(max_row)
        .select(f"{row_col}.*")
    )
    return deduplicated.union(retained.where(col("doc_id").isNull()))


def find_duplicates(
    docs: DataFrame, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the smallest ID in each cluster."""
    texts = deduplicate_by_key(docs, "doc_id", sanitized_text())
    with temporary_tables(docs.sparkSession) as persist:
        distinct_texts, duplicate_texts = _deduplicate_exact_texts(texts, persist)
        shingle_fn = partial(count_shingles, settings.shingle_words)
        postings = persist(
            find_shared_postings(
                distinct_texts, shingle_fn, _BYTES_PER_WORD, weighted=True
            )
        )
        sketch_fn = partial(
            _compute_sketches, settings, texts.count(), count_hot_keys(postings)
        )
        vectors = persist(postings.mapInArrow(sketch_fn, _VECTOR_SCHEMA))
        representatives, duplicates = collapse_exact_duplicates(
            vectors, ["keys", "weights"], persist
        )
        roots = persist(
            _propagate_roots(
                duplicates,
                _cluster_candidates(
                    representatives, vectors, settings.threshold, persist
                ),
            )
        )
        return materialize(
            roots.union(_propagate_roots(duplicate_texts, roots)).toDF(
                "doc_id", "class_id"
            )
        )


def count_shingles(
    size: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and packed (text's shingle count, term frequency) per distinct shingle of each text."""
    words, offsets = split_words(column, SYMBOL)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
    starts = lengths_to_offsets(word_counts + size)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[ranges(starts[:-1], word_counts)] = string_hashes(words)
    hashes = padded_hashes
    for shift in range(1, size):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded_hashes[shift:]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    rows = element_row_indices(shingle_counts)
    keys = hashes[ranges(starts[:-1], shingle_counts)]
    for shingles in np.split(keys, lengths_to_offsets(shingle_counts)[1:-1]):
        shingles.sort()
    runs = run_offsets(rows, keys)
    return (
        rows[runs[:-1]],
        keys[runs[:-1]],
        pack_pair(shingle_counts[rows[runs[:-1]]], np.diff(runs)),
    )


def _deduplicate_exact_texts(
    texts: DataFrame, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Return the first row of each text with its ``copies`` count, and the ``id`` and ``original`` of the duplicates.

    Texts without a letter or digit are all retained, because they may have no words and then must not match.
    """
    eligible = texts.where(col("text").rlike(r"[\p{L}\p{N}]")).withColumnRenamed(
        "doc_id", "id"
    )
    duplicates = persist(
        collapse_exact_duplicates(eligible, ["text"], persist)[1].where(
            col("copies") > 1
        )
    )
    can_broadcast = duplicates.count() <= MAX_BROADCAST_COPIES
    lookup = duplicates.withColumnRenamed("id", "doc_id").hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    representatives = texts.join(lookup, "doc_id", "left").where(
        coalesce("original", "doc_id") == col("doc_id")
    )
    distinct = representatives.select(
        "doc_id", "text", coalesce("copies", lit(1)).alias("copies")
    )
    return distinct if can_broadcast else persist(distinct), duplicates.where(
        col("id") != col("original")
    )


def _propagate_roots(duplicates: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``id`` to the ``root`` of its ``original``, dropping rows that are their own root."""
    joined = duplicates.join(
        roots.withColumnRenamed("id", "original"), "original", "left"
    )
    return joined.select("id", coalesce("root", "original").alias("root")).where(
        col("id") != col("root")
    )


def _compute_sketches(
    settings: WeightedMinHash,
    documents: int,
    hot_counts: pd.Series,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert shared postings to weighted sets, each with one LSH bucket per band of its sketch."""
    num_samples = settings.bands * settings.samples_per_band
    for batch in batches:
        for start, stop in batch_ranges(
            from_arrow_lists(batch["keys"])[1], _SHINGLES_AT_ONCE
        ):
            chunk = batch[start:stop]
            ids, keys, weights, counts, offsets = _build_weighted_sets(
                chunk, settings.threshold, documents, hot_counts
            )
            if len(ids):
                samples = mix64(
                    pack_pair(
                        np.arange(num_samples),
                        consistent_weighted_samples(
                            keys, weights, offsets, num_samples, settings.seed
                        ),
                    )
                )
                buckets = (
                    samples.reshape(-1, settings.samples_per_band)
                    .sum(axis=1)
                    .view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "id": ids,
                        "keys": to_arrow_lists(keys, offsets),
                        "weights": to_arrow_lists(weights, offsets),
                        "counts": to_arrow_lists(counts, offsets),
                        "buckets": to_arrow_lists(
                            buckets, np.arange(len(ids) + 1) * settings.bands
                        ),
                        "load": -(-np.diff(offsets) // _SHINGLES_PER_LOAD),
                    }
                )


def _build_weighted_sets(
    postings: pa.RecordBatch, threshold: float, documents: int, hot_counts: pd.Series
) -> tuple[np.ndarray, ...]:
    """Return the IDs, sorted keys, weights, counts and offsets of documents with enough shared weight to match."""

    def compute_idf(doc_freq: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + documents) / (1 + doc_freq))

    ids, (keys, offsets) = postings["doc_id"].to_numpy(), from_arrow_lists(
        postings["keys"]
    )
    shingle_counts, term_freq = unpack(from_arrow_lists(postings["values"])[0])
    doc_freq = from_arrow_lists(postings["counts"])[0].copy()
    doc_freq[doc_freq == UNCOUNTED] = hot_counts.loc[keys[doc_freq == UNCOUNTED]]
    weights = term_freq * compute_idf(doc_freq)
    shared_weight = row_sums(weights, offsets)
    unique_weight = (
        shingle_counts[offsets[:-1]] - row_sums(term_freq, offsets)
    ) * compute_idf(postings["copies"].to_numpy())
    is_candidate = (
        shared_weight / (shared_weight + unique_weight) >= threshold - _ROUNDING
    )

    rows = np.append(element_row_indices(np.diff(offsets)), np.arange(len(ids)))
    keys = np.append(keys, mix64(ids).view(np.int64))
    weights = np.append(weights, unique_weight)
    counts = np.append(doc_freq, np.zeros_like(ids))
    selected = np.flatnonzero(is_candidate[rows] & (weights > 0))
    selected = selected[np.argsort(keys[selected])]
    selected = selected[
        np.argsort(rows[selected].astype(np.min_scalar_type(len(ids))), kind="stable")
    ]
    return (
        ids[is_candidate],
        keys[selected],
        weights[selected],
        counts[selected],
        run_offsets(rows[selected]),
    )


def _cluster_candidates(
    representatives: DataFrame, vectors: DataFrame, threshold: float, persist: PersistFn
) -> DataFrame:
    """Cluster ``representatives`` into ``id`` and ``root`` rows, equivalent to comparing all pairs in each bucket."""

    def find_edges(tiles: DataFrame, *extra_columns: str) -> DataFrame:
        compare_fn = partial(_compare, threshold)
        sets = vectors.select("id", "keys", "weights", "load", *extra_columns)
        return persist(
            map_groups(
                tiles.join(sets, "id"),
                "tile",
                compare_fn,
                "id bigint, root bigint",
                _LOAD_AT_ONCE,
            )
        )

    entries = persist(representatives.select("id", "load", "buckets")).select(
        "id", "load", explode("buckets").alias("bucket")
    )
    members = persist(find_candidate_buckets(entries, persist))
    num_blocks = block_count(col("total_load"), BLOCK_LOAD)
    # Small buckets with the same leader overlap heavily, so they share a tile.
    tile = xxhash64(
        "leader", when(num_blocks > 1, col("bucket")), assign_block(num_blocks)
    ).alias("tile")
    with_leader = members.select(
        tile, explode(array("id", "leader")).alias("id")
    ).distinct()
    roots = connected_components(find_edges(with_leader.hint("shuffle_hash")), persist)

    large_buckets = (
        members.where(num_blocks > 1)
        .select("leader", "id", "load")
        .distinct()
        .join(roots, "id", "left")
    )
    large_buckets = persist(
        large_buckets.select(
            "leader", "id", "load", coalesce("root", "id").alias("class_id")
        )
    )
    if large_buckets.isEmpty():
        return roots
    clustered = (
        large_buckets.select("id", "class_id")
        .distinct()
        .join(vectors.select("id", "keys", "weights", "counts"), "id")
    )
    candidates = persist(
        large_buckets.join(_apply_prefix_filter(clustered, threshold, persist), "id")
    )
    tiles = persist(_build_cross_cluster_tiles(candidates, persist))
    if tiles.isEmpty():
        return roots
    return connected_components(
        roots.unionByName(find_edges(tiles, "buckets")), persist
    )


def _apply_prefix_filter(
    sets: DataFrame, threshold: float, persist: PersistFn
) -> DataFrame:
    """Return the ``id`` of each set that could match one with a different ``class_id``, without generating pairs.

    Uses positional prefix filtering (Xiao et al., WWW 2008). If two sets match, their rarest common key is in both
    prefixes (see :func:`_extract_prefixes`), and at that key each set's ``total`` is at most the other's ``reach``.
    """
    prefixes = persist(
        sets.mapInArrow(
            partial(_extract_prefixes, threshold * _BOUND_MARGIN), _PREFIX_SCHEMA
        )
    )
    key_stats = prefixes.groupBy("key").agg(
        F.min("total").alias("least_total"),
        F.max("reach").alias("widest_reach"),
        (F.min("class_id") < F.max("class_id")).alias("spans_classes"),
    )
    within_bounds = (col("least_total") <= col("reach")) & (
        col("total") <= col("widest_reach")
    )
    return (
        prefixes.join(persist(key_stats.where("spans_classes")), "key")
        .where(within_bounds)
        .select("id")
        .distinct()
    )


def _extract_prefixes(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix: its keys, rarest first, while the remaining weight can still meet the threshold.

    ``reach`` is the maximum ``total`` weight that a matching set can have if it shares no rarer key.
    """
    for batch in batches:
        for start, stop in batch_ranges(
            from_arrow_lists(batch["keys"])[1], _SHINGLES_AT_ONCE
        ):
            chunk = batch[start:stop]
            keys, offsets = from_arrow_lists(chunk["keys"])
            rows = element_row_indices(np.diff(offsets))
            order = np.lexsort([keys, from_arrow_lists(chunk["counts"])[0], rows])
            keys = keys[order]
            weights = from_arrow_lists(chunk["weights"])[0][order]
            cumulative = np.append(0, np.cumsum(weights))
            total = row_sums(weights, offsets)[rows]
            remaining = cumulative[offsets[1:]][rows] - cumulative[:-1]
            max_match_weight, in_prefix = (
                remaining + remaining / threshold - total,
                remaining >= threshold * total,
            )
            id_columns = {
                name: chunk[name].take(rows[in_prefix]) for name in ("id", "class_id")
            }
            yield pa.record_batch(
                {
                    **id_columns,
                    "key": keys[in_prefix],
                    "total": total[in_prefix],
                    "reach": max_match_weight[in_prefix],
                }
            )


def _build_cross_cluster_tiles(members: DataFrame, persist: PersistFn) -> DataFrame:
    """Return ``tile`` and ``id`` rows so that any two ``members`` with one leader but different clusters share a tile."""
    cluster_loads = members.groupBy("leader", "class_id").agg(
        F.sum("load").alias("load")
    )
    leader_loads = cluster_loads.groupBy("leader").agg(
        max_by("class_id", "load").alias("main_class"),
        F.max("load").alias("main_load"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
    )
    candidates = members.join(
        persist(leader_loads.where(col("outside_load") > 0)), "leader"
    ).withColumnRenamed("leader", "bucket")
    block_size = BLOCK_LOAD * _PAIRED_BLOCK_FACTOR
    outside_blocks = block_count(col("outside_load"), block_size)
    main_blocks = block_count(col("main_load"), block_size)
    # Blocks outside the main cluster come first and pair with all blocks; main blocks pair only with outside blocks.
    is_outside = col("class_id") != col("main_class")
    block = when(is_outside, assign_block(outside_blocks)).otherwise(
        outside_blocks + assign_block(main_blocks)
    )
    return replicate_to_tiles(
        candidates,
        block,
        when(is_outside, outside_blocks + main_blocks).otherwise(outside_blocks),
    ).select("tile", "id")


def _compare(threshold: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Link each document in a batch of tiles to the smallest ID in its connected component within its tile.

    If ``rows`` has a ``buckets`` column, only pairs that share a bucket can match.
    """
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    tile = rows["tile"].to_numpy()
    is_candidate_pair = tile[:, None] == tile
    if "buckets" in rows.column_names:
        bands = from_arrow_lists(rows["buckets"])[0].reshape(len(ids), -1).T.copy()
        is_candidate_pair &= reduce(
            np.logical_or, (band[:, None] == band for band in bands)
        )
    is_similar = (
        pairwise_weighted_jaccard(
            from_arrow_lists(rows["keys"])[0], *from_arrow_lists(rows["weights"])
        )
        >= threshold - _ROUNDING
    )
    roots = ids[
        local_connected_components(
            len(ids), *np.nonzero(np.triu(is_similar & is_candidate_pair))
        )
    ]
    return pa.record_batch([ids[roots < ids], roots[roots < ids]], ["id", "root"])
