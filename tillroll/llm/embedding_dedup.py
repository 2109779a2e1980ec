"""Near-duplicate detection for embeddings using p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table quantises a few
Gaussian projections of a vector, so similar vectors are likely to share a bucket in at least one table. Exact cosine
similarities are then computed per tile. A tile emits match counts and one edge per vector rather than all its pairs.

Larger datasets need more hash tables. These are processed in passes, so disk usage per vector stays constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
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
from tillroll.llm.kernels.hashing import mix64
from tillroll.llm.kernels.ragged import from_arrow_lists, element_row_indices, ranges
from tillroll.llm.postings import shuffle_postings
from tillroll.llm.rows import attach, deduplicate_by_key
from tillroll.workspace import PersistFn, materialize, temporary_tables

BLOCK_VECTORS = 512
TABLES_PER_PASS = 64

# Quantisation cell width, as a multiple of the Euclidean distance at the similarity threshold.
_CELL_WIDTH = 4.0
# Shuffle bytes per hash table entry and per vector component.
_ENTRY_BYTES = 10
_COMPONENT_BYTES = 4
# Hash bits in a bucket ID. The table index occupies the higher bits, so bucket IDs sort by table.
_BUCKET_BITS = 51
_MAX_TABLES = 2 ** (63 - _BUCKET_BITS)
_HASHED_AT_ONCE = 512
_COMPARED_AT_ONCE = 128


@dataclass(frozen=True)
class PStableHasher:
    """A set of ``tables`` hash functions, each quantising projections onto random ``directions`` into unit cells."""

    tables: int
    directions: np.ndarray
    shifts: np.ndarray
    first_table: int = 0

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> PStableHasher:
        """Build a hasher with enough tables for ``recall`` and the projection count that minimizes shuffle bytes.

        More projections require more tables. Fewer cause more collisions between unrelated vectors, which must
        then be shuffled for comparison.
        """
        width = _CELL_WIDTH * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_CELL_WIDTH)
        p_far = _collision_probability(width / math.sqrt(2))
        candidates, num_projections = [], 1
        while (
            num_tables := math.ceil(
                math.log1p(-recall) / math.log1p(-(p_near**num_projections))
            )
        ) <= _MAX_TABLES:
            expected_collisions = num_vectors * p_far**num_projections
            candidates.append(
                (
                    num_tables
                    * (
                        _ENTRY_BYTES
                        + expected_collisions * dimensions * _COMPONENT_BYTES
                    ),
                    num_tables,
                    num_projections,
                )
            )
            num_projections += 1
        _, num_tables, num_projections = min(candidates)
        rng = np.random.default_rng(seed)
        directions = _quantize(
            rng.standard_normal((dimensions, num_tables * num_projections)) / width
        )
        return cls(
            num_tables, directions, _quantize(rng.random(num_tables * num_projections))
        )

    def buckets(self, unit_vectors: np.ndarray, dimensions: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in each table. Vectors of different ``dimensions`` get different buckets."""
        cells = np.floor(
            _quantize(unit_vectors) @ self.directions[: unit_vectors.shape[1]]
            + self.shifts
        ).astype(np.int64)
        cells = cells.reshape(
            len(unit_vectors), self.tables, len(self.shifts) // self.tables
        )
        hashes = mix64(
            cells @ mix64(np.arange(cells.shape[2])).view(np.int64)
            + dimensions[:, None]
        )
        table_indices = self.first_table + np.arange(self.tables)
        return table_indices << _BUCKET_BITS | (hashes >> 64 - _BUCKET_BITS).view(
            np.int64
        )

    def postings(
        self, embeddings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, bucket and table index of every hash table entry for ``embeddings``."""
        batches = (
            embeddings.slice(start, _HASHED_AT_ONCE)
            for start in range(0, len(embeddings), _HASHED_AT_ONCE)
        )
        buckets = np.concatenate(
            [self.buckets(*_normalize_embeddings(batch)) for batch in batches]
        ).ravel()
        return (
            np.arange(len(embeddings)).repeat(self.tables),
            buckets,
            buckets >> _BUCKET_BITS,
        )

    def in_parts(self, max_tables: int) -> Iterator[PStableHasher]:
        """Split the tables evenly into hashers of at most ``max_tables`` consecutive tables each."""
        num_projections = len(self.shifts) // self.tables
        for table_indices in np.array_split(
            np.arange(self.tables), math.ceil(self.tables / max_tables)
        ):
            projection_slice = slice(
                table_indices[0] * num_projections,
                (table_indices[-1] + 1) * num_projections,
            )
            yield PStableHasher(
                len(table_indices),
                self.directions[:, projection_slice],
                self.shifts[projection_slice],
                self.first_table + int(table_indices[0]),
            )


def with_embedding_duplicates(
    vectors_df: DataFrame, threshold: float = 0.95, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Cluster rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    Adds ``n_links`` (the number of other vectors matched directly), ``component_id`` (the smallest ``vec_id`` in
    the connected component) and ``kept`` (whether that is the row's own ID). There are no false positives. A pair
    exactly at the threshold is found with probability ``recall`` regardless of dataset size, and more similar
    pairs almost always.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match, nor do vectors
    of different dimensions. Rows with a null ``vec_id`` are kept, with no matches and a null component. Rows with
    the same ID are treated as one vector, represented by their maximum embedding, and all get its result.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = deduplicate_by_key(
        vectors_df, "vec_id", col("embedding")
    ).withColumnRenamed("vec_id", "id")
    valid_df = valid_df.filter(is_finite & exists(embedding, lambda value: value != 0))
    with temporary_tables(vectors_df.sparkSession) as persist:
        num_vectors, dimensions = valid_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        hasher = PStableHasher.design(
            num_vectors,
            dimensions or 1,
            _validate_fraction(threshold),
            _validate_fraction(recall),
            seed,
        )
        unique_df, id_mapping_df = collapse_exact_duplicates(
            valid_df, ["embedding"], persist
        )
        unique_df = persist(unique_df)
        pass_dfs = [
            _run_lsh_pass(unique_df, pass_hasher, hasher, threshold, persist)
            for pass_hasher in hasher.in_parts(TABLES_PER_PASS)
        ]
        matches_df = reduce(DataFrame.unionByName, pass_dfs)

        roots_df = connected_components(
            matches_df.filter(col("id") > col("root")).select("id", "root"), persist
        )
        match_counts_df = (
            matches_df.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(roots_df, "id", "left")
        )
        results_df = id_mapping_df.join(
            persist(match_counts_df).withColumnRenamed("id", "original"),
            "original",
            "left",
        ).select(
            col("id").alias("vec_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "original").alias("component_id"),
        )
        results_df = materialize(results_df.filter(col("n_links") > 0))
    component_id = coalesce("component_id", col("vec_id").cast("bigint"))
    return attach(vectors_df, results_df, "vec_id").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }
    )


def _run_lsh_pass(
    unique_df: DataFrame,
    pass_hasher: PStableHasher,
    full_hasher: PStableHasher,
    threshold: float,
    persist: PersistFn,
) -> DataFrame:
    """Run :func:`_compare` on the hash tables of ``pass_hasher``. Only the result remains on disk afterwards."""
    contents_df = unique_df.select(
        col("id").alias("doc_id"), col("embedding").alias("content")
    )
    bucket = shiftleft("values", _BUCKET_BITS).bitwiseOR(
        shiftrightunsigned("keys", 64 - _BUCKET_BITS)
    )
    load = lit(1).alias("load")
    num_blocks = block_count(col("total_load"), BLOCK_VECTORS)
    with temporary_tables(unique_df.sparkSession) as persist_for_pass:
        postings_df = persist_for_pass(
            shuffle_postings(
                contents_df,
                pass_hasher.postings,
                unique_df.count() * pass_hasher.tables,
            )
        )
        entries_df = postings_df.select(
            col("doc_id").alias("id"), inline(arrays_zip("keys", "values"))
        )
        members_df = find_candidate_buckets(
            entries_df.select("id", bucket.alias("bucket"), load), persist_for_pass
        )
        tiles_df = replicate_to_tiles(
            members_df, assign_block(num_blocks), num_blocks
        ).join(unique_df.select("*", load), "id")
        compare = partial(_compare, full_hasher, threshold)
        matches_df = map_groups(
            tiles_df,
            "tile",
            compare,
            "id bigint, root bigint, links bigint",
            _COMPARED_AT_ONCE,
        )
        return persist(
            matches_df.groupBy("id", "root").agg(F.sum("links").alias("links"))
        )


def _compare(
    hasher: PStableHasher, threshold: float, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Compare vectors within each tile and return each matched vector's smallest connected ID and match count there.

    A pair can collide in many hash tables but is counted only in the first.
    """
    rows = rows.sort_by("id")
    ids, tile, block, partner, copies = (
        rows[name].to_numpy() for name in ("id", "tile", "block", "partner", "copies")
    )
    unit_vectors, dimensions = _normalize_embeddings(rows["embedding"])
    is_match = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (tile[:, None] == tile)
        & (partner[:, None] == block)
    )
    is_match = np.triu(is_match & (dimensions[:, None] == dimensions), 1)
    matched = np.flatnonzero(is_match.any(axis=0) | is_match.any(axis=1))
    ids = ids[matched]
    copies = copies[matched]
    table_indices = rows["bucket"].to_numpy()[matched] >> _BUCKET_BITS
    left, right = np.nonzero(is_match[matched][:, matched])
    roots = local_connected_components(len(matched), left, right)
    for earlier_table, buckets in enumerate(
        hasher.buckets(unit_vectors[matched], dimensions[matched]).T[
            : table_indices.max(initial=0)
        ]
    ):
        is_first_collision = (buckets[left] != buckets[right]) | (
            table_indices[left] <= earlier_table
        )
        left = left[is_first_collision]
        right = right[is_first_collision]
        if not len(left):
            break
    match_counts = np.bincount(left, copies[right], len(matched)) + np.bincount(
        right, copies[left], len(matched)
    )
    return pa.record_batch(
        [ids, ids[roots], match_counts.astype(np.int64)], ["id", "root", "links"]
    )


def _normalize_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors, zero-padded to a common width, and their original dimensions."""
    values, offsets = from_arrow_lists(embeddings)
    dimensions = np.diff(offsets)
    matrix = np.zeros((len(dimensions), dimensions.max()))
    matrix[element_row_indices(dimensions), ranges(0, dimensions)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products are exact and cell assignment is deterministic across tasks."""
    return np.round(values * 2**18) / 2**18


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given the ratio of cell width to distance."""
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _validate_fraction(value: float) -> float:
    if not 0 < value < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    return value
