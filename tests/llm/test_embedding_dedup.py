"""Tests for LSH-based embedding deduplication, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    reference_connected_components,
    with_conflicting_columns,
)
from tillroll.llm import embedding_dedup, jobs
from tillroll.llm.embedding_dedup import PStableHasher, with_embedding_duplicates
from tillroll.operators.bounded import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("table_size", [100, 10**6])
def test_finds_pairs_at_threshold_regardless_of_table_size(table_size):
    rng = np.random.default_rng(0)
    lengths = np.full(1000, 64)
    hasher = PStableHasher.design(table_size, 64, threshold=0.95, recall=0.99, seed=0)
    vectors = l2_normalize(rng.standard_normal((1000, 64)))
    similar_buckets, orthogonal_buckets = (
        hasher.buckets(rotate_to_cosine(vectors, cosine, rng), lengths)
        for cosine in (0.95, 0)
    )
    assert (hasher.buckets(vectors, lengths) == similar_buckets).any(
        axis=1
    ).mean() > 0.98
    assert (
        hasher.buckets(vectors, lengths) == orthogonal_buckets
    ).mean() < 0.2 / table_size


def test_split_hasher_produces_same_buckets_as_full_hasher():
    hasher = PStableHasher.design(10**6, 64, threshold=0.95, recall=0.99, seed=0)
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((50, 64)))
    lengths = np.full(50, 64)
    partial_buckets = [
        sub_hasher.buckets(vectors, lengths) for sub_hasher in hasher.in_parts(64)
    ]
    assert (
        len(partial_buckets) > 1
        and max(buckets.shape[1] for buckets in partial_buckets) <= 64
    )
    assert np.array_equal(np.hstack(partial_buckets), hasher.buckets(vectors, lengths))


def test_high_dimensional_vectors_use_more_hash_tables_to_reduce_shuffle():
    low_dim_hasher, high_dim_hasher = (
        PStableHasher.design(10**6, dim, threshold=0.95, recall=0.99, seed=0)
        for dim in (32, 1024)
    )
    assert low_dim_hasher.tables < high_dim_hasher.tables


@pytest.mark.parametrize("tables_per_pass", [16, 64])
def test_link_counts_and_components_match_brute_force(
    spark, tmp_path, monkeypatch, like_a_cluster, tables_per_pass
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(embedding_dedup, "TABLES_PER_PASS", tables_per_pass)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((60, 64)))
    neighbors = rotate_to_cosine(base_vectors[:30], 0.965, rng)
    dense_cluster = rotate_to_cosine(
        np.repeat(base_vectors[-1:], 80, axis=0), 0.99, rng
    )
    groups = [
        base_vectors,
        neighbors,
        rotate_to_cosine(neighbors[:15], 0.965, rng),
        rotate_to_cosine(base_vectors[30:50], 0.9499, rng),
        dense_cluster,
        dense_cluster[:9],
        neighbors[:4],
    ]
    vectors = rng.permutation(np.concatenate(groups) * 7).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )

    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        sorted(map(tuple, jobs.embedding_duplicates(spark, str(tmp_path)).collect()))
        == expected
    )


def test_handles_edge_cases(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2),
        (-1, [1.0, 2.0]),
        (20, [1e-30, 2e-30]),
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(None, [1.0, 2.0]), (23, [1.0, 2.0]), (23, [1.0, 2.0]), (23, [-5.0, 0.0])]
    result = with_embedding_duplicates(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    ).collect()
    assert_columns_preserved(result, "n_links", "kept")
    expected = [
        (
            (vec_id, 3, -1, vec_id == -1)
            if vec_id in (-1, 20, 21, 23)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, _ in rows
    ]
    assert Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        with_embedding_duplicates(create_small_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
