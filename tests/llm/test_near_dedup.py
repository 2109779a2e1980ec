"""Test weighted MinHash deduplication against brute-force pairwise similarity."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    replace_words,
)
from tillroll.llm import jobs, near_dedup, postings
from tillroll.llm.components import connected_components
from tillroll.llm.kernels import weighted_sets
from tillroll.llm.kernels.weighted_sets import (
    consistent_weighted_samples,
    pairwise_weighted_jaccard,
)
from tillroll.llm.near_dedup import with_duplicate_clusters
from tillroll.operators.bounded import create_small_dataframe
from tillroll.workspace import materialize


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    totals = {
        doc_id: sum(n * idf[shingle] for shingle, n in counts.items())
        for doc_id, counts in shingles.items()
    }

    def is_near_duplicate(a: int, b: int) -> bool:
        common = shingles[a].keys() & shingles[b].keys()
        overlap = sum(
            min(shingles[a][shingle], shingles[b][shingle]) * idf[shingle]
            for shingle in common
        )
        return overlap > 0 and overlap / (totals[a] + totals[b] - overlap) >= 0.8

    return reference_connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_near_duplicate(*pair))
    )


def to_sparse_sets(dense: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, keys = np.nonzero(dense)
    return keys, dense[rows, keys], np.searchsorted(rows, np.arange(len(dense) + 1))


def test_pairwise_weighted_jaccard_matches_definition():
    dense = np.random.default_rng(0).integers(4, size=(12, 30)) * np.linspace(1, 5, 30)
    expected = np.minimum(dense[:, None], dense).sum(axis=2) / np.maximum(
        dense[:, None], dense
    ).sum(axis=2)
    assert pairwise_weighted_jaccard(*to_sparse_sets(dense)) == pytest.approx(
        expected - np.eye(12)
    )


@pytest.mark.parametrize("change", [0.1, 0.5, 2.0])
def test_sample_collision_rate_approximates_weighted_jaccard(change):
    rng = np.random.default_rng(0)
    weights = rng.uniform(1, 20, 40)
    dense = np.stack([weights, np.maximum(weights * rng.normal(1, change, 40), 0)])
    left, right = consistent_weighted_samples(
        *to_sparse_sets(dense), count=4000, seed=0
    )
    assert (left == right).mean() == pytest.approx(
        dense.min(axis=0).sum() / dense.max(axis=0).sum(), abs=0.025
    )


@pytest.mark.parametrize("likely_bid", [0.0, 0.5, 4.0])
def test_candidate_pruning_does_not_change_samples(monkeypatch, likely_bid):
    rng = np.random.default_rng(0)
    sets = to_sparse_sets(np.tril(rng.lognormal(2, 2, (300, 300))))
    monkeypatch.setattr(weighted_sets, "LIKELY_BID", math.inf)
    unpruned_samples = consistent_weighted_samples(*sets, count=64, seed=0)
    monkeypatch.setattr(weighted_sets, "LIKELY_BID", likely_bid)
    assert np.array_equal(
        consistent_weighted_samples(*sets, count=64, seed=0), unpruned_samples
    )


def test_connected_components_merges_long_chains(spark):
    ids = random.Random(0).sample(range(-50, 50), 30)
    edges = [pair for i, pair in enumerate(zip(ids, ids[1:])) if i != 17]
    edges_df = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in edges * 2], "id bigint, root bigint"
    )
    expected = {
        node: root
        for node, root in reference_connected_components(ids, edges).items()
        if node != root
    }
    assert sorted(
        map(tuple, connected_components(edges_df, materialize).collect())
    ) == sorted(expected.items())


def test_clusters_match_brute_force_on_generated_documents(
    spark, small_dir, small_texts
):
    expected = brute_force_clusters(small_texts)
    assert len(set(expected.values())) < len(set(small_texts.values()))
    result = sorted(map(tuple, jobs.near_duplicates(spark, small_dir).collect()))
    assert result == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_large_buckets_and_hot_shingles_do_not_drop_matches(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 2)
    monkeypatch.setattr(postings, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(postings, "SHARD_POSTINGS", 600)
    base = prose("base", 200)
    variants = [
        replace_words(base, f"family{n}", *range(10 + 6 * n, 200, 60)) for n in range(5)
    ]
    texts = {
        n: replace_words(variants[n % 5], f"own{n}", *range(199 - n // 10, 200))
        for n in range(40)
    }
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) == 5
    result = with_duplicate_clusters(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.class_id for row in result} == expected


@pytest.mark.parametrize("broadcast_copies", [0, 1_000])
def test_exact_duplicates_are_shingled_once_but_all_count_toward_idf(
    spark, monkeypatch, broadcast_copies
):
    shingled_count = spark.sparkContext.accumulator(0)
    count_shingles = near_dedup.count_shingles

    def count_shingles_spy(size, column):
        shingled_count.add(len(column))
        return count_shingles(size, column)

    monkeypatch.setattr(near_dedup, "count_shingles", count_shingles_spy)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_COPIES", broadcast_copies)
    monkeypatch.setattr(postings, "SAMPLE_ONE_IN", 2**40)
    rare = prose("rare", 80)
    common = prose("common", 80)
    edited = [replace_words(text, "new", 50) for text in (rare, common)]
    texts = dict(
        enumerate([*edited, *[rare] * 2, *[common] * 30, *[prose("alone", 50)] * 3])
    )
    expected = brute_force_clusters(texts)
    assert sorted(set(expected.values())) == [0, 1, 4, 34]
    result = with_duplicate_clusters(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.class_id for row in result} == expected
    assert shingled_count.value == len(set(texts.values()))


@pytest.fixture
def compared_sets(spark, monkeypatch):
    """Reduce the block size and return an accumulator that counts the sets sent for comparison."""
    compared_count = spark.sparkContext.accumulator(0)
    compare = near_dedup._compare

    def compare_spy(threshold, rows):
        compared_count.add(len(rows))
        return compare(threshold, rows)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 2)
    return compared_count


def test_templated_pages_avoid_all_pairs_comparison(spark, compared_sets):
    pages = [f"{prose('template', 200)} {prose(n, 8)}" for n in range(75)]
    texts = dict(enumerate([*pages, *(f"{page} again" for page in pages)]))
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) == len(pages)
    result = with_duplicate_clusters(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.class_id for row in result} == expected
    assert compared_sets.value < 20 * len(texts)


def test_variants_with_shared_edits_are_compared_once_across_bands(
    spark, compared_sets
):
    rng, base = random.Random(0), prose("base", 200)
    edits = [rng.sample(range(5, 200, 7), rng.randint(1, 4)) for _ in range(150)]
    texts = dict(
        enumerate(
            [base, *(replace_words(base, "new", *positions) for positions in edits)]
        )
    )
    expected = brute_force_clusters(texts)
    assert 1 < len(set(expected.values())) < len(texts) / 2
    result = with_duplicate_clusters(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.class_id for row in result} == expected
    assert compared_sets.value < 50 * len(texts)


def test_pairwise_weighted_jaccard_combines_rare_and_common_keys(monkeypatch):
    monkeypatch.setattr(weighted_sets, "_MATRIX_CELLS", 100)
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 4, size=(80, 60))
        * (rng.random((80, 60)) < np.geomspace(0.01, 1, 60))
        * 1.5
    )
    expected = np.minimum(dense[:, None], dense).sum(axis=2) / np.maximum(
        dense[:, None], dense
    ).sum(axis=2)
    assert pairwise_weighted_jaccard(*to_sparse_sets(dense)) == pytest.approx(
        expected - np.eye(80)
    )


def test_edge_case_rows(spark):
    text, long_text = prose(1, 300), prose(2, 60_000)
    rows = [
        (-5, text),
        (1, text.upper()),
        (2, replace_words(text, "new", 150)),
        (3, None),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    rows += [
        (7, "two words"),
        (8, "two  words"),
        (9, "words two"),
        (10, long_text),
        (11, replace_words(long_text, "new", 59_000)),
    ]
    rows += [(None, text), (12, text), (12, text), (12, "a lesser text")]
    result = with_duplicate_clusters(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_columns_preserved(result, "class_id", "kept")
    duplicate_of = {1: -5, 2: -5, 8: 7, 11: 10, 12: -5}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows
    ]
    assert Counter((row.doc_id, row.class_id, row.kept) for row in result) == Counter(
        expected
    )


def test_empty_input(spark):
    assert with_duplicate_clusters(documents(spark, [])).collect() == []
