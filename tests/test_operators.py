"""Check operators against brute-force results, focusing on code paths used only for large tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.comparing import assert_same_rows
from tests.handmade import LONG_MAX, LONG_MIN
from tillroll.functions.arrays import one_hot
from tillroll.functions.scalars import recode
from tillroll.operators import joins, metrics, ordering, selection, splits
from tillroll.operators.bounded import RowLimitExceededError, collect_with_limit
from tillroll.operators.encoding import Vocabulary, index_values
from tillroll.operators.overlap import count_co_occurrences
from tillroll.operators.scaling import fit_moments, standardize

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 45,000 rows: a third with hot key 7, a third with a null key, and the rest spread over 1,000 keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(45_000).withColumn("key", key)


def test_lookup_join_is_correct_above_broadcast_limit(spark, skewed):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    lookup = joins.Lookup.of(lookup_df, "key", max_rows=10)
    assert not lookup.is_small
    expected = [
        (row_id, key, key * 2 if key is not None and key < 500 else None)
        for row_id, key in skewed.collect()
    ]
    assert_same_rows(
        lookup.attach(skewed).select("id", "key", "twice").collect(), expected
    )


def test_group_count_spreads_hot_key_across_partitions(skewed):
    df = skewed.dropna()
    rows = (
        joins.with_group_count(df, "key", "id", "size")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    group_sizes = Counter(row.key for row in df.collect())
    assert len(rows) == group_sizes.total()
    assert all(row.size == group_sizes[row.key] for row in rows)
    assert (
        max(Counter(row.task for row in rows if row.key == 7).values()) < group_sizes[7]
    )


def test_row_index_follows_sort_order_across_range_partitions(spark):
    keys = random.Random(0).sample(range(-(10**12), 10**12), 2_000) + [
        LONG_MIN,
        LONG_MAX,
    ]
    indexed_df = ordering.with_row_index(
        spark.createDataFrame([(key,) for key in keys], "key bigint"), ["key"]
    )
    assert dict(indexed_df.collect()) == {
        key: position for position, key in enumerate(sorted(keys))
    }


def test_stratified_folds_split_majority_class_spanning_range_partitions(spark):
    rows = [
        (visit_id, 40 if visit_id % 10 else visit_id % 70) for visit_id in range(1_000)
    ] + [(5_000, 999)]
    folds_df = splits.with_stratified_folds(
        spark.createDataFrame(rows, "visit_id bigint, trip_type int")
    )
    class_sizes = Counter(trip_type for _, trip_type in rows)
    seen = Counter()
    expected = []
    for visit_id, trip_type in rows:
        expected.append(
            (
                visit_id,
                trip_type,
                seen[trip_type],
                seen[trip_type] * 3 // class_sizes[trip_type],
            )
        )
        seen[trip_type] += 1
    assert_same_rows(folds_df.collect(), expected)


@pytest.mark.parametrize("k", [1, 4, 150, 290, 403])
def test_kth_smallest_is_exact_with_ties(spark, k):
    rng = random.Random(1)
    values = (
        [rng.randint(LONG_MIN, LONG_MAX) for _ in range(200)]
        + [5] * 100
        + [*range(101), LONG_MIN, LONG_MAX]
    )
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert (
        ordering.kth_smallest(df, col("value"), k, max_sorted_rows=3)
        == sorted(values)[k - 1]
    )


def held_out(visits_df, **options) -> set[int]:
    return {
        row.visit_id
        for row in splits.with_holdout(visits_df, **options)
        .filter("in_holdout")
        .collect()
    }


@pytest.mark.parametrize("size", [0, 1, 5, 6, 15, 1_001])
def test_holdout_size_is_one_fifth_rounded_up(spark, size):
    assert len(held_out(spark.range(size).toDF("visit_id"))) == math.ceil(size / 5)


def test_holdout_size_is_exact_above_sort_limit(spark):
    assert (
        splits.with_holdout(spark.range(1_000_003).toDF("visit_id"))
        .filter("in_holdout")
        .count()
        == 200_001
    )


def test_holdout_is_deterministic_per_seed_and_uniform_over_ids(spark):
    visits_df = spark.range(20_000).toDF("visit_id")
    holdout_ids = held_out(visits_df)
    assert holdout_ids == held_out(visits_df.repartition(3).orderBy(desc("visit_id")))
    assert holdout_ids != held_out(visits_df, seed=1)
    assert all(
        0.16 < count / 2_000 < 0.24
        for count in Counter(visit_id // 2_000 for visit_id in holdout_ids).values()
    )


def test_index_values_is_consistent_above_and_below_broadcast_limit(spark):
    df = spark.createDataFrame(
        [(value % 50 * 3,) for value in range(200)] + [(None,)], "code int"
    )
    expected = {value * 3: value for value in range(50)}
    for max_rows in (10, 1_000):
        assert (
            dict(index_values(df, "code", "position", max_rows).table.collect())
            == expected
        )


def test_co_occurrence_counts_span_multiple_bitmask_words(spark):
    rng = random.Random(2)
    baskets = {key: rng.sample(range(140), rng.randint(1, 6)) for key in range(300)} | {
        300: list(range(140))
    }
    rows = [(key, member) for key, members in baskets.items() for member in members * 2]
    df = spark.createDataFrame(rows, "key int, member int")
    member_counts = Counter(
        member for members in baskets.values() for member in members
    )
    pair_counts = Counter(
        pair
        for members in baskets.values()
        for pair in combinations(sorted(members), 2)
    )
    expected = [
        (a, b, count, member_counts[a], member_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
    ]
    assert_same_rows(
        count_co_occurrences(df, "key", Vocabulary.fit(df, "member")).collect(),
        expected,
    )


def test_constant_float_column_standardizes_to_zero(spark):
    df = spark.range(1_000, numPartitions=7).withColumn("x", when(col("id") >= 0, 0.1))
    assert standardize(df, fit_moments(df, ["x"])).select("x").distinct().collect() == [
        (0.0,)
    ]


def test_one_hot_returns_zeros_for_null_or_out_of_range_index(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (-1,), (None,)], "position int")
    actual = dict(df.select("position", one_hot(col("position"), 3, "int")).collect())
    assert actual == {
        0: [1, 0, 0],
        2: [0, 0, 1],
        3: [0, 0, 0],
        -1: [0, 0, 0],
        None: [0, 0, 0],
    }


def test_recode_can_swap_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "code int")
    assert dict(df.select("code", recode(col("code"), {1: 2, 2: 1})).collect()) == {
        1: 2,
        2: 1,
        3: 3,
        None: None,
    }


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(5), 5, "rows")) == 5
    with pytest.raises(RowLimitExceededError):
        collect_with_limit(spark.range(6), 5, "rows")


def test_column_helpers_treat_names_literally_and_reject_invalid_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["id", "a.b", "c`d"])
    assert selection.select_columns(df, ["c`d", "a.b"]).first() == (3, 2)
    assert selection.rename_columns(df, {"id": "a.b", "a.b": "id"}).columns == [
        "a.b",
        "id",
        "c`d",
    ]
    assert [
        part.columns for part in selection.split_features_label(df, "absent", "id")
    ] == [df.columns, ["id"]]
    with pytest.raises(KeyError):
        selection.drop_columns(df, ["misspelt"])
    with pytest.raises(ValueError):
        selection.rename_columns(df, {"id": "a.b"})


def test_best_trial_uses_min_fold_accuracy_and_breaks_ties_by_earliest_trial(spark):
    fold_scores = [
        (1, 0.9),
        (1, 0.9),
        (1, 0.3),
        (2, 0.5),
        (2, 0.5),
        (2, None),
        (3, 0.5),
        (3, 0.7),
        (4, None),
    ]
    scores_df = metrics.min_fold_accuracy(
        spark.createDataFrame(fold_scores, "trial int, accuracy double")
    )
    assert dict(scores_df.collect()) == {1: 0.3, 2: 0.5, 3: 0.5, 4: None}
    assert metrics.get_best_trial(scores_df).collect() == [(2, 0.5)]


def test_training_history_yields_mean_and_per_fold_learning_curves(spark):
    rows = [(0, 1, 2.0, 0.1, 2.5, 0.25), (1, 1, 3.0, 0.2, 3.5, 0.75)]
    history_df = spark.createDataFrame(rows, ["fold", "epoch", *metrics.CURVE_METRICS])
    assert metrics.mean_epoch_curve(history_df).collect() == [(1, 0.5)]
    expected = [
        (1, "loss", 3.0),
        (1, "accuracy", 0.2),
        (1, "val_loss", 3.5),
        (1, "val_accuracy", 0.75),
    ]
    assert_same_rows(metrics.learning_curves(history_df, 1).collect(), expected)
