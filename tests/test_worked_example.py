"""Check jobs against hand-computed results for 14 synthetic receipt lines."""

from __future__ import annotations

import math

import pytest

from tests.comparing import assert_same_rows
from tests.handmade import write_tables
from tillroll.plans import features, labels
from tillroll.plans.steps import counts, visits

TRAIN = [
    (1, 999, 5, "Friday", 101, -1, "BANK", 1000),
    (2, 30, 7, "Monday", 102, 1, "GROCERY", 55),
    (3, 30, 7, "Monday", 103, 2, "PHARMACY OTC", 45),
    (4, 30, 7, "Monday", 102, 1, "GROCERY", 55),
    (5, 4, 8, "Sunday", None, 1, "PHARMACY RX", None),
    (6, 4, 8, "Sunday", 104, 3, "HEALTH", 45),
    (7, 4, 8, "Sunday", 105, 1, "GROCERY", 55),
    (8, 40, 9, "Tuesday", None, 1, None, None),
    (9, 30, 10, "Thursday", 106, 9, "PHARMACY RX", 0),
]
TEST = [
    (1, 1, "Saturday", 102, 1, "GROCERY", 55),
    (2, 1, "Saturday", 106, 1, "PHARMACY RX", 0),
    (3, 2, "Wednesday", None, 2, None, None),
    (4, 3, "Friday", 107, 1, "NEW DEPT., UNSEEN", 7777),
    (5, 3, "Friday", 102, 1, "GROCERY", 55),
]
ALL_DEPARTMENTS = ["BANK", "GROCERY", "HEALTH", "PHARMACY OTC", "PHARMACY RX"]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), train_lines=TRAIN, test_lines=TEST
    )


def test_visit_features_use_first_clean_line_and_count_null_fineline_as_zero(
    spark, example
):
    expected = [
        ("train", 5, 999, -1, 1, 1, 1.0),
        ("train", 7, 30, 1, 0, 3, 8 / 3),
        ("train", 8, 4, 3, 1, 2, 2.5),
        ("train", 10, 30, 9, 0, 1, 1.0),
        ("test", 1, None, 1, 1, 2, 2.0),
        ("test", 2, None, 2, 0, 1, 2.0),
        ("test", 3, None, 1, 1, 2, 1.5),
    ]
    assert_same_rows(features.visit_features(spark, example).collect(), expected)


def test_first_department_one_hot_encoding_uses_train_vocabulary(
    spark, example, tmp_path
):
    features_df = features.visit_department_features(spark, example, str(tmp_path))
    test_df = features_df.filter("split = 'test'").select(
        "visit_id", "mean_fineline_freq", "departments"
    )
    assert_same_rows(
        test_df.collect(),
        [(1, 2.0, [0, 1, 0, 0]), (2, 3.0, [0, 1, 0, 0]), (3, 2.0, [0, 0, 0, 0])],
    )
    expected_vocabulary = ["BANK", "GROCERY", "HEALTH", "PHARMACY RX"]
    assert (
        features_df.schema["departments"].metadata["vocabulary"] == expected_vocabulary
    )
    vocabulary_df = spark.read.parquet(str(tmp_path / "vocabulary")).orderBy("position")
    assert [row.department for row in vocabulary_df.collect()] == expected_vocabulary


def test_whole_basket_features_use_train_frequencies(spark, example):
    baskets_df = features.whole_basket_features(spark, example)
    test_df = baskets_df.filter("split = 'test'").select(
        "visit_id", "scan_sum", "mean_fineline_freq", "departments"
    )
    expected = [
        (1, 2, 2.0, [0, 1, 0, 0, 1]),
        (2, 2, 3.0, [0, 1, 0, 0, 0]),
        (3, 2, 1.5, [0, 1, 0, 0, 0]),
    ]
    assert_same_rows(test_df.collect(), expected)
    assert baskets_df.schema["departments"].metadata["vocabulary"] == ALL_DEPARTMENTS


def test_fineline_vocabulary_maps_to_sparse_vector_indices(spark, example, tmp_path):
    vectors_df = features.visit_fineline_vectors(spark, example, str(tmp_path))
    assert vectors_df.filter("visit_id = 7").select(
        "indices", "counts", "unknown_lines"
    ).first() == ([1, 2], [1, 2], 0)
    assert dict(spark.read.parquet(str(tmp_path / "vocabulary")).collect()) == {
        0: 0,
        45: 1,
        55: 2,
        1000: 3,
    }


def test_label_dictionary_excludes_classes_without_complete_lines(spark, example):
    expected = [(4, 0, 1, 0.25), (30, 1, 2, 0.5), (999, 2, 1, 0.25)]
    assert_same_rows(labels.label_dictionary(spark, example).collect(), expected)


def test_contiguous_folds_assign_null_fold_to_remainder(spark, example):
    expected = [(5, 0, 0), (7, 1, 1), (8, 2, 2), (10, 3, None)]
    assert_same_rows(labels.contiguous_folds(spark, example).collect(), expected)


def test_feature_moments_use_sample_standard_deviation(spark, example):
    moments_df = features.feature_moments(spark, example).filter(
        "feature IN ('scan_count', 'BANK')"
    )
    expected = [
        ("base", "scan_count", 3.0, math.sqrt(56 / 3)),
        ("department", "BANK", 0.25, 0.5),
    ]
    assert_same_rows(moments_df.collect(), expected)


def test_profiling_statistics(spark, example):
    assert counts.product_count(spark, example).first().n == 7
    assert counts.train_modes(spark, example).first() == (55, "GROCERY")
    assert dict(counts.pharmacy_departments(spark, example).collect()) == {
        "PHARMACY RX": 2,
        "PHARMACY OTC": 1,
    }
    assert dict(counts.quantity_histogram(spark, example).collect()) == {
        -1: 1,
        1: 5,
        2: 1,
        3: 1,
    }
    assert counts.lines_per_trip_type(spark, example).collect() == [
        (30, 4),
        (4, 3),
        (40, 1),
        (999, 1),
    ]


def test_pivoted_train_and_test_schemas_match(spark, example):
    train_df = visits.department_columns(spark, example)
    test_df = visits.aligned_test_columns(spark, example)
    assert [
        field.metadata["comment"] for field in train_df.schema[1:]
    ] == ALL_DEPARTMENTS
    assert test_df.dtypes == train_df.dtypes
    assert_same_rows(
        train_df.collect(),
        [
            (5, 1, 0, 0, 0, 0),
            (7, 0, 2, 0, 1, 0),
            (8, 0, 1, 1, 0, 0),
            (10, 0, 0, 0, 0, 1),
        ],
    )
    assert_same_rows(
        test_df.collect(), [(1, 0, 1, 0, 0, 1), (2, 0, 0, 0, 0, 0), (3, 0, 1, 0, 0, 0)]
    )


def test_features_and_department_columns_are_joined_on_visit_id(spark, example):
    joined_df = visits.features_with_department_columns(spark, example)
    assert joined_df.count() == 4
    assert joined_df.filter("visit_id = 8").first() == (
        8,
        4,
        3,
        1,
        2,
        2.5,
        0,
        1,
        1,
        0,
        0,
    )
