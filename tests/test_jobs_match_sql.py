"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import sys

import pytest

from tests.comparing import assert_matches_sql
from tests.handmade import EDGE_CASE_TABLES, write_tables
from tillroll.cli import find_jobs
from tillroll.operators.encoding import MAX_VOCABULARY_SIZE

JOBS = find_jobs()
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
LEARNING_JOBS = [
    "impute_test_modes",
    "visit_department_features",
    "whole_basket_features",
    "visit_fineline_vectors",
    "feature_moments",
    "standardized_features",
    "department_model_matrix",
    "contiguous_folds",
    "train_test_drift",
    "class_share_benchmark",
]


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_generated_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), SQL_BY_JOB[name], small_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, like_a_cluster, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), SQL_BY_JOB[name], awkward_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), SQL_BY_JOB[name], empty_dir)


@pytest.mark.parametrize("train_rows", [0, 1])
@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_matches_sql_with_zero_or_one_training_row(spark, tmp_path, name, train_rows):
    data_dir = write_tables(
        tmp_path,
        train_lines=EDGE_CASE_TABLES["train_lines"][:train_rows],
        test_lines=EDGE_CASE_TABLES["test_lines"],
    )
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)


def test_prediction_validation_supports_more_models_than_vocabulary_limit(
    spark, tmp_path
):
    valid_probs = [1.0] + [0.0] * 37
    rows = [
        (model % 2, f"model {model}", 0, valid_probs if model % 3 else None)
        for model in range(MAX_VOCABULARY_SIZE + 1)
    ]
    data_dir = write_tables(tmp_path, past_predictions=rows + rows[:5])
    name = "prediction_validation"
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)
