"""Tests for the neural network's numerics, distributed training and prediction jobs."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests import scoring
from tillroll.plans.labels import contiguous_folds
from tillroll.plans.steps import models
from tillroll.sources.tables import read_train_lines

SIZES = (3, 5, 4, 3)


@pytest.fixture(scope="module")
def points():
    """Return features, labels and folds for 300 synthetic points in three clusters; the last three have no fold."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 300)
    features = (3 * np.eye(3)[labels] + rng.normal(size=(300, 3))).astype(np.float32)
    return (
        features,
        labels,
        [index % 3 if index < 297 else None for index in range(300)],
    )


def make_examples_df(spark, features, labels, folds):
    rows = zip(range(len(labels)), features.tolist(), labels.tolist(), folds)
    return spark.createDataFrame(
        rows, "visit_id bigint, features array<double>, label int, fold int"
    )


def basket_size(visit):
    return (
        "small"
        if visit["line_count"] <= 2
        else "large" if visit["line_count"] >= 10 else None
    )


@pytest.mark.parametrize(
    "job", [models.perceptron_predictions, models.network_predictions]
)
def test_network_jobs_distinguish_small_and_large_baskets(spark, medium_dir, job):
    scoring.assert_learned_group_distributions(
        job(spark, medium_dir).collect(), medium_dir, basket_size
    )
