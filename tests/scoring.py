"""Shared assertions and metrics for predicted class probabilities."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from tests.comparing import connect
from tillroll.plans import shared_sql


def query_expected_visits(data_dir: str, split: str) -> dict[int, dict]:
    """Return each visit's trip type, base features and first department, keyed by visit ID."""
    with connect(data_dir) as conn:
        result = conn.sql(
            f"WITH {shared_sql.MODE_FILLED_CTE}, {shared_sql.VISITS_CTE} FROM visits WHERE split = '{split}'"
        )
        visits = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return {visit["visit_id"]: visit for visit in visits}


def class_shares(data_dir: str) -> dict[int, float]:
    """Return the fraction of training visits per trip type, ordered by ascending class code."""
    counts = Counter(
        visit["trip_type"]
        for visit in query_expected_visits(data_dir, "train").values()
    )
    return {code: counts[code] / counts.total() for code in sorted(counts)}


def assert_valid_predictions(rows, visit_ids, class_codes) -> None:
    """Assert that each visit has one row, its probabilities sum to 1, and its prediction is the argmax class."""
    class_codes = list(class_codes)
    assert sorted(row.visit_id for row in rows) == sorted(visit_ids)
    probabilities = np.array([row.probability for row in rows])
    assert probabilities.shape[1] == len(class_codes)
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    assert [row.predicted_trip_type for row in rows] == [
        class_codes[label] for label in probabilities.argmax(axis=1)
    ]


def assert_learned_group_distributions(rows, data_dir: str, group_key) -> None:
    """Assert that mean test probabilities fit the largest training groups' class distributions better than the priors."""
    priors = class_shares(data_dir)
    test_visits = query_expected_visits(data_dir, "test")
    assert_valid_predictions(rows, test_visits, priors)
    train_counts = defaultdict(Counter)
    predicted = defaultdict(list)
    for visit in query_expected_visits(data_dir, "train").values():
        train_counts[group_key(visit)][visit["trip_type"]] += 1
    for row in rows:
        predicted[group_key(test_visits[row.visit_id])].append(row.probability)
    model_error = baseline_error = 0.0
    for group in sorted(
        set(train_counts) - {None}, key=lambda group: -train_counts[group].total()
    )[:10]:
        group_distribution = np.array(
            [train_counts[group][code] / train_counts[group].total() for code in priors]
        )
        model_error += np.abs(
            np.mean(predicted[group], axis=0) - group_distribution
        ).sum()
        baseline_error += np.abs(
            np.array(list(priors.values())) - group_distribution
        ).sum()
    assert model_error <= 0.75 * baseline_error


def accuracy(rows) -> float:
    """Return the fraction of rows whose predicted trip type matches the label."""
    return sum(row.predicted_trip_type == row.trip_type for row in rows) / len(rows)


def log_loss(rows, class_codes) -> float:
    """Return the mean negative log probability of the true trip type."""
    class_codes = list(class_codes)
    return -sum(
        math.log(max(row.probability[class_codes.index(row.trip_type)], 1e-15))
        for row in rows
    ) / len(rows)
