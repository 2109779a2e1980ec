"""Tests for blending stored predictions and writing submissions from a template."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import connect
from tests.handmade import vector, write_tables
from tillroll.operators.bounded import create_small_dataframe
from tillroll.plans.blending import blend_predictions
from tillroll.plans.evaluation import VALIDATED_PREDICTIONS_CTE
from tillroll.plans.submission import write_submission


def read_csv_rows(csv_dir) -> list[str]:
    """Return the header followed by the data rows of all CSV files, in file name order."""
    parts = [path.read_text().splitlines() for path in sorted(csv_dir.glob("*.csv"))]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_blend_weights_minimize_log_loss(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(blend_predictions(spark, data_dir, str(tmp_path)).collect())
    with connect(data_dir) as connection:
        predictions = connection.sql(
            f"WITH {VALIDATED_PREDICTIONS_CTE} FROM judged"
        ).fetchall()
    valid_probs = {
        (visit, model): probs
        for visit, model, _, probs, _, error in predictions
        if error is None
    }
    visits = sorted({row[0] for row in predictions})
    models = sorted({row[1] for row in predictions})
    labels = [
        min(
            (row[2] for row in predictions if row[0] == visit and row[2] in range(38)),
            default=None,
        )
        for visit in visits
    ]
    valid_counts = [
        sum((visit, model) in valid_probs for model in models) for visit in visits
    ]
    assert [row[:3] for row in rows] == list(zip(visits, valid_counts, labels))

    [weights] = {tuple(row.weights) for row in rows}
    vectors = np.array(
        [
            [valid_probs.get((visit, model), [1 / 38] * 38) for model in models]
            for visit in visits
        ]
    )
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    np.testing.assert_allclose(
        [row.probability for row in rows], weights @ vectors, atol=1e-12
    )
    assert [row.predicted_label for row in rows] == [
        np.argmax(row.probability) for row in rows
    ]

    true_class_probs = np.array(
        [probs[:, label] for probs, label in zip(vectors, labels) if label is not None]
    )
    best_weights = np.full(len(models), 1 / len(models))
    for _ in range(5_000):
        best_weights *= (
            true_class_probs
            / np.maximum(true_class_probs @ best_weights, 1e-15)[:, None]
        ).sum(axis=0)
        best_weights /= best_weights.sum()
    loss, min_loss = (
        -np.log(np.maximum(true_class_probs @ w, 1e-15)).mean()
        for w in (weights, best_weights)
    )
    assert loss <= min_loss + 1e-4
    report = spark.read.csv(
        str(tmp_path / "weights"), header=True, inferSchema=True
    ).collect()
    assert [row.blend_log_loss for row in report] == pytest.approx([loss] * len(models))
    assert len(read_csv_rows(tmp_path / "predictions")) == 1 + len(visits)


def test_blend_uses_equal_weights_without_labels(spark, empty_dir, tmp_path):
    data_dir = write_tables(
        tmp_path,
        past_predictions=[(1, "a", None, vector(p3=1.0)), (1, "b", 38, vector(p2=1.0))],
    )
    assert blend_predictions(spark, data_dir).collect() == [
        (1, 2, None, [0.5, 0.5], vector(p2=0.5, p3=0.5), 2)
    ]
    assert blend_predictions(spark, empty_dir).collect() == []


def test_submission_matches_template_rows_and_columns(spark, like_a_cluster, tmp_path):
    scores_df = create_small_dataframe(
        spark,
        [(1, [0.5, 0.3, 0.2]), (2, [1.0, 0.0, 0.0])],
        "visit_id long, probability array<double>",
    )
    schema = (
        "line_no long, visit_id long, trip_type_9 int, trip_type_4 int, trip_type_3 int"
    )
    template_df = create_small_dataframe(
        spark, [(7, 1, 0, 0, 0), (1, 1, 0, 0, 0), (3, 50, 0, 0, 0)], schema
    )
    submission_df = write_submission(
        scores_df, [3, 5, 9], template_df, [0.1, 0.2, 0.7], str(tmp_path)
    )
    assert sorted(row[:3] for row in submission_df.collect()) == [
        (1, 1, True),
        (3, 50, False),
        (7, 1, True),
    ]
    header = "visit_id,trip_type_9,trip_type_4,trip_type_3"
    assert read_csv_rows(tmp_path / "submission") == [
        header,
        "1,0.2,0.0,0.5",
        "50,0.7,0.0,0.1",
        "1,0.2,0.0,0.5",
    ]
    assert read_csv_rows(tmp_path / "unlisted_visits") == ["visit_id", "2"]
    assert read_csv_rows(tmp_path / "unlisted_trip_types") == ["trip_type", "5"]
