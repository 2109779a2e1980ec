"""Tests for the random forest jobs: accuracy on unseen visits, model persistence and staged execution."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.ml import classification
from pyspark.sql.functions import array, col, lit, raise_error, when

from tests import scoring
from tests.handmade import write_tables
from tillroll.models import forest as forest_module
from tillroll.models.examples import cached, cached_vectors, with_mllib_probability
from tillroll.models.forest import ForestConfig
from tillroll.models.validation import cached_folds, cross_validate
from tillroll.plans import comparison, labels
from tillroll.plans.restartable import StagedForestJob, csv_to_predictions_restartable
from tillroll.plans.steps import models
from tillroll.sources import receipts, tables

SMALL_FOREST = ForestConfig(trees=8, max_depth=4)


@pytest.mark.parametrize(("label", "expected"), [(1, [0.0, 1.0, 0.0, 0.0]), (0, [1.0])])
def test_classes_missing_from_training_data_get_zero_probability(
    spark, label, expected
):
    rows = [(visit_id, label, [float(visit_id)]) for visit_id in range(20)]
    examples = spark.createDataFrame(
        rows, "visit_id bigint, label int, features array<double>"
    )
    assert (
        SMALL_FOREST.fit(examples, len(expected))
        .transform(examples)
        .first()
        .probability
        == expected
    )


def test_trees_respect_min_split_and_min_leaf(spark, tmp_path):
    rows = [
        (visit_id, visit_id * 7919 % 3, [float(visit_id % 31), float(visit_id % 17)])
        for visit_id in range(400)
    ]
    examples = spark.createDataFrame(
        rows, "visit_id bigint, label int, features array<double>"
    )
    model = ForestConfig(trees=3, max_depth=500, min_split=10, min_leaf=2).fit(
        examples, 3
    )
    model.save(str(tmp_path / "forest"))
    nodes = (
        spark.read.parquet(str(tmp_path / "forest/data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    assert {node.treeID for node in nodes} == {0, 1, 2}
    assert min(node.rawCount for node in nodes if node.leftChild >= 0) == 10
    assert min(node.rawCount for node in nodes) == 2


def test_forest_trained_on_all_visits_learns_department_distributions(
    spark, medium_dir, forest_fits
):
    rows = models.forest_probabilities(spark, medium_dir).collect()
    scoring.assert_learned_group_distributions(
        rows, medium_dir, lambda visit: visit["department"]
    )
    assert forest_fits == [
        (
            ForestConfig(trees=100, max_depth=10),
            set(scoring.query_expected_visits(medium_dir, "train")),
        )
    ]


def test_staged_job_learns_department_distributions(spark, large_dir, tmp_path):
    rows = csv_to_predictions_restartable(spark, large_dir, str(tmp_path)).collect()
    train_df, test_df = receipts.build_line_tables(
        StagedForestJob(spark, large_dir, str(tmp_path)).lines()
    )
    data_dir = write_tables(
        tmp_path / "lines", train_lines=train_df.collect(), test_lines=test_df.collect()
    )
    scoring.assert_learned_group_distributions(
        rows, data_dir, lambda visit: visit["department"]
    )


def test_models_with_department_features_outperform_baselines(spark, medium_dir):
    rows = sorted(
        comparison.model_comparison(spark, medium_dir).collect(),
        key=lambda row: row.loss_rank,
    )
    visit_count = len(scoring.query_expected_visits(medium_dir, "train"))
    assert [row.model_name for row in rows[2:]] == ["baseline_mlp", "class_shares"]
    assert [row.log_loss for row in rows] == sorted(row.log_loss for row in rows)
    assert min(row.accuracy for row in rows[:2]) > rows[2].accuracy > rows[3].accuracy
    holdout_size = math.ceil(visit_count / 5)
    assert {(row.fit_visits, row.holdout_visits) for row in rows} == {
        (visit_count - holdout_size, holdout_size)
    }


def get_stage_mtimes(output_dir, stage):
    return {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob(f"stages/*/{stage}/**/*")
        if path.is_file()
    }


def test_restart_reuses_completed_stages_and_reruns_failed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def failing_fit(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ForestConfig, "fit", failing_fit)
        csv_to_predictions_restartable(spark, small_dir, str(tmp_path), SMALL_FOREST)
    completed_mtimes = get_stage_mtimes(tmp_path, "lines"), get_stage_mtimes(
        tmp_path, "features"
    )
    assert all(completed_mtimes) and not get_stage_mtimes(tmp_path, "model")

    resumed_rows = csv_to_predictions_restartable(
        spark, small_dir, str(tmp_path), SMALL_FOREST
    ).collect()
    assert completed_mtimes == (
        get_stage_mtimes(tmp_path, "lines"),
        get_stage_mtimes(tmp_path, "features"),
    )
    assert sorted(resumed_rows) == sorted(
        csv_to_predictions_restartable(spark, small_dir, forest=SMALL_FOREST).collect()
    )


def test_first_line_of_multi_file_visit_follows_file_name_order(
    spark, awkward_dir, tmp_path
):
    raw_lines = [
        ("train_b.csv", 2, "2,1,Monday,1,5,LATER,1"),
        ("train_B.csv", 9, "1,1,Sunday,1,3,FIRST,1"),
        ("test_2.csv", 2, "7,Monday,1,1,LATER,1"),
        ("test_10.csv", 3, "7,Friday,1,,,"),
    ]
    StagedForestJob(spark, awkward_dir, str(tmp_path / "output")).features()
    data_dir = write_tables(tmp_path / "data", receipt_csv=raw_lines)
    features, test_df = StagedForestJob(
        spark, data_dir, str(tmp_path / "output")
    ).features()
    assert features.visits.collect() == [(1, 1, 3, 1, 2, 2.0, "FIRST")]
    assert test_df.collect() == [(7, 0, 1, 2, 2.0, "FIRST")]


@pytest.fixture
def noisy_examples(spark):
    """Return 400 visits in three folds, with two count and 30 one-hot features that barely predict the label."""
    rows = [
        (
            n,
            n % 3,
            n**2 % 11 % 3,
            [n % 31.0, n % 17.0, *(float(n % 30 == index) for index in range(30))],
        )
        for n in range(400)
    ]
    return spark.createDataFrame(
        rows, "visit_id bigint, fold int, label int, features array<double>"
    )


@pytest.mark.parametrize(
    ("min_split", "balanced"), [(2, False), (10, False), (10, True)]
)
def test_scores_match_mllib_without_rebuilding_model(
    noisy_examples, monkeypatch, min_split, balanced
):
    config = ForestConfig(
        trees=3, max_depth=12, min_split=min_split, min_leaf=2, balanced=balanced
    )
    with monkeypatch.context() as patch:
        patch.delattr(forest_module, "_undo_small_splits")
        model = config.fit(noisy_examples, 3)
        scores = model.transform(noisy_examples).collect()
    assert scores == with_mllib_probability(model.forest, noisy_examples, 3).collect()


def test_cached_vectors_are_sparse_and_preserve_values(noisy_examples):
    with cached_vectors(noisy_examples, 3) as vectors_df:
        vectors_by_visit = dict(vectors_df.select("visit_id", "vector").collect())
    assert max(len(vector.values) for vector in vectors_by_visit.values()) == 3
    features_by_visit = dict(noisy_examples.select("visit_id", "features").collect())
    assert {
        visit_id: vector.toArray().tolist()
        for visit_id, vector in vectors_by_visit.items()
    } == features_by_visit


@pytest.fixture
def fits_in_flight(monkeypatch):
    """Treat every table as large and record the number of concurrent fits each time a fit starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = ForestConfig.fit

    def counting_fit(forest, examples, class_count):
        active_fits.append(forest)
        concurrency_counts.append(len(active_fits))
        model = original_fit(forest, examples, class_count)
        active_fits.pop()
        return model

    monkeypatch.setattr("tillroll.models.examples.MAX_VISITS_IN_FLIGHT", 1)
    monkeypatch.setattr(ForestConfig, "fit", counting_fit)
    return concurrency_counts


def test_individual_trees_are_loaded_lazily(noisy_examples, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(classification, "DecisionTreeClassificationModel")
        model = SMALL_FOREST.fit(noisy_examples, 3)
    assert len(model.forest.trees) == SMALL_FOREST.trees
    assert (
        sum(tree.numNodes for tree in model.forest.trees) == model.forest.totalNumNodes
    )


def test_shard_sizing_does_not_evaluate_features_for_every_visit(spark):
    features = when(col("id") < 999, array(col("id") / 2)).otherwise(
        raise_error("built too early")
    )
    columns = {"visit_id": col("id"), "label": lit(0), "features": features}
    examples = spark.range(1_000, numPartitions=4).withColumns(columns)
    with cached_vectors(examples, 2) as vectors_df:
        assert vectors_df.schema["vector"].metadata["ml_attr"]["num_attrs"] == 1


def test_loaded_forest_scores_without_being_saved_again(
    spark, noisy_examples, tmp_path, monkeypatch
):
    path = str(tmp_path / "forest")
    model = replace(SMALL_FOREST, min_split=40).fit(noisy_examples, 3)
    expected = model.transform(noisy_examples).collect()
    model.save(path)
    monkeypatch.delattr(forest_module, "_saved_nodes")
    loaded_model = forest_module.ForestModel.load(spark, path, 3)
    ForestConfig(trees=1, max_depth=1).fit(noisy_examples, 3).save(path)
    assert loaded_model.transform(noisy_examples).collect() == expected


def test_features_are_converted_to_sparse_vectors_before_shuffle(
    noisy_examples, monkeypatch
):
    shuffle_inputs = []
    monkeypatch.setattr(
        "tillroll.models.examples.into_shards",
        lambda df, _: shuffle_inputs.append(df) or df,
    )
    with cached_vectors(noisy_examples, 3):
        [input_df] = shuffle_inputs
        assert input_df.columns == ["visit_id", "label", "vector"]
        assert max(len(row.vector.values) for row in input_df.collect()) == 3


def test_cross_validation_caches_one_training_set_at_a_time(
    noisy_examples, monkeypatch
):
    with cached_folds(noisy_examples, 3) as folds:
        expected = [fold.score(SMALL_FOREST, 3) for fold in folds]
    tracked_dfs, cached_counts = [], []

    def counting_cache(df):
        cached_counts.append(
            1 + sum(previous_df.is_cached for previous_df in tracked_dfs)
        )
        tracked_dfs.append(df)
        return cached(df)

    monkeypatch.setattr("tillroll.models.examples.MAX_VISITS_IN_FLIGHT", 1)
    monkeypatch.setattr("tillroll.models.examples.cached", counting_cache)
    assert cross_validate(SMALL_FOREST, noisy_examples, 3) == expected
    assert cached_counts == [1, 1, 1]
