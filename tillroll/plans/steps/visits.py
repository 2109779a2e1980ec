"""Standalone steps that prepare visit-level features, labels and folds for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.features import FirstLineFeatures
from tillroll.operators import ordering, scaling, selection
from tillroll.operators.cleaning import filter_complete_lines
from tillroll.operators.encoding import Vocabulary, encode_labels, pivot_counts
from tillroll.operators.joins import join_feature_blocks
from tillroll.operators.splits import NUM_FOLDS
from tillroll.operators.visits import (
    BASE_FEATURES,
    build_base_features,
    aggregate_labelled_visits,
)
from tillroll.plans import shared_sql
from tillroll.plans.features import STANDARDIZED_FEATURES_SQL, WIDE_VISITS_CTE
from tillroll.plans.labels import NUMBERED_VISITS_CTE
from tillroll.sources.tables import read_test_lines, read_train_lines
from tillroll.workspace import materialize

_FEATURE_COLUMNS_SQL = ", ".join(BASE_FEATURES)


def _build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_base_features(filter_complete_lines(read_train_lines(spark, data_dir)))


def features_without_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train visits' base features without the ``trip_type`` label."""
    features, _ = selection.split_features_label(
        _build_train_features(spark, data_dir), "trip_type", "visit_id"
    )
    return features


FEATURES_WITHOUT_LABEL_SQL = f"WITH {WIDE_VISITS_CTE} SELECT visit_id, {_FEATURE_COLUMNS_SQL} FROM visits WHERE split = 'train'"


def visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled visit's trip type as a class index."""
    visits = materialize(aggregate_labelled_visits(read_train_lines(spark, data_dir)))
    return encode_labels(visits, Vocabulary.fit(visits, "trip_type"))


VISIT_LABELS_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE} SELECT visit_id, trip_type, label FROM labelled JOIN classes USING (trip_type)
"""


def department_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the complete train lines into per-visit counts with one column per department."""
    lines = filter_complete_lines(read_train_lines(spark, data_dir))
    return pivot_counts(lines, "visit_id", Vocabulary.fit(lines, "department"))


def features_with_department_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the department count columns to the train visits' base features on ``visit_id``."""
    return join_feature_blocks(
        _build_train_features(spark, data_dir), department_columns(spark, data_dir)
    )


def aligned_test_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the test lines on their own departments, then align the result to the train schema."""
    lines = read_test_lines(spark, data_dir)
    pivoted = pivot_counts(lines, "visit_id", Vocabulary.fit(lines, "department"))
    return selection.align_columns(pivoted, department_columns(spark, data_dir).schema)


def base_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each base feature over the train visits."""
    return scaling.compute_column_moments(
        _build_train_features(spark, data_dir), BASE_FEATURES
    )


BASE_FEATURE_MOMENTS_SQL = f"WITH {WIDE_VISITS_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, avg({name}) AS mean, stddev_samp({name}) AS std FROM visits WHERE split = 'train'"
    for name in BASE_FEATURES
)


def scaled_train_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the train visits' base features to z-scores."""
    visits = materialize(features_without_label(spark, data_dir))
    return scaling.standardize(visits, scaling.fit_moments(visits, BASE_FEATURES))


SCALED_TRAIN_VISITS_SQL = f"""
SELECT visit_id, {", ".join(f"z_{name} AS {name}" for name in BASE_FEATURES)}
FROM ({STANDARDIZED_FEATURES_SQL}) WHERE split = 'train'
"""


def forest_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each train visit's base features and department indicators into one array."""
    features = FirstLineFeatures.fit(read_train_lines(spark, data_dir))
    return features.visits.select("visit_id", features.wide().alias("features"))


FOREST_INPUT_SQL = f"""
WITH {WIDE_VISITS_CTE} SELECT visit_id, [{_FEATURE_COLUMNS_SQL}] || departments AS features FROM wide WHERE split = 'train'
"""


def _get_middle_fold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    visits = ordering.with_row_index(
        aggregate_labelled_visits(read_train_lines(spark, data_dir)), ["visit_id"]
    )
    fold_size = visits.count() // NUM_FOLDS
    return visits, fold_size, 2 * fold_size


def middle_fold_validation_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled visits in the validation set of the second contiguous fold."""
    return ordering.slice_rows(*_get_middle_fold(spark, data_dir))


MIDDLE_VALIDATION_BLOCK_SQL = f"WITH {NUMBERED_VISITS_CTE} SELECT visit_id, trip_type, pos FROM blocks WHERE block = 1"


def middle_fold_training_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled visits in the training set of the second contiguous fold."""
    return ordering.exclude_slice(*_get_middle_fold(spark, data_dir))


VISITS_AROUND_MIDDLE_BLOCK_SQL = f"""
WITH {NUMBERED_VISITS_CTE} SELECT visit_id, trip_type, pos FROM blocks WHERE block IS DISTINCT FROM 1
"""
