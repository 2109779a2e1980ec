"""Standalone training, validation and tuning steps, using the same settings as the full jobs.

Steps that report on a hyperparameter search or training history reuse a completed run on the same visits if one
exists: from ``output_dir`` or, if that is not set, from earlier in the same Spark application.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tillroll import files
from tillroll.functions.probability import probability_columns
from tillroll.models.examples import Classifier, to_training_examples, classify
from tillroll.models.features import FirstLineFeatures
from tillroll.models.forest import ForestConfig
from tillroll.models.perceptron import Perceptron
from tillroll.models.search import SETTINGS, ForestSearch, setting_columns
from tillroll.operators import metrics
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.splits import NUM_FOLDS
from tillroll.plans.evaluation import VALIDATED_PREDICTIONS_CTE, is_valid_prediction
from tillroll.plans.features import prepare_baseline_inputs, prepare_department_inputs
from tillroll.plans.forests import BASE_FOREST, forest_cross_validation
from tillroll.plans.networks import BASELINE_NETWORK, CURVE_EPOCHS, network_history
from tillroll.plans.tuning import FULL_SEARCH, forest_parameter_search
from tillroll.sources.schemas import class_columns
from tillroll.sources.tables import (
    read_past_predictions,
    read_template_codes,
    read_train_lines,
)
from tillroll.stores.stages import content_digest, run_key, run_stage
from tillroll.workspace import resolve_progress_folder, write_table

CROSS_VALIDATION_NETWORK = replace(BASELINE_NETWORK, epochs=CURVE_EPOCHS)

_PREDICTION_COLUMNS = ["visit_id", "probability", "predicted_trip_type"]


def base_forest_trees(
    spark: SparkSession, data_dir: str, forest: ForestConfig = BASE_FOREST
) -> DataFrame:
    """Fit the base forest on all labelled visits and return the depth and node count of each tree."""
    features = FirstLineFeatures.fit(read_train_lines(spark, data_dir))
    model = forest.fit(
        to_training_examples(features.visits, features.wide(), features.classes),
        len(features.classes),
    )
    rows = [
        (index, tree.depth, tree.numNodes)
        for index, tree in enumerate(model.forest.trees)
    ]
    return create_small_dataframe(spark, rows, "tree int, depth int, node_count int")


def forest_probabilities(
    spark: SparkSession, data_dir: str, forest: ForestConfig = BASE_FOREST
) -> DataFrame:
    """Fit the base forest on all labelled visits and predict class probabilities for the test visits."""
    features, test_visits = prepare_department_inputs(spark, data_dir)
    model = forest.fit(
        to_training_examples(features.visits, features.wide(), features.classes),
        len(features.classes),
    )
    return classify(model, test_visits, features.wide(), features.classes).select(
        _PREDICTION_COLUMNS
    )


def forest_fold_scores(
    spark: SparkSession, data_dir: str, forest: ForestConfig = BASE_FOREST
) -> DataFrame:
    """Return the base forest's per-fold scores from stratified 3-fold cross-validation."""
    return forest_cross_validation(spark, data_dir, forest).drop("worst_accuracy")


def perceptron_predictions(
    spark: SparkSession, data_dir: str, perceptron: Perceptron = Perceptron()
) -> DataFrame:
    """Classify the test visits from the scaled base features with MLlib's perceptron."""
    return _classify_by_base_features(perceptron, spark, data_dir)


def network_predictions(
    spark: SparkSession, data_dir: str, network: Network = BASELINE_NETWORK
) -> DataFrame:
    """Classify the test visits with the baseline network, without validating it first."""
    return _classify_by_base_features(network, spark, data_dir)


def _classify_by_base_features(
    classifier: Classifier, spark: SparkSession, data_dir: str
) -> DataFrame:
    features, test_visits = prepare_baseline_inputs(spark, data_dir)
    features_col = features.scaled_base()
    classes = features.classes
    model = classifier.fit(
        to_training_examples(features.visits, features_col, classes), len(classes)
    )
    return classify(model, test_visits, features_col, classes).select(
        _PREDICTION_COLUMNS
    )


def baseline_fold_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network = CROSS_VALIDATION_NETWORK,
) -> DataFrame:
    """Return the baseline network's per-epoch loss and accuracy on each contiguous fold."""
    return _load_or_train_history(spark, data_dir, output_dir, network)


def _load_or_train_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    network: Network,
    validation_only: bool = False,
) -> DataFrame:
    """Load the fold history, training if none is stored. ``validation_only`` can also reuse a full history."""
    features = FirstLineFeatures.fit_base(read_train_lines(spark, data_dir))

    def write_history(path: str) -> None:
        write_table(
            network_history(
                network,
                features,
                features.scaled_base(),
                network.epochs,
                validation_only,
            ),
            path,
        )

    cache_key = run_key(network, content_digest(features.visits))
    history_dir = files.join(
        resolve_progress_folder(spark, "history", output_dir), cache_key
    )
    if validation_only and not files.is_write_complete(spark, history_dir):
        history_dir = files.join(
            resolve_progress_folder(spark, "validation_history", output_dir), cache_key
        )
    return spark.read.parquet(run_stage(spark, history_dir, write_history))


def baseline_mean_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network = CROSS_VALIDATION_NETWORK,
) -> DataFrame:
    """Average the baseline network's per-epoch validation accuracy across folds."""
    return metrics.mean_epoch_curve(
        _load_or_train_history(
            spark, data_dir, output_dir, network, validation_only=True
        )
    )


def baseline_learning_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network = CROSS_VALIDATION_NETWORK,
) -> DataFrame:
    """Return the baseline network's loss and accuracy curves on the last fold, reshaped for plotting."""
    return metrics.learning_curves(
        baseline_fold_history(spark, data_dir, output_dir, network), NUM_FOLDS - 1
    )


def search_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: ForestSearch = FULL_SEARCH,
) -> DataFrame:
    """Return the hyperparameter search trials with the running best score, to show convergence."""
    running_best = (
        F.max("score").over(Window.orderBy("trial")).alias("best_score_so_far")
    )
    return forest_parameter_search(spark, data_dir, output_dir, search).select(
        "*", running_best
    )


def search_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: ForestSearch = FULL_SEARCH,
) -> DataFrame:
    """Return the minimum fold accuracy of each hyperparameter search trial."""
    trials = forest_parameter_search(spark, data_dir, output_dir, search)
    return metrics.min_fold_accuracy(
        trials.select("trial", explode("fold_accuracies").alias("accuracy"))
    )


def search_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: ForestSearch = FULL_SEARCH,
) -> DataFrame:
    """Decode each search trial's proposed values into integer hyperparameters."""
    trials = forest_parameter_search(spark, data_dir, output_dir, search)
    return trials.select("trial", "proposed", *setting_columns(col("proposed")))


def search_best_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: ForestSearch = FULL_SEARCH,
) -> DataFrame:
    """Return the best trial of the hyperparameter search."""
    return metrics.get_best_trial(
        forest_parameter_search(spark, data_dir, output_dir, search)
    )


def best_trial_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: ForestSearch = FULL_SEARCH,
) -> DataFrame:
    """Refit the best trial's forest on all labelled visits and classify the test visits, writing no prediction file."""
    best_config = search.best_forest(
        forest_parameter_search(spark, data_dir, output_dir, search)
    )
    param_columns = {name: lit(getattr(best_config, name)) for name in SETTINGS}
    return forest_probabilities(spark, data_dir, best_config).withColumns(param_columns)


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_past_predictions(spark, data_dir)
        .filter(is_valid_prediction())
        .dropDuplicates(["visit_id", "model_name"])
    )


def stored_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy per model over the valid stored predictions."""
    return (
        _read_valid_predictions(spark, data_dir)
        .groupBy("model_name")
        .agg(metrics.accuracy(label="true_label"))
    )


STORED_ACCURACY_SQL = f"""
WITH {VALIDATED_PREDICTIONS_CTE} SELECT model_name, avg((predicted_label = true_label)::INT) AS accuracy FROM usable GROUP BY 1
"""


def stored_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss per model over the valid stored predictions."""
    return (
        _read_valid_predictions(spark, data_dir)
        .groupBy("model_name")
        .agg(metrics.log_loss(label="true_label"))
    )


STORED_LOG_LOSS_SQL = f"WITH {VALIDATED_PREDICTIONS_CTE} SELECT model_name, avg(loss) AS log_loss FROM usable GROUP BY 1"


def stored_probability_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each stored probability vector into the submission template's trip type columns."""
    columns = probability_columns(
        col("probability"), class_columns(read_template_codes(spark, data_dir))
    )
    return read_past_predictions(spark, data_dir).select(
        "model_name", "visit_id", *columns
    )
