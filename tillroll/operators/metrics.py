"""Classification metrics and training history summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_last

from tillroll.functions.probability import label_log_loss, predicted_label

CURVE_METRICS = ("loss", "accuracy", "val_loss", "val_accuracy")


def is_correct(probability: str = "probability", label: str = "label") -> Column:
    """Return a predicate that is true when the most probable class matches the label."""
    return predicted_label(col(probability)) == col(label)


def accuracy(probability: str = "probability", label: str = "label") -> Column:
    """Return an aggregate for the fraction of rows whose most probable class matches the label."""
    return avg(is_correct(probability, label).cast("double")).alias("accuracy")


def log_loss(probability: str = "probability", label: str = "label") -> Column:
    """Return an aggregate for the multiclass log loss. Probabilities are not renormalized."""
    return avg(label_log_loss(col(probability), col(label))).alias("log_loss")


def summarize_scores(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``visit_count``, ``accuracy`` and ``log_loss`` from the ``probability`` and ``label`` columns."""
    return predictions_df.groupBy(*group_cols).agg(
        count("*").alias("visit_count"), accuracy(), log_loss()
    )


def mean_epoch_curve(history_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the unweighted ``mean_val_accuracy`` across folds, plus any extra ``aggregates``, per ``epoch``."""
    return history_df.groupBy("epoch").agg(
        *aggregates, avg("val_accuracy").alias("mean_val_accuracy")
    )


def learning_curves(history_df: DataFrame, fold: int) -> DataFrame:
    """Unpivot one fold's loss and accuracy curves into ``epoch``, ``metric`` and ``value`` rows for plotting."""
    return history_df.filter(col("fold") == fold).unpivot(
        "epoch", list(CURVE_METRICS), "metric", "value"
    )


def min_fold_accuracy(
    fold_scores_df: DataFrame, group_cols: Sequence[str] = ("trial",)
) -> DataFrame:
    """Return each group's lowest fold ``accuracy`` as ``score``, favouring settings with the best worst case."""
    return fold_scores_df.groupBy(*group_cols).agg(F.min("accuracy").alias("score"))


def get_best_trial(trials_df: DataFrame) -> DataFrame:
    """Return the row with the highest ``score``, breaking ties by the earliest ``trial``."""
    return trials_df.orderBy(desc_nulls_last("score"), "trial").limit(1)
