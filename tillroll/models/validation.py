"""K-fold cross-validation for classifiers. Small folds are fitted concurrently."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillroll.concurrency import run_in_parallel
from tillroll.models.examples import (
    Classifier,
    cached_vectors,
    max_concurrent_fits,
    repartition_for_scoring,
)
from tillroll.models.network import Network
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.metrics import is_correct
from tillroll.operators.splits import NUM_FOLDS, exclude_fold

FOLD_SCORE_SCHEMA = "fold int, fit_visits bigint, validation_visits bigint, correct_visits bigint, accuracy double"
HISTORY_SCHEMA = (
    "fold int, epoch int, fit_visits bigint, validation_visits bigint, "
    "loss double, accuracy double, val_loss double, val_accuracy double"
)


class FoldScore(NamedTuple):
    """Validation metrics for one fold. ``accuracy`` is None if the fold is empty."""

    fold: int
    fit_visits: int
    validation_visits: int
    correct_visits: int
    accuracy: float | None


@dataclass(frozen=True)
class Fold:
    """A fold's training and validation sets. Both are None if either is empty, as the fold cannot be evaluated."""

    number: int
    fit_visits: int
    validation_visits: int
    fit: DataFrame | None = None
    validation: DataFrame | None = None

    def score(self, classifier: Classifier, class_count: int) -> FoldScore:
        """Fit an MLlib ``classifier`` on the training set and compute its validation accuracy."""
        correct_count = 0
        if self.fit is not None:
            predictions_df = classifier.fit(self.fit, class_count).transform(
                self.validation
            )
            correct_count = predictions_df.agg(count_if(is_correct())).first()[0]
        accuracy = (
            correct_count / self.validation_visits if self.validation_visits else None
        )
        return FoldScore(
            self.number,
            self.fit_visits,
            self.validation_visits,
            correct_count,
            accuracy,
        )


def split_folds(examples: DataFrame, folds: int = NUM_FOLDS) -> list[Fold]:
    """Count the rows in each ``fold`` and define its training and validation sets without materializing them."""
    fold_sizes = dict(examples.groupBy("fold").count().take(folds + 1))

    def build_fold(fold: int) -> Fold:
        val_size = fold_sizes.get(fold, 0)
        train_size = sum(fold_sizes.values()) - val_size
        if not (val_size and train_size):
            return Fold(fold, train_size, val_size)
        return Fold(
            fold,
            train_size,
            val_size,
            exclude_fold(examples, fold),
            examples.filter(col("fold") == fold),
        )

    return [build_fold(fold) for fold in range(folds)]


@contextmanager
def cached_folds(
    examples: DataFrame, class_count: int, folds: int = NUM_FOLDS
) -> Iterator[list[Fold]]:
    """Count, shuffle and cache each ``fold`` of ``examples`` once, for reuse by all fits within the context."""
    with ExitStack() as stack:

        def cache_split(df: DataFrame | None) -> DataFrame | None:
            return (
                None
                if df is None
                else stack.enter_context(cached_vectors(df, class_count))
            )

        splits = split_folds(examples, folds)
        yield [
            replace(
                fold, fit=cache_split(fold.fit), validation=cache_split(fold.validation)
            )
            for fold in splits
        ]


def cross_validate(
    classifier: Classifier,
    examples: DataFrame,
    class_count: int,
    folds: int = NUM_FOLDS,
) -> list[FoldScore]:
    """Cross-validate an MLlib ``classifier`` on ``examples`` and return the score of each ``fold``.

    Each split is used only once, so training data is cached only while its fit is running.
    """

    def score_fold(fold: Fold) -> FoldScore:
        if fold.validation is not None:
            fold = replace(fold, validation=repartition_for_scoring(fold.validation))
        return fold.score(classifier, class_count)

    splits = split_folds(examples, folds)
    return run_in_parallel(
        examples.sparkSession,
        [partial(score_fold, fold) for fold in splits],
        max_concurrent_folds(splits),
    )


def max_concurrent_folds(folds: list[Fold]) -> int:
    """Return how many folds can be fitted concurrently, based on the largest training set."""
    return max_concurrent_fits(max((fold.fit_visits for fold in folds), default=0))


def worst_accuracy(scores: list[FoldScore]) -> float | None:
    """Return the lowest fold accuracy, ignoring empty folds."""
    return min(
        (score.accuracy for score in scores if score.accuracy is not None), default=None
    )


def out_of_fold_scores(
    network: Network, examples: DataFrame, class_count: int, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each fold's examples with the ``probability`` predicted by a new network trained on the other folds.

    Examples with a null ``fold`` are always used for training and never scored.
    """
    models = network.fit_without(range(folds), examples, class_count)
    prediction_dfs = [
        model.transform(examples.filter(col("fold") == fold))
        for fold, model in enumerate(models)
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def train_with_fold_history(
    network: Network,
    examples: DataFrame,
    class_count: int,
    folds: int = NUM_FOLDS,
    validation_only: bool = False,
) -> DataFrame:
    """Train a new network per fold and return the training and validation loss and accuracy for every epoch.

    With ``validation_only``, the training set is not scored, so ``loss`` and ``accuracy`` are null.
    """
    with network.cached_shards(examples, folds) as shards:
        initial_states = [
            network.start(shards, class_count, fold) for fold in range(folds)
        ]
        rows = [
            (
                state.held_out,
                state.epoch,
                state.trained_visits,
                val_scores.visits,
                *train_scores[1:],
                *val_scores[1:],
            )
            for epoch_results in network.train(shards, initial_states, validation_only)
            for state, train_scores, val_scores in epoch_results
        ]
    return create_small_dataframe(examples.sparkSession, rows, HISTORY_SCHEMA)
