"""Baseline classifiers that predict from class priors only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.arrays import literal_array
from tillroll.operators.aggregates import array_sum, group_value_counts
from tillroll.operators.encoding import Vocabulary, with_one_hot_target
from tillroll.operators.joins import Lookup


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same class probabilities for every visit."""

    probability: tuple[float, ...]

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a constant ``probability`` column."""
        return examples.withColumn(
            "probability", literal_array(self.probability, "double")
        )


@dataclass(frozen=True)
class ClassPriorClassifier:
    """Predicts the class distribution of the training data, ignoring the features."""

    def fit(self, examples: DataFrame, class_count: int) -> ConstantModel:
        """Estimate class priors from label counts, using a uniform distribution if ``examples`` is empty."""
        counts = dict(
            examples.groupBy("label").count().take(class_count)
        ) or dict.fromkeys(range(class_count), 1)
        total = sum(counts.values())
        return ConstantModel(
            tuple(counts.get(label, 0) / total for label in range(class_count))
        )


@dataclass(frozen=True)
class GroupedClassPriors:
    """Unsmoothed class priors per group of training visits. ``cells`` holds one row per group."""

    cells: Lookup
    classes: Vocabulary

    @classmethod
    def fit(cls, visits: DataFrame, group_cols: Sequence[str]) -> GroupedClassPriors:
        """Compute the trip type distribution of each group in a single pass over ``visits``."""
        counts_df = Lookup.of(
            group_value_counts(visits, group_cols, "trip_type"),
            *group_cols,
            "trip_type",
        ).table
        classes = Vocabulary.from_counts(
            counts_df.groupBy("trip_type").agg(F.sum("n").alias("n")), "trip_type"
        )
        targets_df = with_one_hot_target(counts_df, classes)
        grouped_df = targets_df.groupBy(*group_cols).agg(
            F.sum("n").alias("cell_visits"),
            array_sum("target", len(classes), weight="n").alias("counts"),
        )
        priors = F.transform("counts", lambda count: count / col("cell_visits")).alias(
            "probability"
        )
        return cls(
            Lookup.of(
                grouped_df.select(*group_cols, "cell_visits", priors), *group_cols
            ),
            classes,
        )

    def transform(self, visits: DataFrame) -> DataFrame:
        """Add ``cell_visits`` (the training group size) and ``probability``. Unseen groups get the global priors."""
        total = sum(self.classes.counts)
        global_priors = literal_array(
            [count / total for count in self.classes.counts], "double"
        )
        return self.cells.attach(visits).withColumns(
            {
                "cell_visits": coalesce("cell_visits", lit(0)),
                "probability": coalesce("probability", global_priors),
            }
        )
