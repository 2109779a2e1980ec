"""Comparison of models against each other and against class-prior baselines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from tillroll.concurrency import run_in_parallel
from tillroll.models.examples import (
    Classifier,
    to_training_examples,
    predicted_trip_type,
    repartition_for_scoring,
)
from tillroll.models.features import FirstLineFeatures
from tillroll.models.shares import GroupedClassPriors, ClassPriorClassifier
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.metrics import summarize_scores
from tillroll.operators.splits import with_holdout
from tillroll.operators.visits import aggregate_labelled_visits, first_line_weekend_flag
from tillroll.plans import shared_sql
from tillroll.plans.forests import BASE_FOREST
from tillroll.plans.networks import BASELINE_NETWORK, DEPARTMENT_NETWORK
from tillroll.sources import tables


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both networks, the base forest and the class-prior baseline on one holdout, ranked by log loss."""
    features = FirstLineFeatures.fit(tables.read_train_lines(spark, data_dir))
    visits = with_holdout(features.visits)
    classes = features.classes
    candidates = {
        "baseline_mlp": (BASELINE_NETWORK, features.scaled_base()),
        "department_mlp": (DEPARTMENT_NETWORK, features.scaled_wide()),
        "forest": (BASE_FOREST, features.wide()),
        "class_shares": (ClassPriorClassifier(), array()),
    }

    def fit_and_evaluate(
        name: str, classifier: Classifier, feature_vector: Column
    ) -> tuple:
        model = classifier.fit(
            to_training_examples(
                visits.filter(~col("in_holdout")), feature_vector, classes
            ),
            len(classes),
        )
        holdout = to_training_examples(
            repartition_for_scoring(visits.filter("in_holdout")),
            feature_vector,
            classes,
        )
        summary = summarize_scores(model.transform(holdout)).first()
        return name, sum(classes.counts) - summary.visit_count, *summary

    results = run_in_parallel(
        spark,
        [
            partial(fit_and_evaluate, name, *candidate)
            for name, candidate in candidates.items()
        ],
    )
    ranked = sorted(results, key=lambda result: (result[-1], result[0]))
    return create_small_dataframe(
        spark,
        [(*result, rank) for rank, result in enumerate(ranked, 1)],
        "model_name string, fit_visits bigint, holdout_visits bigint, accuracy double, log_loss double, loss_rank int",
    )


def class_share_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test visit with the class priors of training visits with the same weekend flag and basket size."""
    scored, classes = score_by_class_priors(spark, data_dir)
    return scored.select(
        "visit_id", "cell_visits", "probability", predicted_trip_type(classes)
    )


def score_by_class_priors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    """Return the scored test visits for :func:`class_share_benchmark` and the training trip type vocabulary."""
    group_features = [first_line_weekend_flag(), count("*").alias("line_count")]
    train = aggregate_labelled_visits(
        tables.read_train_lines(spark, data_dir), *group_features
    )
    model = GroupedClassPriors.fit(train, ["is_weekend", "line_count"])
    return (
        model.transform(
            tables.read_test_lines(spark, data_dir)
            .groupBy("visit_id")
            .agg(*group_features)
        ),
        model.classes,
    )


CLASS_SHARE_BENCHMARK_SQL = f"""
WITH {shared_sql.ZERO_FILLED_CTE}, {shared_sql.VISITS_CTE},
cells AS (SELECT is_weekend, line_count, count(*) AS size, histogram(trip_type) AS seen
          FROM visits WHERE split = 'train' GROUP BY ALL),
overall AS (
    SELECT list(trip_type ORDER BY label) AS codes,
           list(class_size / (SELECT count(*) FROM labelled) ORDER BY label) AS all_shares
    FROM classes),
shares AS (SELECT is_weekend, line_count, size, [coalesce(seen[c], 0) / size FOR c IN codes] AS mix FROM cells, overall)
SELECT visit_id, coalesce(size, 0) AS cell_visits, coalesce(mix, all_shares, []) AS probability,
       codes[list_position(probability, list_max(probability))] AS predicted_trip_type
FROM visits LEFT JOIN shares USING (is_weekend, line_count), overall WHERE split = 'test'
"""
