"""Classifier interfaces and helpers for preparing training examples and scoring visits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from tillroll.concurrency import MAX_CONCURRENT_JOBS
from tillroll.functions.probability import predicted_label
from tillroll.operators.encoding import Vocabulary, encode_labels

# Bounds the memory of a training task: 250,000 visits with 80 features each, or fewer visits with more features.
MAX_SHARD_VALUES = 20_000_000
_MIN_ROW_WIDTH = 64

_MIN_MLLIB_PARTITION_ROWS = 1_000

# Random forest training caches several values per visit and tree. A single fit on more visits than this saturates
# the cluster, and concurrent fits would only evict each other's cached data.
MAX_VISITS_IN_FLIGHT = 2_000_000


class Model(Protocol):
    """A fitted classifier."""

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` to rows that have ``features``."""


class Classifier(Protocol):
    """An unfitted classifier, defined by its hyperparameters."""

    def fit(self, examples: DataFrame, class_count: int) -> Model:
        """Fit a model on rows that have ``visit_id``, ``label`` and ``features``."""


def to_training_examples(
    visits: DataFrame, features: Column, classes: Vocabulary
) -> DataFrame:
    """Add ``label`` and ``features`` to labelled visits."""
    return encode_labels(visits, classes).withColumn("features", features)


def into_shards(examples: DataFrame, num_shards: int) -> DataFrame:
    """Partition and sort by visit id hash, giving a pseudorandom order that is deterministic on recomputation."""
    return _repartition_by_visit(examples, num_shards).sortWithinPartitions(
        xxhash64("visit_id")
    )


@contextmanager
def cached_vectors(examples: DataFrame, class_count: int) -> Iterator[DataFrame]:
    """Convert the examples to MLlib format (``label`` and ``vector``) and cache them within the context.

    Mostly-zero vectors are shuffled, sorted and cached in sparse form, leaving more memory for training.
    Input that already has a ``vector`` column is yielded unchanged, so multiple fits can share one cached DataFrame.
    """
    if "vector" in examples.columns:
        yield examples
        return
    row_count = examples.count()
    if row_count == 0:
        raise ValueError("There are no visits to fit on.")
    # All visits have the same feature layout, so read the size from one row to avoid computing features for the rest.
    num_features = examples.select(size("features")).first()[0]
    # Declare the class count so the output covers every label even when a fold is missing the highest ones.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_count, 2)}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    dense = array_to_vector("features").alias(
        "dense", metadata={"ml_attr": {"num_attrs": num_features}}
    )
    assembler = VectorAssembler(
        inputCols=["dense"], outputCol="vector", handleInvalid="keep"
    )
    assembled = assembler.transform(examples.select("visit_id", label, dense)).drop(
        "dense"
    )
    with cached(
        into_shards(assembled, _partition_count(row_count, num_features))
    ) as vectors:
        yield vectors


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def max_concurrent_fits(visit_count: int) -> int:
    """Return how many MLlib fits may run concurrently when each trains on ``visit_count`` visits."""
    return min(max(MAX_VISITS_IN_FLIGHT // max(visit_count, 1), 1), MAX_CONCURRENT_JOBS)


def with_mllib_probability(
    model: Transformer, examples: DataFrame, class_count: int
) -> DataFrame:
    """Add the ``probability`` array predicted by an MLlib model fitted on :func:`cached_vectors`."""
    vectors = (
        examples
        if "vector" in examples.columns
        else examples.withColumn("vector", array_to_vector("features"))
    )
    probability = F.slice(vector_to_array("probability"), 1, class_count)
    return model.transform(vectors).select(
        *examples.columns, probability.alias("probability")
    )


def predicted_trip_type(classes: Vocabulary) -> Column:
    """Return the trip type code with the highest ``probability``, breaking ties by lowest code."""
    return classes.value_at(predicted_label(col("probability"))).alias(
        "predicted_trip_type"
    )


def classify(
    model: Model, visits: DataFrame, features: Column, classes: Vocabulary
) -> DataFrame:
    """Add ``probability`` and ``predicted_trip_type`` to ``visits``."""
    scored = model.transform(
        repartition_for_scoring(visits).withColumn("features", features)
    )
    return scored.select("*", predicted_trip_type(classes))


def repartition_for_scoring(visits: DataFrame) -> DataFrame:
    """Repartition ``visits`` into one partition per input file, and at least one per core.

    Visits are small but slow to score, so size-based partitioning creates too few tasks. Every task has to
    deserialize the whole model, so a large fixed partition count is wasteful.
    """
    return _repartition_by_visit(
        visits,
        max(
            visits.sparkSession.sparkContext.defaultParallelism,
            len(visits.inputFiles()),
        ),
    )


def _partition_count(row_count: int, num_features: int) -> int:
    """Return the partition count for aggregating MLlib's statistics, which sum exactly under any partitioning.

    In each pass, task time is proportional to the rows per partition and merge time to the number of
    partitions; a square root balances the two. The count depends only on the data, so a seeded fit
    produces the same model on any cluster.
    """
    # Apply a minimum row width: a visit with few features still needs memory for its class probabilities.
    total_values = row_count * max(num_features, _MIN_ROW_WIDTH)
    return max(
        math.ceil(math.sqrt(row_count / _MIN_MLLIB_PARTITION_ROWS)),
        math.ceil(total_values / MAX_SHARD_VALUES),
    )


def _repartition_by_visit(visits: DataFrame, num_partitions: int) -> DataFrame:
    # Hash the key: with the raw key, Spark would skip this shuffle after a roll-up and coalesce the small partitions.
    return visits.repartition(num_partitions, xxhash64("visit_id"))
