"""Random forest classifiers trained with MLlib on the full dataset."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, when

from tillroll import files
from tillroll.functions.arrays import literal_array
from tillroll.models import forest_votes
from tillroll.models.examples import cached_vectors, with_mllib_probability
from tillroll.models.forest_votes import (
    TreeEnsemble,
    predict_probabilities,
    build_tree_ensemble,
)
from tillroll.workspace import temporary_folder, write_table

# Pickle the scoring module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(forest_votes)

# Forests above this node count are scored by MLlib instead of being copied to every Python worker.
MAX_COPIED_NODES = 250_000

# MLlib's maximum tree depth, a consequence of its 32-bit node IDs.
MAX_TREE_DEPTH = 30

# At this depth or greater, caching each row's node ID is faster than sending the trees with every task.
_DEEP_TREE = 10

# Checkpoint interval for the node ID cache (one ID per row and tree). A wide tree level takes several passes,
# so even a forest of depth 10 needs 20 or more on a large table. A lineage of this length is still safe.
_PASSES_PER_CHECKPOINT = 32


class _LightweightForestModel(RandomForestClassificationModel):
    """MLlib forest model that avoids PySpark's eager wrapping of each tree, which takes many JVM calls."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The individual decision trees, wrapped lazily on access."""
        return super().trees


class _ForestClassifier(RandomForestClassifier):
    """MLlib random forest estimator that produces a :class:`_LightweightForestModel`."""

    def _create_model(self, java_model: JavaObject) -> _LightweightForestModel:
        return _LightweightForestModel(java_model)


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. Classes absent from the training data get a probability of 0.

    ``grown`` is the MLlib model before pruning; its nodes with fewer than ``min_split`` samples are treated
    as leaves. ``loaded_trees`` holds the scoring arrays of a model loaded from storage.
    """

    grown: RandomForestClassificationModel
    class_count: int
    min_split: int = 0
    loaded_trees: TreeEnsemble | None = field(default=None, repr=False, compare=False)

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        """The MLlib model with ``min_split`` pruning applied."""
        return (
            _undo_small_splits(SparkSession.active(), self.grown, self.min_split)
            if self.min_split
            else self.grown
        )

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted class probabilities."""
        if self.grown.totalNumNodes > MAX_COPIED_NODES:
            return with_mllib_probability(self.forest, examples, self.class_count)
        features = (
            vector_to_array("vector")
            if "vector" in examples.columns
            else col("features")
        )
        return examples.withColumn(
            "probability", self._probability(features.cast("array<double>"))
        )

    @cached_property
    def _probability(self) -> Callable[[Column], Column]:
        """An Arrow UDF that predicts class probabilities in batches, built from the saved node table."""
        spark, class_count, trees = (
            SparkSession.active(),
            self.class_count,
            self.loaded_trees,
        )
        if trees is None:
            with temporary_folder(spark) as temp_dir:
                nodes_df = _saved_nodes(
                    spark, self.grown, self.min_split, files.join(temp_dir, "grown")
                )
                trees = _collect_scoring_trees(nodes_df, self.grown.getMaxDepth())

        @arrow_udf("array<double>")
        def predict_batch(features: pa.Array) -> pa.Array:
            probs = predict_probabilities(
                trees, features.flatten().to_numpy().reshape(len(features), -1)
            )[:, :class_count]
            return pa.ListArray.from_arrays(
                np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
            )

        return predict_batch

    def importances(self) -> list[float]:
        """Return the normalized impurity-based feature importances."""
        return self.forest.featureImportances.toArray().tolist()

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.forest.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, class_count: int) -> ForestModel:
        """Load a model written by :meth:`save`."""
        forest = RandomForestClassificationModel.read().session(spark).load(path)
        if forest.totalNumNodes > MAX_COPIED_NODES:
            return cls(forest, class_count)
        nodes_df = spark.read.parquet(files.join(path, "data"))
        return cls(
            forest,
            class_count,
            loaded_trees=_collect_scoring_trees(nodes_df, forest.getMaxDepth()),
        )


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a random forest with Gini impurity, bootstrap sampling and ``sqrt`` feature subsets.

    ``min_split`` is the minimum number of samples to split a node, and ``min_leaf`` the minimum in each child.
    If ``balanced`` is set, samples are weighted by :func:`balanced_class_weights`. ``histogram_megabytes`` is the
    per-task memory budget for split statistics; a larger budget means fewer passes over the data at deep levels.
    """

    trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    seed: int = 0
    balanced: bool = False
    histogram_megabytes: int = 64

    @property
    def depth_limit(self) -> int:
        """The effective maximum tree depth, capped at MLlib's limit."""
        return min(self.max_depth, MAX_TREE_DEPTH)

    @property
    def split_limit(self) -> int:
        """The effective minimum number of samples required to split a node."""
        return max(self.min_split, 2 * self.min_leaf)

    def fit(self, examples: DataFrame, class_count: int) -> ForestModel:
        """Train a random forest on ``examples``."""
        estimator = _ForestClassifier(
            featuresCol="vector",
            numTrees=self.trees,
            maxDepth=self.depth_limit,
            minInstancesPerNode=self.min_leaf,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self.depth_limit >= _DEEP_TREE,
            checkpointInterval=_PASSES_PER_CHECKPOINT,
            maxMemoryInMB=self.histogram_megabytes,
            seed=self.seed,
        )
        with cached_vectors(examples, class_count) as train_df:
            if self.balanced:
                weights = literal_array(
                    balanced_class_weights(train_df, class_count), "double"
                )
                train_df = train_df.withColumn(
                    "weight", get(weights, col("label").cast("int"))
                )
                estimator.setWeightCol("weight")
            model = estimator.fit(train_df)
        return ForestModel(
            model,
            class_count,
            self.min_split if self.split_limit > 2 * self.min_leaf else 0,
        )


def balanced_class_weights(examples: DataFrame, class_count: int) -> list[float | None]:
    """Return per-label weights that average 1 over the rows and equalize class totals; None for absent classes."""
    label_counts = dict(examples.groupBy("label").count().take(class_count))
    mean_class_size = sum(label_counts.values()) / max(len(label_counts), 1)
    return [
        mean_class_size / label_counts[label] if label in label_counts else None
        for label in range(class_count)
    ]


def _saved_nodes(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    min_split: int,
    path: str,
) -> DataFrame:
    """Save ``forest`` to a new ``path`` and return its nodes, marking those under ``min_split`` samples as leaves.

    MLlib has no equivalent of ``min_split``. Because a split never depends on its descendants, pruning the
    saved node table gives the same trees as enforcing the limit during training.
    """
    forest.write().save(path)
    node = col("nodeData")
    nodes_df = spark.read.parquet(files.join(path, "data"))
    leaf_node = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    return nodes_df.withColumn(
        "nodeData", when(node["rawCount"] < min_split, leaf_node).otherwise(node)
    )


def _collect_scoring_trees(nodes_df: DataFrame, depth: int) -> TreeEnsemble:
    """Collect an MLlib node table of at most ``MAX_COPIED_NODES`` rows and convert it to a :class:`TreeEnsemble`."""
    flattened_df = nodes_df.select(
        col("treeID").alias("tree"),
        *[f"nodeData.{name}" for name in ("id", "leftChild", "rightChild")],
        col("nodeData.split.featureIndex").alias("feature"),
        get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("nodeData.impurityStats").alias("counts"),
    )
    return build_tree_ensemble(flattened_df.toArrow(), depth)


def _undo_small_splits(
    spark: SparkSession, forest: RandomForestClassificationModel, min_split: int
) -> RandomForestClassificationModel:
    """Rebuild the MLlib model from the pruned node table returned by :func:`_saved_nodes`."""
    with temporary_folder(spark) as temp_dir:
        unpruned_path = files.join(temp_dir, "grown")
        pruned_path = files.join(temp_dir, "pruned")
        write_table(
            _saved_nodes(spark, forest, min_split, unpruned_path),
            files.join(pruned_path, "data"),
        )
        for subdir in ("metadata", "treesMetadata"):
            files.move_into(spark, files.join(unpruned_path, subdir), pruned_path)
        return RandomForestClassificationModel.read().session(spark).load(pruned_path)
