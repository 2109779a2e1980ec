"""Resumable neural network training with a checkpoint after every epoch."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.models.network import Network, NetworkModel, TrainingState
from tillroll.models.network_math import weight_count
from tillroll.operators.bounded import create_small_dataframe
from tillroll.stores.stages import AppendLog, content_digest, run_key
from tillroll.workspace import materialize_table

_EPOCH_SCHEMA = (
    "attempt int, visit_count bigint, loss double, accuracy double, "
    "replicas int, step bigint, sizes array<int>, parameters binary"
)
_MODEL_SCHEMA = "sizes array<int>, weights array<float>"


def train_with_checkpoints(
    network: Network, examples: DataFrame, class_count: int, checkpoint_dir: str
) -> tuple[NetworkModel, DataFrame]:
    """Train up to ``network.epochs``, resuming from the latest checkpoint in ``checkpoint_dir``.

    Checkpoints are reused only if the examples and all settings other than the epoch count match, and the
    result equals that of an uninterrupted run. Returns the model and a history with one row per ``epoch``,
    where ``attempt`` counts the calls that trained at least one epoch.
    """
    spark = examples.sparkSession
    with network.cached_shards(examples) as shards:
        run_id = run_key(
            replace(network, epochs=0), class_count, content_digest(shards.table)
        )
        checkpoint_log = AppendLog(
            spark, files.join(checkpoint_dir, run_id), "epoch", _EPOCH_SCHEMA
        )
        initial_state, attempt = _load_latest_checkpoint(
            checkpoint_log, network.epochs
        ) or (network.start(shards, class_count), 0)
        state = initial_state
        for [(state, scores, _)] in network.train(shards, [initial_state]):
            metric_values = (
                attempt + 1,
                state.trained_visits,
                scores.loss,
                scores.accuracy,
            )
            state_values = (
                network.replicas,
                state.step,
                state.sizes,
                state.parameters.tobytes(),
            )
            checkpoint_log.write(
                state.epoch,
                create_small_dataframe(
                    spark, [metric_values + state_values], _EPOCH_SCHEMA
                ),
            )
    history_df = checkpoint_log.read(range(1, network.epochs + 1)).select(
        "epoch", "attempt", "visit_count", "loss", "accuracy"
    )
    return state.model(), history_df


def save_network(spark: SparkSession, model: NetworkModel, path: str) -> None:
    """Save the layer sizes and weights to ``path``, overwriting any existing model."""
    materialize_table(
        create_small_dataframe(spark, [(model.sizes, model.weights)], _MODEL_SCHEMA),
        path,
    )


def load_network(spark: SparkSession, path: str) -> NetworkModel:
    """Load a model written by :func:`save_network`."""
    layer_sizes, weights = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return NetworkModel(tuple(layer_sizes), np.array(weights, np.float32))


def _load_latest_checkpoint(
    checkpoint_log: AppendLog, max_epoch: int
) -> tuple[TrainingState, int] | None:
    """Return the latest saved state up to ``max_epoch`` and its attempt number, or None if there is none."""
    saved_epochs = [epoch for epoch in checkpoint_log.numbers() if epoch <= max_epoch]
    if not saved_epochs:
        return None
    row = checkpoint_log.read(saved_epochs[-1:]).first()
    parameters = np.frombuffer(row.parameters, np.float32).reshape(
        -1, weight_count(row.sizes)
    )
    return (
        TrainingState(
            tuple(row.sizes), parameters, row.epoch, row.step, row.visit_count
        ),
        row.attempt,
    )
