"""Fit ensemble weights that minimize the log loss of several models' blended probabilities.

The loss is convex in the weights. One Spark pass computes its value, gradient and Hessian, and a few Newton
steps reach the optimum (Kim, Carbonetto, Stephens and Anitescu, JCGS 2020). The gradient also bounds the
optimality gap, which provides the stopping criterion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
    zip_with,
)

from tillroll.functions.arrays import literal_array
from tillroll.operators.aggregates import array_sum

TOLERANCE = 1e-4

_MAX_PASSES = 200
# Stay inside the simplex: on its boundary, a visit that only one model predicts correctly could have unbounded loss.
_MAX_STEP_SIZE = 0.99
_COORDINATE_SWEEPS = 1_000


class _LossStats(NamedTuple):
    """The log loss and its derivatives at a given weight vector.

    With r the vector of each model's probability divided by the blended probability, ``pulls`` is the mean of r
    (the negative gradient) and ``curvature`` is the mean of r r' (the Hessian).
    """

    loss: float
    pulls: np.ndarray
    curvature: np.ndarray


def fit_blend_weights(visits: DataFrame, model_count: int) -> list[float]:
    """Return weights that sum to 1 and minimize log loss to within ``TOLERANCE``, or uniform weights for empty input.

    ``visits`` must have a ``hits`` array holding each model's strictly positive probability for the true class.
    """
    weights = np.full(model_count, 1 / max(model_count, 1))
    if visits.isEmpty():
        return weights.tolist()
    stats = _compute_loss_stats(visits, weights)
    step_size = _MAX_STEP_SIZE
    for _ in range(_MAX_PASSES):
        if np.log(stats.pulls.max()) < TOLERANCE:
            return weights.tolist()
        candidate = weights + step_size * (_newton_target(stats, weights) - weights)
        if (
            candidate_stats := _compute_loss_stats(visits, candidate)
        ).loss <= stats.loss:
            weights = candidate
            stats = candidate_stats
            step_size = _MAX_STEP_SIZE
        else:
            step_size /= 2
    raise ArithmeticError(f"The blend did not settle in {_MAX_PASSES} passes.")


def weighted_sum(values: Column, weights: list[float]) -> Column:
    """Return the dot product of an array column and ``weights``."""
    products = zip_with(
        values, literal_array(weights, "double"), lambda value, weight: value * weight
    )
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _compute_loss_stats(visits: DataFrame, weights: np.ndarray) -> _LossStats:
    blended = visits.withColumn("blend", weighted_sum(col("hits"), weights.tolist()))
    per_model = blended.select("*", posexplode("hits").alias("model", "hit"))
    totals = (
        per_model.withColumn("factor", col("hit") / col("blend") ** 2)
        .groupBy("model")
        .agg(
            count("*"),
            avg(-log("blend")),
            expr("avg(hit / blend)"),
            array_sum("hits", len(weights), "factor"),
        )
    )
    _, counts, losses, neg_gradient, hessian_sums = zip(*sorted(totals.collect()))
    return _LossStats(
        losses[0], np.array(neg_gradient), np.array(hessian_sums) / counts[0]
    )


def _newton_target(stats: _LossStats, weights: np.ndarray) -> np.ndarray:
    """Minimize a quadratic approximation of ``loss + sum(weights)`` over non-negative weights, then normalize."""
    target = weights.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for i, hessian_row in enumerate(stats.curvature):
            gradient = 1 - stats.pulls[i] + hessian_row @ (target - weights)
            target[i] = max(target[i] - gradient / hessian_row[i], 0)
    return target / target.sum()
