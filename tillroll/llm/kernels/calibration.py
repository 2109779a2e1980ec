"""Platt scaling: calibrate classifier margins into probabilities with a logistic curve (Platt, 1999)."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def fit_logistic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the maximum-likelihood slope and intercept with Newton's method. Label smoothing keeps them finite."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
        )

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ params)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
        params = min((params + step / 2**halvings for halvings in range(12)), key=loss)
    return float(params[0]), float(params[1])
