"""Logistic regression on a small sparse sample."""

from __future__ import annotations

import numpy as np

from terrace.llm.kernels.arrays import offsets_to_run_ids

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 30
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    offsets: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and bias.

    Minimizes log loss plus ``penalty / 2`` times the sum of squared weights, using Newton-CG and balanced
    class weights. The input is a CSR matrix with ``n_features`` columns and must contain both classes.
    """
    rows = offsets_to_run_ids(offsets)
    sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    penalties = np.append(np.full(n_features, penalty), 0)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * params[columns], len(labels)) + params[-1]

    def transpose_matvec(row_values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * row_values[rows], n_features),
            row_values.sum(),
        )

    def compute_loss(params: np.ndarray) -> float:
        return (
            sample_weights
            @ np.logaddexp(0, np.where(labels, -1, 1) * compute_margins(params))
            + penalties @ params**2 / 2
        )

    params = np.zeros(n_features + 1)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(compute_margins(params))
        current_loss = compute_loss(params)
        curvature = sample_weights * probs * (1 - probs)
        gradient = (
            transpose_matvec(sample_weights * (probs - labels)) + penalties * params
        )
        step = np.zeros_like(params)
        residual = gradient
        direction = gradient
        for _ in range(_CONJUGATE_STEPS):
            if residual @ residual <= 0.01 * (gradient @ gradient):
                break
            hessian_product = (
                transpose_matvec(curvature * compute_margins(direction))
                + penalties * direction
            )
            step_size = residual @ residual / (direction @ hessian_product)
            prev_sq_norm = residual @ residual
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / prev_sq_norm * direction
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        while compute_loss(params - step) > current_loss:
            step = step / 2
        params = params - step
    return params[:-1], float(params[-1])
