"""Logistic regression over a small sparse matrix."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with `values` appended as the last column."""
        n_rows, n_cols = self.shape
        return SparseMatrix(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_cols)]),
            np.concatenate([self.values, values]),
            (n_rows, n_cols + 1),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    prior_stds: np.ndarray,
    prior_means: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights to the 0/1 `labels` of the rows in `train_mask`.

    The weights have Gaussian priors with means `prior_means` and standard deviations `prior_stds`.
    Uses Newton's method, solving for each step with conjugate gradients.
    """
    mask = train_mask[features.rows] & (prior_stds[features.columns] > 0)
    rows = features.rows[mask]
    columns = features.columns[mask]
    design = SparseMatrix(
        rows, columns, features.values[mask] * prior_stds[columns], features.shape
    )
    offsets = features.times(np.broadcast_to(prior_means, prior_stds.shape))

    def loss(weights: np.ndarray) -> float:
        logits = offsets + design.times(weights)
        return (np.logaddexp(0, logits) - labels * logits).sum() + weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        predicted = sigmoid(offsets + design.times(weights))
        gradient = design.transposed_times(predicted - labels) + weights
        step = _newton_step(design, predicted * (1 - predicted), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if current_loss - loss(weights) < 1e-3:
            return prior_means + weights * prior_stds


def _newton_step(
    design: SparseMatrix, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve `Hessian @ step = gradient` by conjugate gradients, to a relative residual of 0.1."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (squared_error := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            design.transposed_times(curvature * design.times(direction)) + direction
        )
        step_size = squared_error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / squared_error * direction
    return step
