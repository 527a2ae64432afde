"""Logistic regression with a penalty on the logit differences between paired rows."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6
_MAX_STEPS = 3000


class Sparse(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with ``height`` rows."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.row, self.value * weights[self.column], self.height)

    def gather(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.column, self.value * vector[self.row], n_columns)

    def minus(self, other: "Sparse") -> "Sparse":
        """Subtract ``other`` and drop zero entries from the result."""
        all_keys = np.concatenate(
            [matrix.row << 32 | matrix.column for matrix in (self, other)]
        )
        keys, inverse = np.unique(all_keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.value, -other.value]))
        keys = keys[values != 0]
        return Sparse(keys >> 32, keys & 0xFFFFFFFF, values[values != 0], self.height)


def fit_paired(
    features: Sparse,
    labels: np.ndarray,
    pair_diffs: Sparse,
    prior: np.ndarray,
    pairing: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that minimise a regularised logistic loss.

    ``pair_diffs`` holds the feature difference of each pair of rows. The penalty is ``pairing``
    times the squared logit differences, plus ``ridge`` times the squared distance of the weights
    from ``prior``. Uses accelerated projected gradient descent with adaptive restarts (O'Donoghue
    and Candes, 2015).
    """
    n_features = len(prior)

    def compute_gradient(theta: np.ndarray) -> np.ndarray:
        weights, bias = theta[:-1], theta[-1]
        residuals = sigmoid(features.times(weights) + bias) - labels
        penalty = pairing * pair_diffs.gather(
            pair_diffs.times(weights), n_features
        ) + ridge * (weights - prior)
        # An all-zero pseudo-observation with weight 0.5 for each label keeps the bias finite.
        bias_gradient = residuals.sum() + sigmoid(bias) - 0.5
        return np.append(
            features.gather(residuals, n_features) + 2 * penalty, bias_gradient
        )

    # Row sums give a diagonal upper bound on the Hessian, hence a safe per-coordinate step size.
    abs_diffs = pair_diffs._replace(value=np.abs(pair_diffs.value))
    ones = np.ones(n_features)
    row_bounds = (features.times(ones) + 1) / 4
    pair_curvature = 2 * pairing * abs_diffs.gather(abs_diffs.times(ones), n_features)
    curvature = np.append(
        features.gather(row_bounds, n_features) + pair_curvature + 2 * ridge,
        row_bounds.sum() + 1 / 4,
    )

    params = lookahead = np.append(prior, 0.0)
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        previous = params
        params = np.maximum(
            lookahead - compute_gradient(lookahead) / curvature, lower_bounds
        )
        if np.abs(params - lookahead).max() < _TOLERANCE:
            break
        momentum_steps = (
            0
            if (curvature * (lookahead - params)) @ (params - previous) > 0
            else momentum_steps + 1
        )
        lookahead = params + momentum_steps / (momentum_steps + 3) * (params - previous)
    return params[:-1], float(params[-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
