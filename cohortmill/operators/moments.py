"""Means and sums of squares of a tile's features, vectorised over subsets of its samples."""

from typing import NamedTuple, Self

import numpy as np

# A sum of squares below this fraction of the raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations for each feature and subset.

    The sum of squared deviations is exactly 0 when all values are equal.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    def plus(self, other: Self) -> Self:
        """Merge the moments of two sets of samples (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        squares = self.squares + other.squares + delta * delta * self.n * weight
        return Moments(n, self.mean + delta * weight, squares)


def centre_on_median(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviations from each feature's median (0 for NaN) and the medians.

    Centring on the mean would let a single outlier destroy precision, even in subsets without it.
    """
    present = ~np.isnan(rows)
    sorted_values = np.sort(np.vstack([rows, np.full(rows.shape[1], np.nan)]), axis=0)
    medians = np.nan_to_num(
        sorted_values[present.sum(axis=0) // 2, np.arange(rows.shape[1])]
    )
    return np.where(present, rows - medians, 0), medians


def compute_subset_moments(
    rows: np.ndarray, subsets: np.ndarray
) -> tuple[Moments, np.ndarray]:
    """Compute the moments of ``rows`` for each boolean column of ``subsets``. NaN means missing.

    Uses three matrix products. Where a subset is so far from its feature's median that these lose
    precision, it is recomputed around its own mean. Also returns a mask of the recomputed entries.
    """
    (values, medians), present, weights = (
        centre_on_median(rows),
        ~np.isnan(rows),
        subsets.astype(float),
    )
    n, sums, raw_squares = (
        x.T @ weights for x in (present.astype(float), values, values * values)
    )
    shift = sums / np.maximum(n, 1)
    mean = (medians[:, None] + shift) * (n > 0)
    squares = raw_squares - sums * shift
    imprecise = squares < _CANCELLATION_THRESHOLD * raw_squares
    for feature in np.flatnonzero(imprecise.any(axis=1)):
        to_recompute = imprecise[feature]
        mask = subsets[:, to_recompute] & present[:, [feature]]
        deviations, mean[feature, to_recompute] = centre_on_mean(
            rows[:, [feature]], mask
        )
        squares[feature, to_recompute] = (deviations * deviations).sum(axis=0)
    return Moments(n, mean, squares), imprecise


def centre_on_mean(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviations from each column's mean over ``mask`` (0 outside it) and the means."""
    values = np.broadcast_to(values, mask.shape)
    first = values[mask.argmax(axis=0), np.arange(mask.shape[1])]
    offsets = np.where(mask, values - first, 0)
    shift = offsets.sum(axis=0) / mask.sum(axis=0)
    return np.where(mask, offsets - shift, 0), first + shift
