"""NumPy kernels for k-means and PCA, which :mod:`.fitting` runs on each block of rows."""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm with multiple k-means++ starts, all updated in the same pass.

    The model has shape (start, cluster, feature), with the best start first. Each initialisation
    step adds one centroid to every start: the sample with the lowest score, defined as an
    exponential variate derived from a hash of its name, divided by its squared distance to the
    nearest centroid. This is equivalent to k-means++ sampling and is independent of partitioning.
    """

    clusters: int
    starts: int = 16
    tolerance: float = 1e-4
    output_schema = "cluster int"

    def start(self, num_features: int) -> np.ndarray:
        return np.empty((self.starts, 0, num_features))

    def statistics(
        self, rows: np.ndarray, samples: list[str], model: np.ndarray
    ) -> np.ndarray:
        """Compute partial statistics for each start.

        During initialisation these are the lowest score and its row. Afterwards they are each
        cluster's sum, size and cost.
        """
        distances = _squared_distances(rows, model)
        if (num_centroids := model.shape[1]) < self.clusters:
            digests = (
                shake_128(f"{num_centroids}:{name}".encode()) for name in samples
            )
            draws = np.frombuffer(
                b"".join(d.digest(4 * self.starts) for d in digests), "<u4"
            )
            scores = -np.log((draws.reshape(-1, self.starts).T + 0.5) / 2**32)
            if num_centroids:
                scores /= distances.min(axis=1) + 1e-300
            return np.column_stack([scores.min(axis=1), rows[scores.argmin(axis=1)]])
        one_hot = (
            distances.argmin(axis=1, keepdims=True) == np.arange(self.clusters)[:, None]
        )
        return np.dstack(
            [one_hot @ rows, one_hot.sum(axis=2), (one_hot * distances).sum(axis=2)]
        )

    def combine(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_seeding = left.ndim == 2
        return (
            np.where(left[:, :1] <= right[:, :1], left, right)
            if is_seeding
            else left + right
        )

    def improve(
        self, model: np.ndarray, statistics: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        if model.shape[1] < self.clusters:
            return np.concatenate([model, statistics[:, None, 1:]], axis=1), False
        sums = statistics[..., :-2]
        sizes = statistics[..., -2:-1]
        costs = statistics[..., -1]
        centroids = np.divide(sums, sizes, out=model.copy(), where=sizes > 0)
        gain = (sizes * (centroids - model) ** 2).sum(axis=(1, 2))
        cost = costs.sum(axis=1)
        converged = (gain <= self.tolerance * cost + 1e-9).all()
        return centroids[np.argsort(np.float32(cost - gain), kind="stable")], converged

    def apply(self, rows: np.ndarray, model: np.ndarray) -> dict[str, np.ndarray]:
        # Sort the centroids so labels don't depend on rounding when starts differ only in labelling.
        centroids = model[0][np.lexsort(model[0].round(6).T)]
        return {
            "cluster": _squared_distances(rows, centroids)
            .argmin(axis=0)
            .astype(np.int32)
        }


def _squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, rounded so that summation order can't break ties."""
    squared_norms = (centroids**2).sum(axis=-1, keepdims=True) + (rows**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * centroids @ rows.T, 0).round(8)


@dataclass(frozen=True)
class PrincipalAxes:
    """Finds the first two principal axes of centred rows using LOBPCG (Knyazev, 2001).

    The model is an orthonormal basis whose first ``block`` rows are the best axes so far. It is
    initialised to a random basis that depends only on the number of features.
    """

    block: int = 16
    tolerance: float = 1e-5
    output_schema = "pc1 double, pc2 double"

    def start(self, num_features: int) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(0).normal(size=(num_features, 3 * self.block))
        ).Q.T

    def statistics(
        self, rows: np.ndarray, samples: list[str], model: np.ndarray
    ) -> np.ndarray:
        return model @ rows.T @ rows

    def combine(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left + right

    def improve(
        self, model: np.ndarray, statistics: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        variances, eigenvectors = np.linalg.eigh(statistics @ model.T)
        variances = variances[::-1][: self.block]
        eigenvectors = eigenvectors.T[::-1][: self.block]
        axes = eigenvectors @ model
        residuals = eigenvectors @ statistics - variances[:, None] * axes
        thresholds = self.tolerance * variances[:2] + 1e-12 * variances[0]
        if (np.linalg.norm(residuals[:2], axis=1) <= thresholds).all():
            return axes[:2], True
        return (
            np.linalg.qr(np.vstack([axes, residuals, model[: self.block]]).T).Q.T,
            False,
        )

    def apply(self, rows: np.ndarray, model: np.ndarray) -> dict[str, np.ndarray]:
        axes = model[:2]
        signs = np.sign(axes[[0, 1], np.abs(axes).round(6).argmax(axis=1)])
        return dict(zip(("pc1", "pc2"), (signs[:, None] * axes) @ rows.T))
