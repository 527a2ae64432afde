"""Find strongly correlated feature pairs using tiled matrix products.

The sums needed for Pearson correlation over pairwise-complete samples come from a few products of
two tiles and their masks. Only pairs that meet the threshold are emitted as rows.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortmill.operators.matrices import (
    TILE_CELLS,
    TiledMatrices,
    merge_chunks,
    build_group_row,
    serialize_array,
    to_tiles,
    deserialize_array,
)
from cohortmill.operators.moments import (
    Moments,
    centre_on_median,
    centre_on_mean,
    compute_subset_moments,
)

BLOCK_WIDTH = 384
_BLOCK_COLUMNS = ("block_a", "block_b")
_PAIRS_SCHEMA = (
    "matrix string, place_a bigint, place_b bigint, samples bigint, correlation double"
)
_MOMENTS_SCHEMA = (
    "matrix string, block_a bigint, block_b bigint, chunk bigint, array binary"
)


def correlated_features(
    cells_df: DataFrame,
    min_samples: int,
    min_abs_correlation: float,
    block_width: int = BLOCK_WIDTH,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return ``matrix, feature_a, feature_b, samples, correlation`` for each correlated pair.

    Each pair appears once, with ``feature_a < feature_b``.
    """
    matrices = TiledMatrices(cells_df, min_samples, 2, block_width, tile_cells)
    block_pair_keys = ["matrix", *_BLOCK_COLUMNS]

    def select_correlated_pairs(group: pa.Table, moments: _Moments) -> pa.Table:
        correlation = moments.correlation()
        a, b = np.nonzero(
            (moments.x.n >= min_samples) & (np.abs(correlation) >= min_abs_correlation)
        )
        offset_a, offset_b = (
            group[name][0].as_py() * block_width for name in _BLOCK_COLUMNS
        )
        pairs = {
            "matrix": pa.repeat(group["matrix"][0], len(a)),
            "place_a": offset_a + a,
            "place_b": offset_b + b,
            "samples": moments.x.n[a, b].astype(np.int64),
            "correlation": correlation[a, b],
        }
        return pa.table(pairs).filter(pa.array(offset_a + a < offset_b + b))

    def find_pairs_from_tiles(group: pa.Table) -> pa.Table:
        return select_correlated_pairs(group, _compute_moments(group))

    def compute_chunk_moments(group: pa.Table) -> pa.Table:
        return build_group_row(
            group,
            [*block_pair_keys, "chunk"],
            array=serialize_array(_compute_moments(group).stacked()),
        )

    def find_pairs_from_moments(group: pa.Table) -> pa.Table:
        return select_correlated_pairs(
            group, _Moments.unstack(deserialize_array(group["array"][0].as_py()))
        )

    pairs_df = _tile_pairs(matrices, "chunks = 1").applyInArrow(
        find_pairs_from_tiles, _PAIRS_SCHEMA
    )
    if matrices.most_chunks > 1:
        partials_df = _tile_pairs(matrices, "chunks > 1").applyInArrow(
            compute_chunk_moments, _MOMENTS_SCHEMA
        )
        totals_df = merge_chunks(
            partials_df, block_pair_keys, _merge_moments, matrices.most_chunks
        )
        pairs_df = pairs_df.union(
            totals_df.groupBy(*block_pair_keys).applyInArrow(
                find_pairs_from_moments, _PAIRS_SCHEMA
            )
        )
    feature_names = matrices.features.select("matrix", "place", "feature")
    for side in "ab":
        side_lookup = feature_names.renamed(
            place=f"place_{side}", feature=f"feature_{side}"
        )
        pairs_df = side_lookup.join(pairs_df, ["matrix", f"place_{side}"], costly=True)
    return pairs_df.select("matrix", "feature_a", "feature_b", "samples", "correlation")


def _tile_pairs(matrices: TiledMatrices, condition: str) -> GroupedData:
    return (
        to_tiles(
            matrices.cells("value", condition), missing=np.nan, tasks=matrices.tasks
        )
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn("block_a", F.least("block", "partner"))
        .withColumn("block_b", F.greatest("block", "partner"))
        .groupBy("matrix", *_BLOCK_COLUMNS, "chunk")
    )


class _Moments(NamedTuple):
    """Moments of each feature pair (x, y) from two blocks, over pairwise-complete samples.

    ``xy`` is the co-moment: the sum of the products of the deviations from the two means.
    """

    x: Moments
    y: Moments
    xy: np.ndarray

    @classmethod
    def unstack(cls, stacked: np.ndarray) -> "_Moments":
        return cls(Moments(*stacked[:3]), Moments(*stacked[3:6]), stacked[6])

    def stacked(self) -> np.ndarray:
        return np.stack([*self.x, *self.y, self.xy])

    def correlation(self) -> np.ndarray:
        denominator = np.sqrt(self.x.squares * self.y.squares)
        return np.clip(self.xy / np.where(denominator > 0, denominator, np.nan), -1, 1)

    def plus(self, other: "_Moments") -> "_Moments":
        weight = self.x.n * other.x.n / np.maximum(self.x.n + other.x.n, 1)
        correction = (
            (other.x.mean - self.x.mean) * (other.y.mean - self.y.mean) * weight
        )
        return _Moments(
            self.x.plus(other.x), self.y.plus(other.y), self.xy + other.xy + correction
        )


def _merge_moments(parts: list[np.ndarray]) -> np.ndarray:
    return reduce(_Moments.plus, map(_Moments.unstack, parts)).stacked()


def _compute_moments(group: pa.Table) -> _Moments:
    x, y = _align_shared_samples(group)
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    (moments_x, unstable_x), (moments_y, unstable_y) = compute_subset_moments(
        x, has_y
    ), compute_subset_moments(y, has_x)
    (centred_x, _), (centred_y, _) = centre_on_median(x), centre_on_median(y)
    sum_x = centred_x.T @ has_y.astype(float)
    sum_y = has_x.T.astype(float) @ centred_y
    xy = centred_x.T @ centred_y - sum_x * sum_y / np.maximum(moments_x.n, 1)
    unstable = unstable_x | unstable_y.T
    for a in np.flatnonzero(unstable.any(axis=1)):
        has_both = has_x[:, [a]] & has_y[:, unstable[a]]
        products = (
            centre_on_mean(x[:, [a]], has_both)[0]
            * centre_on_mean(y[:, unstable[a]], has_both)[0]
        )
        xy[a, unstable[a]] = products.sum(axis=0)
    return _Moments(moments_x, Moments(*(moment.T for moment in moments_y)), xy)


def _align_shared_samples(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return both tiles' rows for their shared samples. Empty tiles are absent from the group."""
    tiles = {
        row["block"]: row
        for row in group.select(["block", "samples", "array"]).to_pylist()
    }
    tile_a, tile_b = (tiles.get(group[name][0].as_py()) for name in _BLOCK_COLUMNS)
    if tile_a is None or tile_b is None:
        empty = deserialize_array((tile_a or tile_b)["array"])[:0]
        return empty, empty
    samples = (np.array(tile["samples"], dtype=object) for tile in (tile_a, tile_b))
    _, rows_a, rows_b = np.intersect1d(
        *samples, assume_unique=True, return_indices=True
    )
    return (
        deserialize_array(tile_a["array"])[rows_a],
        deserialize_array(tile_b["array"])[rows_b],
    )
