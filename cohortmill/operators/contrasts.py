"""Welch's t-test for every feature and labelled sample group, using tiled matrix products.

Joining cells to their samples' labels would multiply the row count by the labels per sample.
Instead, cell tiles are joined to label tiles, and only their moments are merged across chunks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup
from cohortmill.operators.matrices import (
    TILE_CELLS,
    TiledMatrices,
    chunk_index,
    map_rows,
    merge_chunks,
    serialize_array,
    to_tiles,
    deserialize_array,
)
from cohortmill.operators.moments import Moments, compute_subset_moments
from cohortmill.operators.ordering import with_running_aggregates

BLOCK_WIDTH = 384
_BLOCK_PAIR_KEYS = ("matrix", "block", "label_block")
_MOMENTS_SCHEMA = (
    "matrix string, block bigint, label_block bigint, chunk bigint, array binary"
)
_TESTS_SCHEMA = (
    "matrix string, place bigint, number bigint, n_inside bigint, n_outside bigint, "
    "mean_inside double, mean_outside double, t double"
)


def welch_contrasts(
    cells_df: DataFrame,
    members_df: DataFrame,
    min_samples: int,
    block_width: int = BLOCK_WIDTH,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return in-group and out-group sizes and means, plus ``t``, per ``matrix, label, feature``.

    ``members_df`` holds distinct ``matrix, label, sample`` rows. Both groups need at least
    ``min_samples`` cells, which must be 2 or more. ``t`` is null if both have zero variance.
    """
    matrices = TiledMatrices(cells_df, 2 * min_samples, 1, block_width, tile_cells)
    eligible_labels_df = (
        members_df.groupBy("matrix", "label").count().where(f"count >= {min_samples}")
    )
    numbered_df = with_running_aggregates(
        eligible_labels_df.drop("count"), ["matrix"], ["label"], {"number": F.lit(1)}
    )
    labels = Lookup.of(numbered_df.withColumn("number", F.col("number") - 1))
    label_block = F.expr(f"number div {block_width}").alias("label_block")
    label_blocks = labels.narrow(lambda df: df.select("matrix", label_block).distinct())
    chunk_counts = matrices.features.narrow(
        lambda df: df.select("matrix", "chunks").distinct()
    )
    label_tiles_df = (
        chunk_counts.join(labels.join(members_df, ["matrix", "label"]), ["matrix"])
        .groupBy("matrix", "sample", label_block, chunk_index("sample").alias("chunk"))
        .agg(F.collect_list(F.col("number") % block_width).alias("columns"))
        .groupBy("matrix", "label_block", "chunk")
        .agg(F.collect_list(F.struct("sample", "columns")).alias("members"))
    )

    def compute_moments(tile: dict) -> np.ndarray:
        rows = deserialize_array(tile["array"])
        sample_to_row = {name: i for i, name in enumerate(tile["samples"])}
        width = 1 + max(
            (max(member["columns"]) for member in tile["members"] or []), default=-1
        )
        # One extra column represents all remaining labels, which none of these samples has.
        in_group = np.zeros((len(rows), width + 1), bool)
        for member in tile["members"] or []:
            if member["sample"] in sample_to_row:
                in_group[sample_to_row[member["sample"]], member["columns"]] = True
        group_moments = np.array(
            [compute_subset_moments(rows, mask)[0] for mask in (in_group, ~in_group)]
        )
        return group_moments[..., np.minimum(np.arange(block_width), width)]

    def run_t_tests(tile: dict, group_moments: np.ndarray) -> dict:
        feature_indices, label_indices = np.nonzero(
            group_moments[:, 0].min(axis=0) >= min_samples
        )
        n, mean, sum_squares = group_moments[
            :, :, feature_indices, label_indices
        ].swapaxes(0, 1)
        std_error = np.sqrt((sum_squares / (n - 1) / n).sum(axis=0))
        return {
            "matrix": pa.repeat(tile["matrix"], len(feature_indices)),
            "place": tile["block"] * block_width + feature_indices,
            "number": tile["label_block"] * block_width + label_indices,
            **dict(zip(("n_inside", "n_outside"), n.astype(np.int64))),
            **dict(zip(("mean_inside", "mean_outside"), mean)),
            "t": pa.array(
                (mean[0] - mean[1]) / np.where(std_error > 0, std_error, 1),
                mask=std_error == 0,
            ),
        }

    def join_label_tiles(condition: str) -> DataFrame:
        tiles_df = to_tiles(
            matrices.cells("value", condition), missing=np.nan, tasks=matrices.tasks
        )
        replicated_df = label_blocks.join(tiles_df, ["matrix"], costly=True)
        return replicated_df.join(
            label_tiles_df, ["matrix", "label_block", "chunk"], "left"
        )

    def compute_chunk_moments(tile: dict) -> dict:
        keys = {key: [tile[key]] for key in (*_BLOCK_PAIR_KEYS, "chunk")}
        return keys | {"array": [serialize_array(compute_moments(tile))]}

    results_df = map_rows(
        join_label_tiles("chunks = 1"),
        lambda t: run_t_tests(t, compute_moments(t)),
        _TESTS_SCHEMA,
    )
    if matrices.most_chunks > 1:
        partials_df = map_rows(
            join_label_tiles("chunks > 1"), compute_chunk_moments, _MOMENTS_SCHEMA
        )
        totals_df = merge_chunks(
            partials_df, _BLOCK_PAIR_KEYS, _merge_group_moments, matrices.most_chunks
        )
        merged_df = map_rows(
            totals_df,
            lambda row: run_t_tests(row, deserialize_array(row["array"])),
            _TESTS_SCHEMA,
        )
        results_df = results_df.union(merged_df)
    feature_names = matrices.features.select("matrix", "place", "feature")
    with_features_df = feature_names.join(results_df, ["matrix", "place"], costly=True)
    with_labels_df = labels.join(with_features_df, ["matrix", "number"], costly=True)
    return with_labels_df.select("matrix", "label", "feature", *results_df.columns[3:])


def _merge_group_moments(parts: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [reduce(Moments.plus, (Moments(*p) for p in group)) for group in zip(*parts)]
    )
