"""Fit one small model per matrix, for thousands of matrices of widely varying size at once.

MLlib fits one model per job. Here all models are trained together with the same iteration: combine
the row statistics, then update the model. A matrix that fits in one task iterates within that task,
while a larger one needs one pass over its slabs (stacked tiles) per step. The iteration doesn't
depend on how rows are partitioned, so both paths give the same model up to rounding error.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import (
    checkpoint,
    create_checkpoint_store,
    measured,
)
from cohortmill.operators.matrices import (
    TiledMatrices,
    map_rows,
    map_groups,
    merge_chunks,
    serialize_array,
    to_tiles,
    deserialize_array,
)

# A model that has not converged after this many steps is used as is, regardless of size.
MAX_STEPS = 300
TILES_PER_SLAB = 8
_SLAB_SCHEMA = "matrix string, chunk bigint, samples array<string>, array binary"
_MODEL_SCHEMA = "matrix string, model binary, converged boolean"


class Learner(Protocol):
    """An iterative algorithm that needs only mergeable statistics of a matrix's rows."""

    output_schema: str

    def start(self, n_features: int) -> np.ndarray:
        """Return the initial model for a matrix with ``n_features`` features."""

    def statistics(
        self, rows: np.ndarray, samples: list[str], model: np.ndarray
    ) -> np.ndarray:
        """Compute the partial statistics of a batch of rows for the next model update."""

    def combine(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the statistics of two batches of rows."""

    def improve(
        self, model: np.ndarray, statistics: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Return the updated model and whether it has converged."""

    def apply(self, rows: np.ndarray, model: np.ndarray) -> dict[str, np.ndarray]:
        """Apply the model to a batch of rows and return the output columns."""


def fit_and_apply(
    matrices: TiledMatrices,
    value: str,
    learner: Learner,
    max_steps: int = MAX_STEPS,
    tiles_per_slab: int = TILES_PER_SLAB,
) -> DataFrame:
    """Fit one model per matrix and return ``matrix, sample`` with the learner's output columns.

    ``value`` is a SQL expression. Missing cells are treated as 0.
    """
    schema = f"matrix string, sample string, {learner.output_schema}"

    def build_output(slab: dict, rows: np.ndarray, model: np.ndarray) -> dict:
        keys = {"matrix": [slab["matrix"]] * len(rows), "sample": slab["samples"]}
        return keys | learner.apply(rows, model)

    def fit_in_task(tiles: Iterator[dict]) -> dict:
        slab, rows = _stack_tiles(tiles)
        model = learner.start(rows.shape[1])
        for _ in range(max_steps):
            model, converged = learner.improve(
                model, learner.statistics(rows, slab["samples"], model)
            )
            if converged:
                break
        return build_output(slab, rows, model)

    def apply_model(slab: dict) -> dict:
        return build_output(
            slab, deserialize_array(slab["array"]), deserialize_array(slab["model"])
        )

    def map_slabs(
        condition: str, func: Callable[[Iterator[dict]], dict], output_schema: str
    ) -> DataFrame:
        tiles_df = (
            to_tiles(
                matrices.cells(value, condition), missing=0.0, tasks=matrices.tasks
            )
            .withColumns(
                {"tile": F.col("chunk"), "chunk": F.expr(f"chunk div {tiles_per_slab}")}
            )
            .repartition(matrices.tasks, "matrix", "chunk")
            .sortWithinPartitions("matrix", "chunk", "tile")
        )
        return map_groups(tiles_df, ["matrix", "chunk"], func, output_schema)

    is_large = f"chunks > {tiles_per_slab}"
    small_results_df = map_slabs(f"NOT {is_large}", fit_in_task, schema)
    if matrices.most_chunks <= tiles_per_slab:
        return small_results_df
    slabs_df = checkpoint(map_slabs(is_large, _tiles_to_slab, _SLAB_SCHEMA))
    shapes_df = (
        matrices.features.rows.where(is_large).select("matrix", "width").distinct()
    )
    max_slabs = -(-matrices.most_chunks // tiles_per_slab)
    models = _fit_in_passes(slabs_df, shapes_df, max_slabs, learner, max_steps)
    large_results_df = map_rows(models.join(slabs_df, ["matrix"]), apply_model, schema)
    return small_results_df.union(large_results_df)


def _stack_tiles(tiles: Iterator[dict]) -> tuple[dict, np.ndarray]:
    """Return a slab's ``matrix, chunk, samples`` and the vertically stacked rows of its tiles."""
    samples, arrays = [], []
    for tile in tiles:
        samples += tile["samples"]
        arrays.append(deserialize_array(tile.pop("array")))
    return {
        "matrix": tile["matrix"],
        "chunk": tile["chunk"],
        "samples": samples,
    }, np.vstack(arrays)


def _tiles_to_slab(tiles: Iterator[dict]) -> dict:
    """Stack tiles into one row, so they join to their model once and yield one partial result."""
    slab, rows = _stack_tiles(tiles)
    return {name: [value] for name, value in slab.items()} | {
        "array": [serialize_array(rows)]
    }


def _fit_in_passes(
    slabs_df: DataFrame,
    shapes_df: DataFrame,
    max_slabs: int,
    learner: Learner,
    max_steps: int,
) -> Lookup:
    def init_model(shape: dict) -> dict:
        model = learner.start(shape["width"])
        return {
            "matrix": [shape["matrix"]],
            "model": [serialize_array(model)],
            "converged": [False],
        }

    def compute_slab_stats(slab: dict) -> dict:
        stats = learner.statistics(
            deserialize_array(slab["array"]),
            slab["samples"],
            deserialize_array(slab["model"]),
        )
        return {
            "matrix": [slab["matrix"]],
            "chunk": [slab["chunk"]],
            "array": [serialize_array(stats)],
        }

    def update_model(row: dict) -> dict:
        model, converged = learner.improve(
            deserialize_array(row["model"]), deserialize_array(row["array"])
        )
        return {
            "matrix": [row["matrix"]],
            "model": [serialize_array(model)],
            "converged": [bool(converged)],
        }

    def merge_stats(parts: list[np.ndarray]) -> np.ndarray:
        return reduce(learner.combine, parts)

    store = create_checkpoint_store(slabs_df.sparkSession)

    def checkpoint_models(models_df: DataFrame) -> tuple[Lookup, int]:
        """Checkpoint the models and return them with the size in bytes of the unconverged ones."""
        active_bytes_expr = F.expr(
            "sum(if(converged, 0, 64 + octet_length(matrix) + octet_length(model)))"
        )
        checkpointed_df, metrics = measured(
            models_df,
            store,
            size=estimate_size_bytes(models_df),
            moving=active_bytes_expr,
        )
        return Lookup(checkpointed_df, metrics["size"]), metrics["moving"]

    models, active_bytes = checkpoint_models(
        map_rows(shapes_df, init_model, _MODEL_SCHEMA)
    )
    bytes_at_last_prune = active_bytes
    for _ in range(max_steps):
        if not active_bytes:
            break
        active_models = Lookup(
            models.rows.where("NOT converged").drop("converged"), active_bytes
        )
        if 2 * active_bytes <= bytes_at_last_prune:
            slabs_df = checkpoint(
                active_models.select("matrix").join(slabs_df, ["matrix"], "left_semi")
            )
            bytes_at_last_prune = active_bytes
        schema = "matrix string, chunk bigint, array binary"
        partials_df = map_rows(
            active_models.join(slabs_df, ["matrix"]), compute_slab_stats, schema
        )
        totals_df = merge_chunks(partials_df, ["matrix"], merge_stats, max_slabs)
        updated_df = map_rows(
            totals_df.join(active_models.rows, "matrix"), update_model, _MODEL_SCHEMA
        )
        models, active_bytes = checkpoint_models(
            models.rows.where("converged").union(updated_df)
        )
    return models
