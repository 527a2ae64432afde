"""Sample-by-feature matrices in one long-format table, split into dense tiles of bounded size.

Spark partitions, shuffles and sums the tiles; NumPy multiplies within each tile. A task holds only
a few tiles, regardless of the number of samples. A matrix's features, in practice genes, must fit
in a single vector.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import measured, write_scratch
from cohortmill.operators.memory import release_memory_after
from cohortmill.operators.sizing import estimate_num_tasks

TILE_CELLS = 2**20
MIN_TILE_SAMPLES = 64
_FAN_IN = 16

# SQL expressions that normalise a cell using its feature's statistics.
CENTRED_EXPR = "value - mean"
Z_SCORE_EXPR = "(value - mean) / spread"


def compute_feature_statistics(cells: DataFrame) -> DataFrame:
    """Compute each feature's ``mean`` and ``spread`` (sample stddev, or null if constant)."""
    return cells.groupBy("matrix", "feature").agg(
        F.expr("avg(value) AS mean"),
        F.expr(
            "CASE WHEN min(value) < max(value) THEN nullif(stddev(value), 0) END AS spread"
        ),
    )


def chunk_index(sample: str) -> Column:
    """Return an expression that hashes a sample to one of its matrix's ``chunks``."""
    return F.pmod(F.xxhash64(sample), F.col("chunks"))


class TiledMatrices:
    """Assigns distinct ``matrix, feature, sample, value`` cells to tiles.

    Features are indexed in sorted order (``place``) and split into ``blocks`` of ``block_width``,
    with a single block by default. Samples are hash-partitioned into enough ``chunks`` to keep each
    tile near ``tile_cells``. Matrices with too few samples or features are excluded. ``tasks`` is
    the number of tasks needed to hold all the cells.
    """

    def __init__(
        self,
        cells: DataFrame,
        min_samples: int = 1,
        min_features: int = 1,
        block_width: int | None = None,
        tile_cells: int = TILE_CELLS,
    ):
        stored = Lookup.of(cells, write_scratch)
        self._cells = stored.rows
        self.tasks = estimate_num_tasks(cells.sparkSession, stored.size)
        sample_counts = self._cells.groupBy("matrix").agg(
            F.count_distinct("sample").alias("samples")
        )
        matrix_window = Window.partitionBy("matrix")
        width = f"least(features, {block_width})" if block_width else "features"
        features = (
            compute_feature_statistics(self._cells)
            .join(sample_counts, "matrix")
            .withColumn(
                "place", F.row_number().over(matrix_window.orderBy("feature")) - 1
            )
            .withColumn("features", F.count("*").over(matrix_window))
            .where(f"samples >= {min_samples} AND features >= {min_features}")
            .selectExpr(
                "* EXCEPT (samples, features)",
                f"{width} AS width",
                f"ceil(features / {width}) AS blocks",
                f"ceil(samples / greatest({tile_cells} div {width}, {MIN_TILE_SAMPLES})) AS chunks",
            )
        )
        features, metrics = measured(
            features, size=estimate_size_bytes(features), chunks=F.max("chunks")
        )
        self.features = Lookup(features, metrics["size"])
        self.most_chunks: int = metrics["chunks"] or 1

    def cells(self, value: str, where: str) -> DataFrame:
        """Return cells matching ``where`` with their tile and the SQL expression ``value`` applied."""
        cells = self.features.where(where).join(self._cells, ["matrix", "feature"])
        return cells.withColumn("chunk", chunk_index("sample")).selectExpr(
            "matrix",
            "sample",
            "width",
            "blocks",
            "place div width AS block",
            "chunk",
            "place % width AS column",
            f"{value} AS value",
        )


def _to_dense(cells: pa.RecordBatch, missing: float) -> tuple[pa.Array, np.ndarray]:
    """Return a tile's sorted samples and a dense array with one row per sample."""
    samples = pc.unique(cells["sample"]).sort()
    rows = np.full((len(samples), cells["width"][0].as_py()), missing)
    indices = (
        pc.index_in(cells["sample"], samples).to_numpy(),
        cells["column"].to_numpy(),
    )
    rows[indices] = cells["value"].to_numpy(zero_copy_only=False)
    return samples, rows


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start offset of each group of consecutive rows with the same keys."""
    changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist()]


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted cells so that each batch holds complete samples from a single tile."""
    pending = []
    for batch in batches:
        cells = pa.concat_batches([*pending, batch])
        last_sample_offset = _find_group_offsets(cells, [*keys, "sample"])[-1]
        bounds = pairwise([*_find_group_offsets(cells, keys), last_sample_offset])
        yield from (cells[start:stop] for start, stop in bounds if start < stop)
        pending = [cells[last_sample_offset:]]
    yield from pending


def to_tiles(cells: DataFrame, missing: float, tasks: int) -> DataFrame:
    """Return one row per tile, with its ``samples`` and their values as a serialised ``array``.

    A cell with its keys takes about 12 times the memory of its value alone, so cells are streamed
    and each batch is converted to dense rows before the next is read.
    """
    keys = ["matrix", "blocks", "block", "chunk"]
    schema = (
        f"{cells.select(*keys).schema.toDDL()}, samples array<string>, array binary"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _split_batches_by_tile(release_memory_after(batches), keys)
        for tile, group in groupby(
            slices, lambda batch: [[batch[key][0].as_py()] for key in keys]
        ):
            samples, rows = zip(*(_to_dense(batch, missing) for batch in group))
            names = pa.concat_arrays(samples).to_pylist()
            yield pa.record_batch(
                [*tile, [names], [serialize_array(np.vstack(rows))]], arrow_schema
            )

    sorted_cells = cells.repartition(tasks, *keys).sortWithinPartitions(*keys, "sample")
    return sorted_cells.mapInArrow(build_tiles, schema)


def merge_chunks(
    partials: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[list[np.ndarray]], np.ndarray],
    chunks: int,
) -> DataFrame:
    """Tree-reduce the ``array`` column per key. Chunk indices must be less than ``chunks``."""
    group_keys = [*keys, "chunk"]

    def merge_group(group: pa.Table) -> pa.Table:
        arrays = [
            deserialize_array(array)
            for array in group.sort_by("previous")["array"].to_pylist()
        ]
        return build_group_row(
            group, group_keys, array=serialize_array(merge_fn(arrays))
        )

    partials = partials.select(*group_keys, "array")
    while chunks > 1:
        grouped = partials.withColumns(
            {"previous": F.col("chunk"), "chunk": F.expr(f"chunk div {_FAN_IN}")}
        )
        partials = grouped.groupBy(*group_keys).applyInArrow(
            merge_group, partials.schema
        )
        chunks = -(-chunks // _FAN_IN)
    return partials.drop("chunk")


def map_rows(df: DataFrame, map_fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Map each row, which holds an entire tile or model, to a batch of output rows."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.record_batch(map_fn(row))

    return df.mapInArrow(lambda batches: release_memory_after(convert(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[[Iterator[dict]], dict],
    schema: str,
) -> DataFrame:
    """Map each group of consecutive rows with the same keys, streamed row by row, to a batch."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _iter_rows(batches), lambda row: [row[key] for key in keys]
        ):
            yield pa.record_batch(map_fn(group))

    return df.mapInArrow(lambda batches: release_memory_after(convert(batches)), schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def build_group_row(group: pa.Table, keys: Sequence[str], **values: object) -> pa.Table:
    """Build a single-row table from the group's keys and the given values."""
    return pa.table(
        {key: group[key][:1] for key in keys} | {k: [v] for k, v in values.items()}
    )


def serialize_array(array: np.ndarray) -> bytes:
    """Serialise a NumPy array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def deserialize_array(data: bytes) -> np.ndarray:
    """Deserialise an array written by :func:`serialize_array`."""
    return np.load(io.BytesIO(data))
