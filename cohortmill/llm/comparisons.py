"""Tiled pairwise comparison within buckets of any size.

Candidate pairs are never materialised as rows. Each bucket is split into parts of bounded size, and
each pair of parts is compared in one tile. Members that need no comparison with each other, such as
a cluster of known duplicates, are *insiders* and are compared only with their bucket's *outsiders*.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import run_offsets
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.session import get_shuffle_partitions

type Kernel = Callable[[pa.RecordBatch, np.ndarray], Sequence[np.ndarray]]

PART_ROWS = 1024
_BYTES_PER_ROW = 4096
_TILE_KEYS = ("bucket", "low", "high")


def select_candidate_buckets(members: DataFrame) -> DataFrame:
    """Select the buckets whose members span more than one cluster (``camp``).

    ``members`` must be materialised, with columns ``bucket, id, bytes, clan, camp``. The members of
    a bucket's largest cluster are its insiders. Buckets with the same largest cluster are merged,
    so a large cluster that spans many buckets is shuffled only once. Returns ``bucket, id, bytes,
    clan, outsider``.
    """
    largest_cluster = F.min(F.struct(-F.col("count"), "camp"))["camp"].alias("largest")
    candidate_buckets = Lookup.of(
        members.groupBy("bucket", "camp")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster, F.count("*").alias("camps"), F.sum("count").alias("size"))
        .where("camps > 1")
    )
    return write_scratch(
        candidate_buckets.join(members, ["bucket"], uses="size")
        .groupBy(F.col("largest").alias("bucket"), "id", "bytes", "clan")
        .agg(F.max(F.col("camp") != F.col("largest")).alias("outsider"))
    )


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    kernel: Kernel,
    schema: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Compare the members of each bucket by calling ``kernel(tile, pairs)`` on every tile.

    ``members`` must be materialised, with columns ``bucket, id, bytes, clan, outsider``. A tile
    holds member rows joined to ``payloads`` on ``id``. ``pairs`` is a boolean mask of the tile's
    leading rows against all its rows. Across all tiles, it selects each pair in a bucket exactly
    once, excluding pairs that share a ``clan`` or are both insiders. The kernel returns the
    columns of ``schema``.
    """
    row_weight = F.greatest(F.col("bytes") / _BYTES_PER_ROW, F.lit(1))
    row_weight = F.least(row_weight, F.lit(part_rows)).cast("bigint")
    is_outsider = F.col("outsider")
    bucket_weights = Lookup.of(
        members.groupBy("bucket").agg(
            F.sum(F.when(is_outsider, row_weight).otherwise(0)).alias("outer"),
            F.sum(F.when(is_outsider, 0).otherwise(row_weight)).alias("inner"),
        )
    )
    fits_one_part = F.col("outer") + F.col("inner") <= part_rows
    outsider_parts, insider_parts = (
        F.ceil(F.col(side) / part_rows) for side in ("outer", "inner")
    )
    part_id = (
        F.when(fits_one_part, 0)
        .when(is_outsider, F.pmod(F.xxhash64("id"), outsider_parts))
        .otherwise(outsider_parts + F.pmod(F.xxhash64("id"), insider_parts))
    )
    num_replicas = (
        F.when(fits_one_part, 1)
        .when(is_outsider, outsider_parts + insider_parts)
        .otherwise(outsider_parts)
    )
    tiled_df = (
        bucket_weights.join(members, ["bucket"])
        .where("outer > 0")
        .join(payloads, "id")
        .withColumn("part", part_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .select(*_TILE_KEYS, "part", "outsider", "clan", *payloads.columns)
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "part", ~is_outsider, "id")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (kernel(tile, _pairs(tile)) for tile in _iter_tiles(batches))
        for chunk in batched(results, 256):
            columns = [np.concatenate(column) for column in zip(*chunk)]
            yield pa.record_batch(columns, [f"_{i}" for i in range(len(columns))])

    return tiled_df.mapInArrow(compare_partition, schema)


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEYS]
            for start, stop in pairwise(run_offsets(*keys).tolist()):
                yield tuple(key[start] for key in keys), batch[start:stop]

    for _, tile_slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in tile_slices])


def _pairs(tile: pa.RecordBatch) -> np.ndarray:
    low, high, part_ids, group_ids = (
        tile[name].to_numpy() for name in ("low", "high", "part", "clan")
    )
    num_left_rows = np.count_nonzero(
        (part_ids == low) & tile["outsider"].to_numpy(zero_copy_only=False)
    )
    upper_triangle = np.arange(num_left_rows)[:, None] < np.arange(len(tile))
    return (
        upper_triangle
        & (part_ids == high)
        & (group_ids[:num_left_rows, None] != group_ids)
    )
