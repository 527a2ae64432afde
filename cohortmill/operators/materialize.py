"""Lineage truncation using shared storage, so intermediate results survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cohortmill.sources import storage

type Store = Callable[[DataFrame], DataFrame]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Best for narrow results that are always read in full."""
    storage.get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as a scratch Parquet table.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which
    matters for large results and for loops, where estimation errors would compound.
    """
    return _write_and_read(rows, storage.new_scratch_path(rows.sparkSession, "table"))


def create_checkpoint_store(spark: SparkSession) -> Store:
    """Return a store like :func:`write_scratch`, for loops that need only the previous table."""
    paths = storage.rotate_scratch_paths(spark, "table")
    return lambda rows: _write_and_read(rows, next(paths))


def run_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materialising each result as Parquet before the next step.

    A step's scratch tables are deleted once its result is written, or if it fails. At most two
    results exist at a time, so storage usage doesn't grow with the number of steps.
    """
    spark = rows.sparkSession
    for step, path in zip(steps, storage.rotate_scratch_paths(spark, "table")):
        with storage.scratch_scope(spark):
            rows = _write_and_read(step(rows), path)
    return rows


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a store like :func:`write_scratch` whose tables are deleted on exit."""
    with storage.temporary_path(spark, "tables") as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def temporary_table(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Yield the DataFrame as a partitioned Parquet table that is deleted on exit."""
    with storage.temporary_path(rows.sparkSession, "table") as path:
        yield _write_and_read(rows, path, partition_by)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    # A row can be several megabytes, so check the page size before Parquet's default of 100 rows.
    writer = rows.write.option("parquet.page.size.row.check.min", 4)
    writer.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


def measured(
    rows: DataFrame, store: Store = checkpoint, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the DataFrame and return it with metrics observed in the same pass."""
    if not metrics:
        return store(rows), {}
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return store(rows.observe(observation, *metric_cols)), observation.get
