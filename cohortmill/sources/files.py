"""Read an explicit list of files from storage, regardless of file name or format."""

import math
from collections.abc import Iterable
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.paths import extract_file_name
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.materialize import Store, checkpoint, measured
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources import storage
from cohortmill.sources.lines import LINES_SCHEMA, read_lines
from cohortmill.sources.small_files import read_small_files
from cohortmill.sources.streamed_files import (
    CODECS,
    PARQUET_SUFFIX,
    stream_parquet,
    stream_text,
)
from cohortmill.sources.zone import empty_table

# Fewer folders or small files than this don't justify the overhead of a task.
_PATHS_PER_TASK = 256


class FileLines(NamedTuple):
    """A lines DataFrame, plus ``file_path, fault`` rows for files that were not fully read."""

    lines: DataFrame
    faults: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> Self:
        """Split rows into lines and read errors using the ``fault`` column, if present."""
        if "fault" not in lines_df.columns:
            return cls(
                lines_df,
                empty_table(lines_df.sparkSession, "file_path string, fault string"),
            )
        faults_df = lines_df.where("fault IS NOT NULL").select("file_path", "fault")
        return cls(lines_df.where("fault IS NULL").drop("fault"), faults_df)

    @classmethod
    def combine(cls, spark: SparkSession, results: Iterable[Self]) -> Self:
        """Union the lines and the faults of multiple read results."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        results = list(results) or [cls.of(empty_table(spark, LINES_SCHEMA))]
        return cls(*(reduce(union, dfs) for dfs in zip(*results)))


def read_files(
    files_df: DataFrame, store: Store, files_per_read: int, by_suffix: bool = True
) -> list[tuple[str, FileLines]]:
    """Read distinct, fully qualified ``file_path`` values into ``(lane, FileLines)`` pairs.

    Paths that are not files produce no lines. With ``by_suffix``, compression and Parquet format
    are inferred from the file extension. Paths are distributed to tasks as rows. Only deferred
    paths, such as large files that need splitting, are passed to Spark's reader, in batches of
    ``files_per_read``.
    """
    spark = files_df.sparkSession
    files_df = checkpoint(
        files_df.select("file_path", "lane", _reader_type(by_suffix).alias("kind"))
    )

    def read_group(lane: str, kind: str, num_paths: int) -> list[DataFrame]:
        paths_df = files_df.where(
            (F.col("lane") == lane) & (F.col("kind") == kind)
        ).select("file_path")
        if kind == "plain":
            return _read_plain(
                repartition_paths(paths_df, num_paths), store, files_per_read
            )
        paths_df = repartition_paths(paths_df, num_paths, per_task=1)
        lines_df = (
            stream_parquet(paths_df)
            if kind == "parquet"
            else stream_text(paths_df, by_suffix)
        )
        return [store(lines_df)]

    groups = sorted(files_df.groupBy("lane", "kind").count().collect())
    results = run_concurrently(spark, [partial(read_group, *group) for group in groups])
    return [
        (group.lane, FileLines.of(df))
        for group, dfs in zip(groups, results)
        for df in dfs
    ]


def repartition_paths(
    paths_df: DataFrame, num_paths: int, per_task: int = _PATHS_PER_TASK
) -> DataFrame:
    """Repartition to about ``per_task`` paths per task, capped at the shuffle partition count."""
    num_partitions = min(
        math.ceil(num_paths / per_task), get_shuffle_partitions(paths_df.sparkSession)
    )
    return paths_df.repartition(max(num_partitions, 1), *paths_df.columns)


def _reader_type(by_suffix: bool) -> Column:
    """Choose a reader for each file. Paths that Spark would skip or misread are streamed."""
    suffix = F.substring_index("file_path", ".", -1)
    is_hidden = extract_file_name("file_path").rlike(r"^[._]|\._COPYING_\z")
    has_colon = F.regexp_replace("file_path", "^[^/]*(//[^/]*)?", "").contains(":")
    return (
        F.when(F.lit(by_suffix) & (suffix == PARQUET_SUFFIX), "parquet")
        .when(suffix.isin(*CODECS) | is_hidden | has_colon, "streamed")
        .otherwise("plain")
    )


def _read_plain(
    files_df: DataFrame, store: Store, files_per_read: int
) -> list[DataFrame]:
    spark = files_df.sparkSession
    lines_df, metrics = measured(
        read_small_files(files_df), store, deferred=F.count_if("deferred")
    )
    dfs = [lines_df.where("NOT deferred").drop("deferred")]
    if metrics["deferred"]:
        deferred_rows = lines_df.where("deferred").select("file_path").collect()
        paths = storage.filter_existing_files(
            spark, [row.file_path for row in deferred_rows]
        )
        dfs += [
            read_lines(spark, batch, store) for batch in batched(paths, files_per_read)
        ]
    return dfs
