"""Study file sources, backed by a table of lines or by folders in storage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.paths import extract_upload
from cohortmill.operators.concurrency import map_storage_calls
from cohortmill.operators.materialize import Store, measured, write_scratch
from cohortmill.sources import storage
from cohortmill.sources.descriptors import (
    CASE_LIST_FOLDER,
    DESCRIPTOR_PREFIX,
    filter_descriptor_lines,
    build_property_maps,
)
from cohortmill.sources.files import FileLines, read_files, repartition_paths
from cohortmill.sources.small_files import list_descriptors

# Spark readers take their paths from the driver, so files are read in batches of this size.
FILES_PER_READ = 10_000


class NoDescriptorError(ValueError):
    """Raised when the given paths contain no usable descriptor."""


class UploadContents(NamedTuple):
    """Requested file contents. ``by_route`` holds each route's lines, if separately readable."""

    files: FileLines
    by_route: Mapping[int, DataFrame] | None = None


class Uploads(Protocol):
    """A source of study files, grouped into change sets."""

    def descriptors(self) -> DataFrame:
        """Return ``change_set_id, meta_path, properties`` for every descriptor."""

    def read(self, requests: DataFrame) -> UploadContents:
        """Return contents covering every existing file in the ``file_path, route`` requests."""


@dataclass(frozen=True)
class LineTable:
    """A table of lines with paths of the form UPLOAD/FOLDER/..., where UPLOAD is the change set ID.

    ``only`` selects a subset of uploads; their descriptors may still reference other uploads' files.
    """

    table: DataFrame
    only: Sequence[str] | None = None

    def descriptors(self) -> DataFrame:
        lines = filter_descriptor_lines(self.table)
        if self.only is not None:
            lines = lines.where(extract_upload("file_path").isin(list(self.only)))
        return build_property_maps(lines).withColumn(
            "change_set_id", extract_upload("meta_path")
        )

    def read(self, requests: DataFrame) -> UploadContents:
        return UploadContents(FileLines.of(self.table))


@dataclass(frozen=True)
class DescribedFiles:
    """Data files in storage, described by a ``change_set_id, meta_path, properties`` table.

    Each ``meta_path`` is a qualified path, and file names are resolved relative to its folder. Data
    files are read as text (optionally compressed), unless the name ends in ``.parquet``, which
    denotes a Parquet file or folder. The lines read are materialized using ``store``.
    """

    table: DataFrame
    store: Store = write_scratch

    def descriptors(self) -> DataFrame:
        return self.table

    def read(self, requests: DataFrame) -> UploadContents:
        return _read_by_route(requests, self.store)


@dataclass(frozen=True)
class StudyFolders:
    """Files in storage, specified as a list of study folders and globs per change set.

    A folder yields its ``meta_*`` files and its case lists. A glob yields only the ``meta_*``
    files that it matches. Data files are read as in :class:`DescribedFiles`; no other file is opened.
    """

    spark: SparkSession
    paths: Mapping[str, Sequence[str]]
    store: Store = write_scratch

    def descriptors(self) -> DataFrame:
        descriptor_paths = self._find_descriptors()
        files = descriptor_paths.selectExpr(
            "meta_path AS file_path", "'' AS lane"
        ).distinct()
        parts = read_files(files, self.store, FILES_PER_READ, by_suffix=False)
        if not parts:
            raise NoDescriptorError("The given paths match no descriptor.")
        lines, read_errors = FileLines.combine(self.spark, (part for _, part in parts))
        if first_error := read_errors.first():
            raise OSError(f"{first_error.file_path}: {first_error.fault}")
        return descriptor_paths.join(build_property_maps(lines), "meta_path")

    def read(self, requests: DataFrame) -> UploadContents:
        return _read_by_route(requests, self.store)

    def _find_descriptors(self) -> DataFrame:
        """List ``change_set_id, meta_path`` on executors, using Hadoop for deferred paths."""
        change_set_ids = [name for name, paths in self.paths.items() for _ in paths]
        input_paths = [path for paths in self.paths.values() for path in paths]
        qualified = storage.qualify_all(self.spark, input_paths)
        folders = _create_string_df(
            self.spark, change_set_id=change_set_ids, given=input_paths, path=qualified
        )
        listing, metrics = measured(
            list_descriptors(repartition_paths(folders, len(input_paths))),
            deferred=F.count_if("deferred"),
        )
        descriptor_paths = listing.where("NOT deferred").drop("deferred")
        if metrics["deferred"]:
            deferred = listing.where("deferred").collect()
            matches = map_storage_calls(
                self._descriptor_paths, [row.path for row in deferred]
            )
            change_set_ids = [
                row.change_set_id
                for row, paths in zip(deferred, matches)
                for _ in paths
            ]
            paths = [path for paths in matches for path in paths]
            descriptor_paths = descriptor_paths.union(
                _create_string_df(self.spark, change_set_id=change_set_ids, path=paths)
            )
        return descriptor_paths.withColumnRenamed("path", "meta_path").distinct()

    def _descriptor_paths(self, path: str) -> list[str]:
        if storage.is_folder(self.spark, path):
            case_lists = storage.list_folder(self.spark, f"{path}/{CASE_LIST_FOLDER}")
            candidates = storage.list_folder(self.spark, path)
        else:
            case_lists, candidates = [], storage.glob_files(self.spark, path)
        return case_lists + [
            p for p in candidates if basename(p).startswith(DESCRIPTOR_PREFIX)
        ]


def _create_string_df(spark: SparkSession, **columns: list[str]) -> DataFrame:
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def _read_by_route(requests: DataFrame, store: Store) -> UploadContents:
    """Read each file once, grouping files into tables by the set of routes that request them."""
    spark = requests.sparkSession
    group_key = F.expr("concat_ws(' ', sort_array(collect_set(string(route)))) AS lane")
    keyed_parts = read_files(
        requests.groupBy("file_path").agg(group_key), store, FILES_PER_READ
    )
    parts = [([*map(int, routes.split())], part) for routes, part in keyed_parts]
    by_route = {
        route: FileLines.combine(
            spark, (part for routes, part in parts if route in routes)
        ).lines
        for route in {route for routes, _ in parts for route in routes}
    }
    return UploadContents(
        FileLines.combine(spark, (part for _, part in parts)), by_route
    )
