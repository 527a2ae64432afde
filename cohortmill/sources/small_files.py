"""List folders and read small files in bulk on the executors, using Arrow.

Spark's readers look up every path from the driver, which costs far more than reading a file of a
few lines. This module distributes paths as rows instead. Paths that a task can't handle well, such
as large files, globs or file systems that Arrow can't reach, are returned flagged as ``deferred``.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.sources.descriptors import CASE_LIST_FOLDER, DESCRIPTOR_PREFIX
from cohortmill.sources.storage import split_root
from cohortmill.sources.streamed_files import resolve_filesystem

MAX_SMALL_FILE_BYTES = 4 * 2**20
_BATCH_ROWS = 2**15
_IO_ERRORS = (OSError, pa.ArrowException)
_LISTING_SCHEMA = pa.schema(
    {"change_set_id": pa.string(), "path": pa.string(), "deferred": pa.bool_()}
)
_LINES_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.binary(),
        "deferred": "bool",
    }
)

type _Locate = Callable[[str], tuple[FileSystem, str]]


def list_descriptors(folders_df: DataFrame) -> DataFrame:
    """List the descriptors in each folder as ``change_set_id, path, deferred`` rows.

    ``folders_df`` has the columns ``change_set_id, given, path``. If the qualified ``path`` is not
    a listable folder, the original ``given`` path is returned as deferred.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locator, rows = _make_cached_locator(), []
        for folder in (row for batch in batches for row in batch.to_pylist()):
            change_set_id, paths = folder["change_set_id"], _try_list_descriptors(
                folder["path"], locator
            )
            if paths is None:
                rows.append((change_set_id, folder["given"], True))
            else:
                rows += [(change_set_id, path, False) for path in paths]
            if len(rows) >= _BATCH_ROWS:
                yield _flush_to_batch(rows, _LISTING_SCHEMA)
        if rows:
            yield _flush_to_batch(rows, _LISTING_SCHEMA)

    return folders_df.mapInArrow(
        list_partition, "change_set_id string, path string, deferred boolean"
    )


def read_small_files(files_df: DataFrame) -> DataFrame:
    """Read each small text file in ``file_path`` as numbered lines. Other paths are deferred."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locator = _make_cached_locator()
        rows = []
        buffered_bytes = 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            if (content := _try_read_file(path, locator)) is None:
                rows.append((path, None, None, True))
            elif content:
                lines = content.removesuffix(b"\n").split(b"\n")
                for line_no, line in enumerate(lines, 1):
                    rows.append((path, line_no, line, False))
                    buffered_bytes += len(line)
                    if (
                        len(rows) >= _BATCH_ROWS
                        or buffered_bytes >= MAX_SMALL_FILE_BYTES
                    ):
                        buffered_bytes = 0
                        yield _flush_to_batch(rows, _LINES_ARROW_SCHEMA)
        if rows:
            yield _flush_to_batch(rows, _LINES_ARROW_SCHEMA)

    schema = "file_path string, line_no bigint, line_text binary, deferred boolean"
    lines_df = files_df.mapInArrow(read_partition, schema)
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def _try_list_descriptors(folder: str, locator: _Locate) -> list[str] | None:
    with suppress(*_IO_ERRORS):
        fs, fs_path = locator(folder)
        if fs.get_file_info(fs_path).type != FileType.Directory:
            return None
        file_types = {
            entry.base_name: entry.type
            for entry in fs.get_file_info(FileSelector(fs_path))
        }
        paths = [
            f"{folder}/{entry}"
            for entry in file_types
            if entry.startswith(DESCRIPTOR_PREFIX)
        ]
        if file_types.get(CASE_LIST_FOLDER) == FileType.Directory:
            case_lists = fs.get_file_info(FileSelector(f"{fs_path}/{CASE_LIST_FOLDER}"))
            paths += [
                f"{folder}/{CASE_LIST_FOLDER}/{entry.base_name}" for entry in case_lists
            ]
        # Exclude the checksum files that Hadoop writes alongside local files.
        return [
            path for path in paths if not re.fullmatch(r"file:.*/\.[^/]*\.crc", path)
        ]
    return None


def _try_read_file(path: str, locator: _Locate) -> bytes | None:
    with suppress(*_IO_ERRORS):
        fs, fs_path = locator(path)
        with fs.open_input_file(fs_path) as file:
            return file.read() if file.size() <= MAX_SMALL_FILE_BYTES else None
    return None


def _make_cached_locator() -> _Locate:
    """Wrap :func:`resolve_filesystem` to attempt only one connection per file system root."""

    @cache
    def connect(root: str) -> tuple[FileSystem, str] | None:
        with suppress(*_IO_ERRORS):
            return resolve_filesystem(root)
        return None

    def resolve_path(path: str) -> tuple[FileSystem, str]:
        root, relative_path = split_root(path)
        if not (connection := connect(root)):
            raise OSError(f"Arrow can't reach {root}.")
        return connection[0], f"{connection[1].rstrip('/')}/{relative_path}"

    return resolve_path


def _flush_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    batch = pa.record_batch([list(column) for column in zip(*rows)], schema)
    rows.clear()
    return batch
