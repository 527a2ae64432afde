"""Stream files on the executors using Arrow, so that a corrupt file does not fail the job.

Handles compressed files, Parquet data, and text files whose names Spark's readers don't support,
such as ``_all.txt`` or ``t 10:30.txt``. All readers return lines and report read errors as rows
with a non-null ``fault``.
"""

import io
import re
from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.functions.text import BYTE_ORDER_MARK
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.lines import LINES_SCHEMA

PARQUET_SUFFIX = "parquet"
# Maps compressed file extensions to Arrow codec names.
CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "lz4": "lz4",
    "snappy": "snappy",
    "zst": "zstd",
    "zstd": "zstd",
}

_BATCH_CHARACTERS = 2**23
_BATCH_CELLS = 2**18
_ROW_GROUPS_SCHEMA = (
    "file_path string, part string, row_group int, line_no bigint, header array<string>, "
    "places array<int>, fault string"
)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def stream_text(files_df: DataFrame, decompress: bool) -> DataFrame:
    """Read each existing file in ``file_path`` as numbered lines, within a single task."""

    def read_text_lines(file_path: str) -> Iterator[dict]:
        fs, fs_path = resolve_filesystem(file_path)
        if fs.get_file_info(fs_path).type != FileType.File:
            return
        codec = CODECS.get(fs_path.rpartition(".")[2]) if decompress else None
        stream = fs.open_input_stream(fs_path, compression=codec)
        line_no = 1
        with io.TextIOWrapper(stream, "utf-8", "replace", "\n") as reader:
            while lines := reader.readlines(_BATCH_CHARACTERS):
                stripped_lines = [line.removesuffix("\n") for line in lines]
                yield {
                    "line_no": range(line_no, line_no + len(lines)),
                    "line_text": stripped_lines,
                }
                line_no += len(lines)

    return _read_with_error_capture(
        files_df, read_text_lines, f"{LINES_SCHEMA}, fault string"
    )


def stream_parquet(files_df: DataFrame) -> DataFrame:
    """Read each Parquet file or folder as a header line followed by lines with ``cells``.

    Part files may differ in their columns, column order and column name spelling.
    Primitive values are cast to strings. Row groups are read in parallel.
    """
    row_groups_df = _read_with_error_capture(
        files_df, _list_row_groups, _ROW_GROUPS_SCHEMA
    )
    repartitioned_df = row_groups_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_path", "line_no"
    )
    return _read_with_error_capture(
        repartitioned_df,
        _read_parquet_lines,
        f"{LINES_SCHEMA}, cells array<string>, fault string",
    )


def _read_with_error_capture(
    df: DataFrame, read_fn: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Emit the columns ``read_fn`` yields for each input row, capturing read errors as faults."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(path: str, columns: dict) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        columns["file_path"] = pa.repeat(path, num_rows)
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(num_rows, f.type)) for f in arrow_schema],
            arrow_schema,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from (
                    build_batch(row["file_path"], columns) for columns in read_fn(**row)
                )
            except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
                yield build_batch(
                    row["file_path"], {"fault": [f"it can't be read: {error}"]}
                )

    return df.mapInArrow(read_partition, schema)


def _list_row_groups(file_path: str) -> Iterator[dict]:
    """Yield a header row, then one row per row group with its column indices in ``places``."""
    fs, fs_path = resolve_filesystem(file_path)
    part_files = [fs.get_file_info(fs_path)]
    if part_files[0].type == FileType.Directory:
        entries = fs.get_file_info(FileSelector(fs_path))
        part_files = [
            part for part in entries if not part.base_name.startswith((".", "_"))
        ]
    part_metadata = {}
    for path in sorted(
        part.path for part in part_files if part.type != FileType.NotFound
    ):
        footer = pq.read_metadata(path, filesystem=fs)
        row_counts = [
            footer.row_group(group).num_rows for group in range(footer.num_row_groups)
        ]
        part_metadata[path] = footer.schema.to_arrow_schema().names, row_counts
    if not part_metadata:
        return
    header, indices_by_part = _merge_headers(
        [names for names, _ in part_metadata.values()]
    )
    yield {"line_no": [1], "header": [header]}
    line_no = 2
    for (path, (_, row_counts)), indices in zip(part_metadata.items(), indices_by_part):
        for group, num_rows in enumerate(row_counts):
            yield {
                "part": [path],
                "row_group": [group],
                "line_no": [line_no],
                "places": [indices],
            }
            line_no += num_rows


def _merge_headers(
    headers: list[list[str]],
) -> tuple[list[str], list[list[int | None]]]:
    """Return the merged header and each column's index in each part file (None if missing).

    Names that differ only by case or by ``.`` versus ``_`` are treated as the same column, unless
    a single part file contains both.
    """

    def normalize(name: str) -> str:
        return name.lower().replace(".", "_")

    def disambiguate(names: list[str]) -> list[tuple[str, int]]:
        first_index: dict[str, int] = {}
        return [
            (name, first_index.setdefault(name, i) - i) for i, name in enumerate(names)
        ]

    duplicates = {
        name
        for names in headers
        for name, offset in disambiguate([*map(normalize, names)])
        if offset
    }
    keys = [
        disambiguate([n if normalize(n) in duplicates else normalize(n) for n in names])
        for names in headers
    ]
    names_by_key: dict[tuple[str, int], str] = {}
    for key, name in zip(chain(*keys), chain(*headers)):
        names_by_key.setdefault(key, name)
    indexes = ({key: i for i, key in enumerate(part_keys)} for part_keys in keys)
    return list(names_by_key.values()), [
        list(map(index.get, names_by_key)) for index in indexes
    ]


def _read_parquet_lines(
    file_path: str,
    part: str | None,
    row_group: int | None,
    line_no: int | None,
    header: list[str] | None,
    places: list[int | None] | None,
    fault: str | None,
) -> Iterator[dict]:
    if fault:
        yield {"fault": [fault]}
    elif header is not None:
        # Sanitize column names so the header isn't parsed as a comment or split on embedded tabs.
        text = "\t".join(name.replace("\t", " ") for name in header).lstrip(
            f"#{BYTE_ORDER_MARK}"
        )
        yield {"line_no": [line_no], "line_text": [text or " "]}
    else:
        with pq.ParquetFile(part, filesystem=resolve_filesystem(file_path)[0]) as file:
            for batch in file.iter_batches(
                _BATCH_CELLS // (len(places) + 1) + 1, [row_group]
            ):
                line_numbers, cells = range(
                    line_no, line_no + len(batch)
                ), _to_cell_arrays(batch, places)
                yield {
                    "line_no": line_numbers,
                    "line_text": pa.repeat(" ", len(batch)),
                    "cells": cells,
                }
                line_no += len(batch)


def _to_cell_arrays(batch: pa.RecordBatch, places: list[int | None]) -> pa.Array:
    num_rows, num_cols = len(batch), len(places)
    columns = (
        pa.nulls(num_rows) if index is None else batch.column(index) for index in places
    )
    column_major = pa.concat_arrays([column.cast(pa.string()) for column in columns])
    row_major = column_major.take(
        np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, row_major
    )
