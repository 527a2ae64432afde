"""File system helpers that use the Hadoop API to support any storage Spark can read."""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from itertools import compress

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from cohortmill.operators.concurrency import map_storage_calls

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalized path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def split_root(path: str) -> tuple[str, str]:
    """Split a path into its root (scheme, authority and leading slash, if any) and the rest."""
    return re.fullmatch(
        "((?:[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?)?/|)(.*)", path, re.S
    ).groups()


def qualify_all(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Qualify paths in bulk, calling Hadoop once per root and per path that needs normalizing."""
    cached_qualify = cache(partial(qualify, spark))

    def qualify_path(path: str) -> str:
        root, rest = split_root(path)
        return (
            cached_qualify(path)
            if {"", ".", ".."} & {*rest.split("/")}
            else f"{cached_qualify(root or '.')}/{rest}"
        )

    return list(map(qualify_path, paths))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def filter_existing_folders(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that are existing folders."""
    return list(compress(paths, map_storage_calls(partial(is_folder, spark), paths)))


def filter_existing_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that are existing files, skipping malformed paths."""

    def is_file(path: str) -> bool:
        try:
            fs, hadoop_path = _locate(spark, path)
            return fs.isFile(hadoop_path)
        except IllegalArgumentException:
            return False

    return list(compress(paths, map_storage_calls(is_file, paths)))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the qualified paths of a folder's direct children, or ``[]`` if it is not a folder."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return sorted(entry.getPath().toString() for entry in entries)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths of files matching a glob, excluding folders."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches if match.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors share.

    Where that is unset, the warehouse takes its place, unless it is a local folder on a cluster.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        warehouse_dir = spark.conf.get(WAREHOUSE_SETTING)
        if warehouse_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(f"{warehouse_dir}/checkpoints")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared checkpoint folder."""
    return f"{_SCRATCH_SCOPE.get() or get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _delete_scratch_path(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch paths that this thread created within the context."""
    with temporary_path(spark, "scope") as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def rotate_scratch_paths(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield unique scratch paths, deleting all but the two most recent."""
    active_paths: list[str] = []
    while True:
        if len(active_paths) == 2:
            _delete_scratch_path(spark, active_paths.pop(0))
        active_paths.append(new_scratch_path(spark, purpose))
        yield active_paths[-1]


def _delete_scratch_path(spark: SparkSession, scratch: str) -> None:
    fs, hadoop_path = _locate(spark, scratch)
    fs.delete(hadoop_path, True)
