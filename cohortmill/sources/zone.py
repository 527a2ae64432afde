"""A folder of append-only Parquet tables with a status log.

Staging areas, validation reports and production databases are all zones. Each job run writes to its
own partitions, ``TABLE/run=ID``, so runs never conflict and nothing is ever overwritten or deleted.
A run's output is considered committed only once the log marks it as finished.
"""

import logging
import uuid
from collections.abc import Iterable
from enum import StrEnum
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.operators.materialize import measured
from cohortmill.sources import storage

logger = logging.getLogger(__name__)

LOG_TABLE = "change_set_log"
LOG_SCHEMA = "change_set_id string, status string, logged_at timestamp"


class Status(StrEnum):
    """Change set statuses, in lifecycle order."""

    STARTED_STAGING = "STARTED_STAGING"
    FINISHED_STAGING = "FINISHED_STAGING"
    STARTED_VALIDATION = "STARTED_VALIDATION"
    FINISHED_VALIDATION = "FINISHED_VALIDATION"
    STARTED_PUBLISHING = "STARTED_PUBLISHING"
    FINISHED_PUBLISHING = "FINISHED_PUBLISHING"


def filter_by_status(log: DataFrame, status: Status) -> DataFrame:
    """Return the log entries with the given status."""
    return log.where(f"status = '{status}'")


def new_run_id() -> str:
    """Generate a random ID for a job run."""
    return uuid.uuid4().hex[-14:]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Zone:
    """The tables and the status log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty zone in the shared scratch folder."""
        return cls(spark, storage.new_scratch_path(spark, cls.__name__.lower()))

    def path(self, table: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{table}"

    def append(
        self, table: str, df: DataFrame, run: str, **metrics: Column
    ) -> dict[str, Any]:
        """Append rows to a table and return the aggregate ``metrics`` computed over them.

        A run must not append to the same table from multiple threads.
        """
        partition_path = f"{self.path(table)}/run={run}"

        def write(df: DataFrame) -> DataFrame:
            df.write.parquet(partition_path, mode="append")
            logger.info("Wrote %s", partition_path)
            return df

        return measured(df, write, **metrics)[1]

    def read(
        self, table: str, schema: str, runs: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given runs (default: all), finished or not, including the ``run`` column.

        Only those runs' partitions are listed, so the cost doesn't grow with the zone.
        """
        schema = f"{schema}, run string"
        base_path = self.path(table)
        paths = (
            [base_path]
            if runs is None
            else [f"{base_path}/run={run}" for run in set(runs)]
        )
        existing_paths = storage.filter_existing_folders(self.spark, paths)
        if not existing_paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*map(storage.escape_glob, existing_paths))

    def mark(self, change_sets: DataFrame, status: Status, run: str) -> None:
        """Log a status for the change sets, using the same current timestamp for all of them."""
        entries = change_sets.selectExpr(
            "change_set_id", f"'{status}' AS status", "current_timestamp() AS logged_at"
        )
        self.append(LOG_TABLE, entries, run)

    def log(self) -> DataFrame:
        """Read the status log."""
        return self.read(LOG_TABLE, LOG_SCHEMA)
