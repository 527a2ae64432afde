"""The production database: append-only tables with one atomic commit per run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.concurrency import run_concurrently
from cohortmill.publishing.model import TABLES, DataModel
from cohortmill.sources import storage
from cohortmill.sources.commits import commit, get_latest_commit
from cohortmill.sources.zone import (
    LOG_TABLE,
    LOG_SCHEMA,
    Status,
    Zone,
    empty_table,
    new_run_id,
    filter_by_status,
)

REFUSALS_TABLE = "refusals"
OMISSIONS_TABLE = "omissions"
_OMISSIONS_SCHEMA = (
    "change_set_id string, cancer_study_identifier string, stage_meta_id string, "
    "target_table string, reason string, subject string, row_count bigint"
)


class ProductionDatabase(Zone):
    """A database stored under a root directory, which does not have to exist yet."""

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the database as of its latest commit."""
        version, record = get_latest_commit(self)
        return Snapshot(self, version, **record)

    def log(self) -> DataFrame:
        """Return all STARTED_PUBLISHING rows and the FINISHED_PUBLISHING rows of committed runs."""
        started_df = filter_by_status(super().log(), Status.STARTED_PUBLISHING).drop(
            "run"
        )
        return started_df.union(self.snapshot().published())

    def refusals(self) -> DataFrame:
        """Return the change sets and studies that each run refused to publish."""
        return self.read(REFUSALS_TABLE, TABLES["admission"].schema)

    def omissions(self) -> DataFrame:
        """Return the omission counts and reasons, deduplicated across runs."""
        return self.read(OMISSIONS_TABLE, _OMISSIONS_SCHEMA).drop("run").distinct()

    def clone(self, root: str) -> ProductionDatabase:
        """Create a shallow clone at ``root`` without copying data or modifying this database.

        The clone reads the committed run directories in place, which is safe as they are immutable.
        """
        source_snapshot = self.snapshot()
        runs = {
            run_id: run_root or self.root
            for run_id, run_root in source_snapshot.runs.items()
        }
        clone = ProductionDatabase(self.spark, root)
        replace(source_snapshot, production=clone, version=0, runs=runs).commit()
        return clone

    def compact(self) -> None:
        """Compact all committed runs into one with well-sized files, without affecting readers.

        The old directories are retained because older snapshots and clones may still read them.
        """
        base, run_id = self.snapshot(), new_run_id()
        if len(base.runs) < 2:
            return

        def compact_table(table: str, df: DataFrame) -> None:
            # The scan already packs small files into full partitions, so no shuffle is needed.
            sort_cols = [
                name
                for name in ("cancer_study_id", "change_set_id")
                if name in df.columns
            ]
            self.append(table, df.sortWithinPartitions(*sort_cols), run_id)

        tables = {table: base[table] for table in base.model["tables"]} | {
            LOG_TABLE: base.published()
        }
        run_concurrently(
            self.spark, [partial(compact_table, *entry) for entry in tables.items()]
        )
        replace(base, runs={run_id: None}).commit()


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a database that never exposes a partially written run.

    ``runs`` maps each committed run to its root directory, or to None for this database's root.
    ``last_keys`` holds the highest surrogate key of each keyed table, and ``removed_keys`` counts
    the keys below it that were removed when studies were replaced.
    """

    production: ProductionDatabase
    version: int
    runs: Mapping[str, str | None] = field(default_factory=dict)
    last_keys: Mapping[str, int] = field(default_factory=dict)
    removed_keys: Mapping[str, int] = field(default_factory=dict)
    model: Mapping[str, object] | None = None

    def __getitem__(self, table: str) -> DataFrame:
        if self.model and table not in self.model["tables"]:
            raise KeyError(f"{self.production.root} does not keep the table {table}.")
        df = self._read(table, TABLES[table].schema)
        unique_cols = TABLES[table].unique
        if not unique_cols or len(self.runs) < 2:
            return df
        revision_rank = F.row_number().over(
            Window.partitionBy(*unique_cols).orderBy(F.desc("revision"))
        )
        return df.withColumn("age", revision_rank).where("age = 1").drop("age")

    def only_runs(self, run_ids: Iterable[str]) -> Snapshot:
        """Return a copy of this snapshot restricted to the given runs."""
        return replace(self, runs={run_id: self.runs[run_id] for run_id in run_ids})

    def published(self) -> DataFrame:
        """Return the FINISHED_PUBLISHING log row of each published change set."""
        return filter_by_status(
            self._read(LOG_TABLE, LOG_SCHEMA), Status.FINISHED_PUBLISHING
        )

    def check_model(self, model: DataModel) -> None:
        """Raise if ``model`` differs from the database's, as that would leave tables incomplete."""
        if self.model and self.model != model.record():
            raise ValueError(f"{self.production.root} was published with {self.model}.")

    def with_run(
        self, run_id: str, model: DataModel, last_keys: Mapping[str, int]
    ) -> Snapshot:
        """Return an uncommitted copy of this snapshot that includes a run built on top of it."""
        return replace(
            self,
            runs={**self.runs, run_id: None},
            last_keys={**self.last_keys, **last_keys},
            model=model.record(),
        )

    def commit(self) -> None:
        """Commit this snapshot as the next version. Fails if another writer committed first."""
        field_names = ("runs", "last_keys", "removed_keys", "model")
        commit(
            self.production,
            self.version,
            {name: getattr(self, name) for name in field_names},
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        spark = self.production.spark
        paths = [
            storage.escape_glob(
                f"{run_root or self.production.root}/{table}/run={run_id}"
            )
            for run_id, run_root in self.runs.items()
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )
