"""Access to a staging area's committed data and problem report."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.operators.lookup import Lookup
from cohortmill.sources.zone import Status, Zone, filter_by_status
from cohortmill.staging.tables import META_TABLE, META_SCHEMA, StagingTable

logger = logging.getLogger(__name__)

PROBLEMS_TABLE = "staging_problems"
PROBLEMS_SCHEMA = (
    "change_set_id string, meta_path string, data_path string, staging_table string, "
    "problem string, detail string, cells bigint"
)


class StagingArea(Zone):
    """A zone of staging tables. A change set is visible to readers only after staging finishes.

    If multiple runs finish the same change set, the first to log completion takes precedence.
    """

    def finished(self) -> DataFrame:
        """Return ``change_set_id, run`` for each finished change set."""
        earliest_run = F.expr("min(struct(logged_at, run)).run AS run")
        return (
            filter_by_status(self.log(), Status.FINISHED_STAGING)
            .groupBy("change_set_id")
            .agg(earliest_run)
        )

    def descriptors(self) -> DataFrame:
        """Return the descriptors of finished change sets."""
        meta_df = self.read(META_TABLE, META_SCHEMA)
        return meta_df.join(
            self.finished(), ["change_set_id", "run"], "left_semi"
        ).drop("run")

    def table(self, table: StagingTable) -> DataFrame:
        """Read a staging table, filtered to finished change sets."""
        visible_ids = Lookup.of(self.descriptors().select("stage_meta_id"))
        staged_df = self.read(table.name, table.schema).drop("run")
        return visible_ids.join(staged_df, ["stage_meta_id"], "left_semi")

    def row_counts(self, tables: list[StagingTable]) -> DataFrame:
        """Return ``change_set_id, stage_meta_id, staging_table, row_count`` for finished change sets.

        Every descriptor also counts as one row of the ``meta`` table.
        """
        combined_df = self.read(META_TABLE, META_SCHEMA).selectExpr(
            "stage_meta_id", f"'{META_TABLE}' AS staging_table"
        )
        for table in tables:
            staged_df = self.read(table.name, table.schema)
            combined_df = combined_df.union(
                staged_df.selectExpr("stage_meta_id", f"'{table.name}'")
            )
        return (
            combined_df.groupBy("stage_meta_id", "staging_table")
            .count()
            .join(self.descriptors(), "stage_meta_id")
            .selectExpr(
                "change_set_id", "stage_meta_id", "staging_table", "count AS row_count"
            )
        )

    def problems(self, runs: Iterable[str] | None = None) -> DataFrame:
        """Return each run's problems: unsupported, absent or faulty files, and invalid numbers."""
        return self.read(PROBLEMS_TABLE, PROBLEMS_SCHEMA, runs)

    def report(self, problems: DataFrame, run_id: str) -> None:
        """Write any problems and log a warning. Columns that don't apply may be omitted."""
        totals = self.append(
            PROBLEMS_TABLE,
            problems.to(StructType.fromDDL(PROBLEMS_SCHEMA)),
            run_id,
            unloaded=F.expr("count_if(cells IS NULL)"),
            cells=F.expr("coalesce(sum(cells), 0)"),
        )
        if any(totals.values()):
            message = (
                "%d inputs could not be loaded and %d cells were no numbers; see %s"
            )
            logger.warning(
                message, totals["unloaded"], totals["cells"], self.path(PROBLEMS_TABLE)
            )

    def report_without_descriptors(self, change_sets: DataFrame, run_id: str) -> None:
        """Report change sets that can't be staged because they have no usable descriptor."""
        self.report(
            change_sets.selectExpr("change_set_id", "'no_descriptor' AS problem"),
            run_id,
        )
