"""The staging job."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from enum import Enum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.concurrency import computed_once, run_concurrently
from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import (
    checkpoint,
    measured,
    temporary_store,
    temporary_table,
)
from cohortmill.operators.sizing import get_task_bytes, estimate_num_tasks
from cohortmill.sources.change_sets import to_change_set_df
from cohortmill.sources.uploads import NoDescriptorError, StudyFolders, Uploads
from cohortmill.sources.zone import Status, filter_by_status
from cohortmill.staging.area import StagingArea
from cohortmill.staging.intake import FIXED_KEYS, Intake
from cohortmill.staging.layouts import RecordLayout
from cohortmill.staging.routes import STANDARD_ROUTES, Route
from cohortmill.staging.tables import META_TABLE, StagingTable

# Number of consecutive lines kept together when a route's rows are repartitioned for sorting.
_LINES_PER_BLOCK = 4096


class Strictness(Enum):
    """Controls which problems cause a change set to be rejected."""

    LENIENT = (
        "nothing: files that can't be loaded are skipped, as are types without a route"
    )
    WHOLE_FILES = "a file that is unsupported, absent or faulty"
    WHOLE_CELLS = "such a file, or any cell that should be a number but isn't"


class StagingRun:
    """A single attempt to stage the uploaded change sets that haven't finished staging yet.

    :meth:`complete` runs all steps in order. Files are validated before anything is written, so
    only the failure reason is stored for a change set that fails file validation.
    """

    def __init__(
        self,
        area: StagingArea,
        uploads: Uploads,
        routes: Sequence[Route] = STANDARD_ROUTES,
        strictness: Strictness = Strictness.WHOLE_FILES,
    ):
        self.area = area
        self.intake = Intake(
            uploads, routes, skip=filter_by_status(area.log(), Status.FINISHED_STAGING)
        )
        self.id = self.intake.run
        self.strictness = strictness
        self._routes = [route for route in self.intake.routes if route.loaded]
        self._unstored: set[Route | str] = {META_TABLE, *self._routes}
        self._bad_ids: list[DataFrame] = []

    @property
    def tables(self) -> list[StagingTable]:
        """The target tables of this run's routes."""
        return _get_target_tables(self._routes)

    @property
    def change_sets(self) -> DataFrame:
        """``change_set_id, accepted`` for each change set in this run, based on the checks so far."""
        if self.strictness is not Strictness.WHOLE_CELLS:
            return self._loadable
        rejected = (
            self.problems().where("cells > 0").selectExpr("change_set_id", "false")
        )
        return _aggregate_acceptance(self._loadable.union(rejected))

    def complete(self) -> DataFrame:
        """Run all staging steps and return :attr:`change_sets`."""
        self.start()
        if self._loadable.where("accepted").isEmpty():
            self.report()
        else:
            run_concurrently(self.area.spark, [self.store_descriptors, self.load])
            self.report()
            self.finish()
        return self.change_sets

    def start(self) -> None:
        """Log that staging has started."""
        self.area.mark(self._loadable, Status.STARTED_STAGING, self.id)

    def store_descriptors(self) -> None:
        """Write the catalog without its path columns, unless this run has already written it."""
        if META_TABLE not in self._unstored:
            return
        descriptors = self._accepted(self.intake.catalog).rows
        meta_df = descriptors.select(
            "stage_meta_id", *FIXED_KEYS, "other", "change_set_id"
        )
        self.area.append(
            META_TABLE, meta_df.sortWithinPartitions("stage_meta_id"), self.id
        )
        self._unstored.remove(META_TABLE)

    def load(self, routes: Sequence[Route] | None = None) -> None:
        """Append typed rows for the given routes (default: all), skipping any this run has loaded."""
        routes = [route for route in routes or self._routes if route in self._unstored]
        scan_routes = [route for route in routes if route.layout.reads_lines]
        get_route_index = self.intake.routes.index
        lines_by_route = self.intake.contents.by_route
        if lines_by_route is not None:
            self._append_tables(
                {
                    r: lines_by_route.get(
                        get_route_index(r), self.intake.lines.limit(0)
                    )
                    for r in routes
                }
            )
        elif len(scan_routes) < 2:
            self._append_tables(dict.fromkeys(routes, self.intake.lines))
        else:
            # Partition the lines by route once, so that each route scans only its own partition.
            with temporary_table(
                self._lines_by_route(scan_routes), "lane"
            ) as partitioned_lines:
                self._append_tables(
                    {
                        r: partitioned_lines.where(f"lane = {get_route_index(r)}")
                        for r in routes
                    }
                )
        self._unstored.difference_update(routes)

    def report(self) -> None:
        """Report the files that could not be loaded and the counts of invalid numeric cells."""
        ignored_outcomes = (
            ["ok", "unsupported"] if self.strictness is Strictness.LENIENT else ["ok"]
        )
        routing = self.intake.routing().withColumnRenamed("outcome", "problem")
        problems = routing.where(~F.col("problem").isin(ignored_outcomes))
        invalid_number_dfs = [
            *(
                _find_invalid_numbers(self.rows(table), table)
                for table in self.tables
                if table.has_numbers
            ),
            *self._bad_ids,
        ]
        if invalid_number_dfs:
            counts = (
                reduce(DataFrame.union, invalid_number_dfs)
                .groupBy("stage_meta_id", "staging_table")
                .agg(F.sum("bad_numbers").alias("cells"))
                .join(routing, ["stage_meta_id", "staging_table"])
                .withColumn("problem", F.lit("bad_numbers"))
            )
            problems = problems.unionByName(counts, allowMissingColumns=True)
        self.area.report(problems, self.id)

    def finish(self) -> None:
        """Mark the accepted change sets as finished, making them visible to readers."""
        if self._unstored:
            raise RuntimeError("The descriptors or some routes are not loaded yet.")
        self.area.mark(
            self.change_sets.where("accepted"), Status.FINISHED_STAGING, self.id
        )

    def rows(self, table: StagingTable) -> DataFrame:
        """Return the rows this run has written to a table, whether or not it has finished."""
        return self.area.read(table.name, table.schema, [self.id]).drop("run")

    def problems(self) -> DataFrame:
        """Return the problems reported by this run."""
        return self.area.problems([self.id]).drop("run")

    def loaded_files(self) -> DataFrame:
        """Return the committed row count for each file in the accepted change sets."""
        counts = self.area.row_counts(self.tables)
        file_counts = self._files.rows.join(
            counts, ["stage_meta_id", "staging_table"], "left"
        )
        return file_counts.select("meta_path", "staging_table", "row_count").fillna(0)

    @computed_once
    def _loadable(self) -> DataFrame:
        check_results = self.intake.catalog.rows.selectExpr(
            "change_set_id", "true AS accepted"
        )
        if self.strictness is not Strictness.LENIENT:
            file_results = self.intake.routing().selectExpr(
                "change_set_id", "outcome = 'ok'"
            )
            check_results = check_results.union(file_results)
        return checkpoint(_aggregate_acceptance(check_results))

    @computed_once
    def _files(self) -> Lookup:
        return self._accepted(self.intake.files)

    def _accepted(self, lookup: Lookup) -> Lookup:
        if self.strictness is Strictness.LENIENT:
            return lookup
        accepted = self._loadable.where("accepted")
        return Lookup.of(lookup.rows.join(accepted, "change_set_id", "left_semi"))

    def _lines_by_route(self, routes: Sequence[Route]) -> DataFrame:
        file_routes = self.intake.readable(routes, self._files).narrow(
            lambda files: files.selectExpr("file_path", "route AS lane").distinct()
        )
        return file_routes.join(self.intake.lines, ["file_path"])

    def _append_tables(self, lines: Mapping[Route, DataFrame]) -> None:
        files = {route: self.intake.readable([route], self._files) for route in lines}

        def append_table(table: StagingTable) -> None:
            route_dfs = [
                self._sorted_rows(r, lines[r], files[r])
                for r in lines
                if r.table == table
            ]
            self.area.append(
                table.name, reduce(DataFrame.unionByName, route_dfs), self.id
            )

        def count_invalid_ids(route: Route) -> None:
            invalid_ids = route.layout.bad_ids(lines[route], files[route], route.table)
            if invalid_ids is not None:
                totals = invalid_ids.groupBy("stage_meta_id").agg(
                    F.sum("bad_numbers").alias("bad_numbers")
                )
                self._bad_ids.append(
                    checkpoint(_find_invalid_numbers(totals, route.table))
                )

        append_jobs = [
            partial(append_table, table) for table in _get_target_tables(lines)
        ]
        run_concurrently(
            self.area.spark,
            append_jobs + [partial(count_invalid_ids, route) for route in lines],
        )

    def _sorted_rows(self, route: Route, lines: DataFrame, files: Lookup) -> DataFrame:
        passthrough_columns = (
            ["stage_meta_id", "line_no"]
            if route.table.keeps_line_no
            else ["stage_meta_id"]
        )
        if num_partitions := self._sorting_tasks(route, lines):
            df = route.layout.read(
                lines, files, route.table, ["stage_meta_id", "line_no"]
            )
            block_index = F.expr(f"line_no div {_LINES_PER_BLOCK}")
            df = df.repartition(num_partitions, "stage_meta_id", block_index)
            df = df.select(*passthrough_columns, *df.columns[2:]).sortWithinPartitions(
                *route.table.order
            )
        else:
            df = route.layout.read_sorted(
                lines, files, route.table, passthrough_columns
            )
        if route.supplement:
            supplemental_df = route.supplement(self._accepted(self.intake.catalog).rows)
            df = df.unionByName(
                supplemental_df.sortWithinPartitions(*route.table.order)
            )
        return df

    def _sorting_tasks(self, route: Route, lines: DataFrame) -> int | None:
        """Return the sort task count if records read from storage exceed one task, else ``None``."""
        if self.intake.contents.by_route is None or not isinstance(
            route.layout, RecordLayout
        ):
            return None
        spark = self.area.spark
        size_bytes = lines.agg(estimate_size_bytes(lines)).first()[0]
        return (
            estimate_num_tasks(spark, size_bytes)
            if size_bytes > get_task_bytes(spark)
            else None
        )


def _find_invalid_numbers(df: DataFrame, table: StagingTable) -> DataFrame:
    table_name_sql = f"'{table.name}' AS staging_table"
    return df.where("bad_numbers > 0").selectExpr(
        "stage_meta_id", table_name_sql, "bad_numbers"
    )


def _aggregate_acceptance(check_results: DataFrame) -> DataFrame:
    return check_results.groupBy("change_set_id").agg(
        F.bool_and("accepted").alias("accepted")
    )


def _get_target_tables(routes: Iterable[Route]) -> list[StagingTable]:
    return list(dict.fromkeys(route.table for route in routes))


def stage(
    area: StagingArea,
    uploads: Uploads,
    routes: Sequence[Route] = STANDARD_ROUTES,
    strictness: Strictness = Strictness.WHOLE_FILES,
) -> DataFrame:
    """Stage uploads and return ``change_set_id, accepted`` for each change set attempted.

    Finished change sets are skipped, so the job is safe to rerun after any failure.
    See :meth:`StagingArea.problems` for why a change set was rejected.
    """
    return StagingRun(area, uploads, routes, strictness).complete()


def stage_folders(
    area: StagingArea,
    paths: Sequence[str] | Mapping[str, Sequence[str]],
    routes: Sequence[Route] = STANDARD_ROUTES,
    strictness: Strictness = Strictness.WHOLE_FILES,
) -> StagingRun:
    """Stage study folders and globs from storage, and return the completed run.

    A list of paths becomes one change set with a new ID. A mapping is keyed by change set ID. Change
    sets without a descriptor are reported, and :class:`NoDescriptorError` is raised if none has one.
    """
    change_sets = paths if isinstance(paths, Mapping) else {str(uuid.uuid4()): paths}
    with temporary_store(area.spark) as store:
        run = StagingRun(
            area, StudyFolders(area.spark, change_sets, store), routes, strictness
        )
        _require_descriptors(run, list(change_sets))
        run.complete()
    return run


def _require_descriptors(run: StagingRun, change_sets: Sequence[str]) -> None:
    with_descriptors = run.intake.catalog.rows.select("change_set_id").distinct()
    without_descriptors, metrics = measured(
        to_change_set_df(run.area.spark, change_sets)
        .join(with_descriptors, "change_set_id", "left_anti")
        .join(run.area.finished(), "change_set_id", "left_anti"),
        count=F.count("*"),
    )
    if metrics["count"] == len(change_sets):
        raise NoDescriptorError(
            "The given paths hold no descriptor with a 'key: value' line."
        )
    if metrics["count"]:
        run.area.report_without_descriptors(without_descriptors, run.id)
