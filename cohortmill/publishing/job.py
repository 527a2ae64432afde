"""The publishing job."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.lookup import BroadcastBudget
from cohortmill.publishing.admission import (
    IS_ADMITTED,
    STUDY,
    get_finished_change_sets,
    build_publish_queue,
)
from cohortmill.publishing.keys import KeyedEntityRegistry
from cohortmill.publishing.model import CORE_MODEL, DataModel
from cohortmill.publishing.omissions import omissions
from cohortmill.publishing.production import (
    OMISSIONS_TABLE,
    REFUSALS_TABLE,
    ProductionDatabase,
)
from cohortmill.publishing.roster import STUDIES
from cohortmill.publishing.rows import new_rows
from cohortmill.sources.change_sets import ChangeSets, to_change_set_df, only
from cohortmill.sources.zone import Status, new_run_id

logger = logging.getLogger(__name__)


class PublishRun:
    """A single attempt to publish the finished change sets that are not yet in the database.

    :meth:`complete` runs all steps in order. Writes are not visible until :meth:`finish` commits,
    so a run that stops earlier leaves the tables unchanged and consumes no surrogate keys.
    """

    def __init__(
        self,
        dataset: Dataset,
        production: ProductionDatabase,
        change_sets: ChangeSets | None = None,
        model: DataModel = CORE_MODEL,
    ):
        self.id = new_run_id()
        self.production = production
        self.model = model
        self.base = production.snapshot()
        self.base.check_model(model)
        self._unwritten = set(model.tables)
        self._budget = BroadcastBudget(production.spark)

        self._finished = get_finished_change_sets(dataset["change_set_log"])
        requested = dataset["staged_meta"] if change_sets is None else change_sets
        self._requested = to_change_set_df(production.spark, requested)
        selected_df = only(self._finished, change_sets)
        pending_df = selected_df.join(
            self.base.published(), "change_set_id", "left_anti"
        )
        queue, self.change_set_count = build_publish_queue(pending_df)
        self.roster = KeyedEntityRegistry(dataset, queue, self.base, model.events)

    def complete(self) -> None:
        """Publish the queue. If it is empty, write only the refusals, provided any are new."""
        if self.change_set_count:
            self.start()
            write_omissions = partial(
                report_omissions, self.roster, self.model, self.id
            )
            run_concurrently(
                self.production.spark, [self.write, self.report, write_omissions]
            )
            self.finish()
        else:
            new_refusals_df = self.refusals().join(
                self.production.refusals(), "change_set_id", "left_anti"
            )
            if not new_refusals_df.isEmpty():
                self.report()

    def start(self) -> None:
        """Log that publishing has started."""
        self.production.mark(self.roster.queue.rows, Status.STARTED_PUBLISHING, self.id)

    def write(self, tables: Sequence[str] | None = None) -> None:
        """Write the given tables concurrently, defaulting to all tables in the model.

        Each write waits only for the keys it needs and for enough broadcast budget.
        """
        pending_tables = [
            table for table in tables or self.model.tables if table in self._unwritten
        ]
        run_concurrently(
            self.production.spark,
            [partial(self._write, table) for table in pending_tables],
        )

    def report(self) -> None:
        """Write the :meth:`refusals` and log a warning if there are any."""
        metrics = self.production.append(
            REFUSALS_TABLE, self.refusals(), self.id, count=F.count("*")
        )
        if metrics["count"]:
            logger.warning(
                "%d refusals; see %s",
                metrics["count"],
                self.production.path(REFUSALS_TABLE),
            )

    def finish(self) -> None:
        """Log that publishing has finished, then commit that status and all tables atomically."""
        if self._unwritten:
            raise RuntimeError(f"Not written yet: {', '.join(sorted(self._unwritten))}")
        self.production.mark(
            self.roster.queue.rows, Status.FINISHED_PUBLISHING, self.id
        )
        self.base.with_run(self.id, self.model, self.roster.last_keys).commit()

    def refusals(self) -> DataFrame:
        """Return the requested change sets that are unfinished and the studies not admitted."""
        unfinished_df = (
            self._requested.distinct()
            .join(self._finished, "change_set_id", "left_anti")
            .selectExpr(
                "change_set_id", f"string(NULL) AS {STUDY}", "'unfinished' AS outcome"
            )
        )
        if STUDIES.table not in self.model.tables or not self.change_set_count:
            return unfinished_df
        return unfinished_df.union(
            new_rows(self.roster, "admission").where(f"NOT {IS_ADMITTED}")
        )

    def _write(self, table: str) -> None:
        with self._budget.room_for(partial(new_rows, self.roster, table)) as df:
            self.production.append(table, df, self.id)
        self._unwritten.remove(table)


def report_omissions(roster: KeyedEntityRegistry, model: DataModel, run: str) -> None:
    """Write the omissions report for the model's tables and log a warning if it is not empty."""
    if (omissions_df := omissions(roster, model.tables)) is not None:
        production = roster.base.production
        metrics = production.append(
            OMISSIONS_TABLE, omissions_df, run, count=F.sum("row_count")
        )
        if metrics["count"]:
            message = "%d rows lack an id, subject, profile or gene; see %s"
            logger.warning(message, metrics["count"], production.path(OMISSIONS_TABLE))


def publish(
    dataset: Dataset,
    production: ProductionDatabase,
    change_sets: ChangeSets | None = None,
    model: DataModel = CORE_MODEL,
) -> PublishRun:
    """Publish the given change sets, or all pending ones by default, and return the run.

    The result is equivalent to publishing them sequentially in queue order. Publishing is
    idempotent, so the job can be rerun after any failure.
    """
    run = PublishRun(dataset, production, change_sets, model)
    run.complete()
    return run
