"""The validation job, which writes a report without modifying the staged rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.materialize import measured
from cohortmill.publishing.admission import get_finished_change_sets
from cohortmill.sources.change_sets import ChangeSets, only
from cohortmill.sources.zone import Status, Zone, new_run_id, filter_by_status
from cohortmill.validation.identifiers import BLANK_IDS_SCHEMA, find_blank_ids
from cohortmill.validation.rules import find_violations, screen_molecular_rows


@dataclass(frozen=True)
class Check:
    """A validation check: its output table and schema, and the function that computes its findings.

    If ``part_of`` names another check's table, this check runs with it and shares its log entries.
    """

    table: str
    schema: str
    find: Callable[[Dataset, DataFrame], DataFrame]
    part_of: str | None = None


ALL_RULES = Check(
    "violations",
    "stage_meta_id string, table_name string, rule string, column_name string, "
    "change_set_id string, violations bigint",
    find_violations,
)
MOLECULAR_SCREEN = Check(
    "molecular_screen",
    "change_set_id string, checked_rows bigint, blank_samples bigint, unknown_genes bigint, "
    "bad_copy_numbers bigint, is_clean boolean",
    screen_molecular_rows,
)
BLANK_IDS = Check(
    "blank_ids",
    f"{BLANK_IDS_SCHEMA}, change_set_id string",
    find_blank_ids,
    ALL_RULES.table,
)


def validate(
    dataset: Dataset,
    zone: Zone,
    change_sets: ChangeSets | None = None,
    check: Check = ALL_RULES,
) -> int:
    """Validate finished change sets, write findings to ``zone`` and return the change set count.

    By default, change sets that this check has already validated are skipped. Those passed in
    ``change_sets`` are validated even if they were checked before.
    """
    finished = get_finished_change_sets(dataset["change_set_log"]).select(
        "change_set_id"
    )
    if change_sets is None:
        to_validate = get_unchecked_change_sets(finished, zone, check)
    else:
        to_validate = only(finished, change_sets)
    to_validate, metrics = measured(to_validate, count=F.count("*"))
    if metrics["count"]:
        run = f"{check.table}-{new_run_id()}"
        zone.mark(to_validate, Status.STARTED_VALIDATION, run)
        checks = [
            check,
            *(subcheck for subcheck in (BLANK_IDS,) if subcheck.part_of == check.table),
        ]
        run_concurrently(
            zone.spark,
            [partial(_store, c, dataset, to_validate, zone, run) for c in checks],
        )
        zone.mark(to_validate, Status.FINISHED_VALIDATION, run)
    return metrics["count"]


def _store(
    check: Check, dataset: Dataset, change_sets: DataFrame, zone: Zone, run: str
) -> None:
    zone.append(check.table, check.find(dataset, change_sets), run)


def get_unchecked_change_sets(
    change_sets: DataFrame, zone: Zone, check: Check
) -> DataFrame:
    """Return the change sets that the given check has not validated yet."""
    return change_sets.join(
        _get_finished_validations(zone, check), "change_set_id", "left_anti"
    )


def read_latest_findings(zone: Zone, check: Check = ALL_RULES) -> DataFrame:
    """Read the findings from each change set's latest finished validation run."""
    latest_run_expr = F.expr("max(struct(logged_at, run)).run AS run")
    latest_runs = (
        _get_finished_validations(zone, check)
        .groupBy("change_set_id")
        .agg(latest_run_expr)
    )
    findings = zone.read(check.table, check.schema)
    return findings.join(latest_runs, ["change_set_id", "run"], "left_semi").select(
        *findings.columns[:-1]
    )


def _get_finished_validations(zone: Zone, check: Check) -> DataFrame:
    finish_events = filter_by_status(zone.log(), Status.FINISHED_VALIDATION)
    return finish_events.where(
        F.col("run").startswith(f"{check.part_of or check.table}-")
    )
