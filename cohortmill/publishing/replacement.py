"""Replace published studies with their latest full upload.

Regular publishing rejects a second upload of a study, so this job must be run explicitly to apply
it. Runs containing the old version are rewritten without it, the study is republished from that
upload onwards, and both changes are committed atomically. Other runs are not modified, and
surrogate keys are never reused.
"""

from collections import Counter
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset, filter_by_descriptors
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import (
    IS_ADMITTED,
    DECLARES_STUDY,
    STUDY,
    get_finished_change_sets,
    build_publish_queue,
)
from cohortmill.publishing.job import report_omissions
from cohortmill.publishing.keys import KeyedEntityRegistry
from cohortmill.publishing.model import TABLES, DataModel
from cohortmill.publishing.production import ProductionDatabase, Snapshot
from cohortmill.publishing.rows import new_rows
from cohortmill.sources.change_sets import only
from cohortmill.sources.zone import LOG_TABLE, new_run_id

_EVENT_ID_COLUMN = "mutation_event_id"


def replace_studies(dataset: Dataset, production: ProductionDatabase) -> DataFrame:
    """Replace each study that a later published change set declares exactly once.

    The study is rebuilt, ignoring its descriptors from before the latest such change set. Returns
    ``cancer_study_identifier, change_set_id`` for the replaced studies. If there are none, nothing
    is written. The database must include the ``admission`` table.
    """
    base = production.snapshot()
    published = only(get_finished_change_sets(dataset[LOG_TABLE]), base.published())
    queue = build_publish_queue(published).lookup
    descriptors = queue.select("change_set_id", "turn").join(
        dataset["staged_meta"], ["change_set_id"]
    )
    reloads = _find_studies_to_replace(descriptors, base)
    if reloads.size:
        model = DataModel.from_record(base.model)
        run_id = new_run_id()
        reload_descriptors = (
            reloads.select(STUDY, "since")
            .join(descriptors, [STUDY])
            .where("turn >= since")
        )
        reload_dataset = filter_by_descriptors(
            dataset, reload_descriptors.drop("turn", "since")
        )
        registry = KeyedEntityRegistry(
            reload_dataset,
            queue,
            _write_without_studies(base, reloads, model),
            model.events,
        )

        def write_table(table: str) -> None:
            # Cancer types are not study-specific and were already published with their change sets.
            rows = (
                base[table].limit(0)
                if table == "type_of_cancer"
                else new_rows(registry, table)
            )
            production.append(table, rows, run_id)

        write_empty_log = partial(
            production.append, LOG_TABLE, base.published().limit(0), run_id
        )
        write_tasks = [partial(write_table, table) for table in model.tables]
        run_concurrently(
            production.spark,
            [
                *write_tasks,
                write_empty_log,
                partial(report_omissions, registry, model, run_id),
            ],
        )
        registry.base.with_run(run_id, model, registry.last_keys).commit()
    return reloads.rows.select(STUDY, "change_set_id")


def _find_studies_to_replace(descriptors: DataFrame, base: Snapshot) -> Lookup:
    """Return studies to replace, with old key, new change set and queue position (``since``)."""
    current_studies = base["cancer_study"].selectExpr(
        STUDY, "cancer_study_id", "change_set_id AS current"
    )
    return Lookup.of(
        descriptors.where(DECLARES_STUDY)
        .groupBy(STUDY, "turn", "change_set_id")
        .count()
        .where("count = 1")
        .groupBy(STUDY)
        .agg(
            F.max("turn").alias("since"),
            F.max_by("change_set_id", "turn").alias("change_set_id"),
        )
        .join(current_studies, STUDY)
        .where("change_set_id != current")
    )


def _write_without_studies(
    base: Snapshot, studies: Lookup, model: DataModel
) -> Snapshot:
    """Rewrite the affected runs without the given studies and return the uncommitted snapshot."""
    run_id_col = F.regexp_extract(F.input_file_name(), "/run=([^/]+)/[^/]*$", 1).alias(
        "run"
    )
    admitted = checkpoint(base["admission"].where(IS_ADMITTED).select("*", run_id_col))
    flagged_admissions = studies.select(STUDY, F.lit(True).alias("goes")).join(
        admitted, [STUDY], "left"
    )
    # Safe to collect: at most one value per run, and the commit record already lists every run.
    affected = base.only_runs(
        flagged_admissions.where("goes").agg(F.collect_set("run")).first()[0]
    )
    run_id = new_run_id()
    orphaned_events = _find_orphaned_events(
        affected, studies, flagged_admissions, model
    )

    def rewrite_table(table: str) -> int:
        rows = affected.published() if table == LOG_TABLE else affected[table]
        deletes_by_column = {
            "cancer_study_id": studies,
            STUDY: studies,
            _EVENT_ID_COLUMN: orphaned_events,
        }
        join_key = next(
            (name for name in deletes_by_column if name in rows.columns), None
        )
        retained = (
            deletes_by_column[join_key]
            .select(join_key)
            .join(rows, [join_key], "left_anti")
            if join_key
            else rows
        )
        metrics = base.production.append(
            table, retained.select(*rows.columns), run_id, count=F.count("*")
        )
        return rows.count() - metrics["count"] if table in base.last_keys else 0

    tables = [*model.tables, LOG_TABLE]
    removed_counts = run_concurrently(
        base.production.spark, [partial(rewrite_table, table) for table in tables]
    )
    unaffected_runs = {
        name: location
        for name, location in base.runs.items()
        if name not in affected.runs
    }
    removed_keys = Counter(base.removed_keys) + Counter(
        dict(zip(tables, removed_counts))
    )
    return replace(
        base, runs=unaffected_runs | {run_id: None}, removed_keys=removed_keys
    )


def _find_orphaned_events(
    affected: Snapshot, studies: Lookup, flagged_admissions: DataFrame, model: DataModel
) -> Lookup | None:
    """Return the mutation events to delete along with the given studies.

    All studies in a change set share its events. An event is deleted if only the given studies
    reference it, or if its change set has no other study.
    """
    if "mutation_event" not in model.tables:
        return None
    all_deleted = F.expr("every(goes IS NOT NULL) AS goes")
    emptied_change_sets = (
        flagged_admissions.groupBy("change_set_id")
        .agg(all_deleted)
        .where("goes")
        .select("change_set_id")
    )
    events = affected["mutation_event"].select("change_set_id", _EVENT_ID_COLUMN)
    orphans = (
        Lookup.of(emptied_change_sets)
        .join(events, ["change_set_id"], "left_semi")
        .select(_EVENT_ID_COLUMN)
    )
    deleted_studies = studies.select("cancer_study_id", F.lit(True).alias("goes"))
    for table in model.tables:
        if {_EVENT_ID_COLUMN, "cancer_study_id"} <= set(TABLES[table].columns):
            event_refs = (
                affected[table].select(_EVENT_ID_COLUMN, "cancer_study_id").distinct()
            )
            flagged_refs = deleted_studies.join(
                event_refs, ["cancer_study_id"], "left", costly=True
            )
            orphans = orphans.union(
                flagged_refs.groupBy(_EVENT_ID_COLUMN)
                .agg(all_deleted)
                .where("goes")
                .select(_EVENT_ID_COLUMN)
            )
    return Lookup.of(orphans)
