"""End-to-end workflows over a dataset directory, run in new zones of the shared scratch directory.

The two recovery tests deliberately interrupt a job partway through. They verify, on real data and
real cluster storage, that a restart neither loses nor duplicates rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.dataset import open_dataset, read_uploaded_files
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.plans.importing import import_uploads, publish_area
from cohortmill.publishing import views
from cohortmill.publishing.admission import (
    STUDY,
    get_first_half_of_queue,
    get_finished_change_sets,
)
from cohortmill.publishing.job import PublishRun, publish
from cohortmill.publishing.model import DataModel
from cohortmill.publishing.production import ProductionDatabase, Snapshot
from cohortmill.publishing.replacement import replace_studies
from cohortmill.publishing.revisions import (
    summarise_additions,
    summarise_clone_additions,
    count_mutation_outcomes,
)
from cohortmill.sources.zone import Status, filter_by_status
from cohortmill.staging import routes, tables
from cohortmill.staging.area import StagingArea
from cohortmill.staging.job import StagingRun, stage
from cohortmill.validation.integrity import audit


def import_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and publish all uploads, and summarise each study in production."""
    production = ProductionDatabase.scratch(spark)
    uploads = read_uploaded_files(spark, data_dir)
    lookups = open_dataset(spark, data_dir)
    import_uploads(uploads, lookups, StagingArea.scratch(spark), production)
    snapshot = production.snapshot()
    tables_to_count = {
        "patients": snapshot["patient"],
        "samples": snapshot["sample"],
        "profiles": snapshot["genetic_profile"],
        "mutations": snapshot["mutation"],
    }
    summary = views.count_rows_per_study(snapshot, tables_to_count)
    return summary.select(STUDY, "change_set_id", "type_of_cancer_id", *tables_to_count)


def _run_import(
    spark: SparkSession, data_dir: str, model: DataModel, *loaded: routes.Route
) -> Snapshot:
    """Check all uploaded files, then stage and publish those that the model requires."""
    area = StagingArea.scratch(spark)
    production = ProductionDatabase.scratch(spark)
    staging_routes = routes.make_routes_loading_only(
        routes.PATIENT_VALUES, routes.SAMPLE_VALUES, *loaded
    )
    stage(area, read_uploaded_files(spark, data_dir), staging_routes)
    publish_area(area, open_dataset(spark, data_dir), production, model=model)
    return production.snapshot()


def _import_matrix(
    spark: SparkSession, data_dir: str, table: str, route: routes.Route
) -> DataFrame:
    snapshot = _run_import(spark, data_dir, DataModel.of(table), route)
    return views.with_profile_and_sample_names(snapshot, table).drop(
        "genetic_profile_id", "sample_id"
    )


def publish_timeline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import patient timelines as keyed clinical events with their free-form attributes."""
    model = DataModel.of("clinical_event_data")
    return views.timeline(_run_import(spark, data_dir, model, routes.TIMELINE))


def publish_cna_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import copy-number segments, keyed by study and sample."""
    snapshot = _run_import(
        spark, data_dir, DataModel.of("copy_number_seg"), routes.CNA_SEGMENTS
    )
    return views.with_sample_names(snapshot, "copy_number_seg", "sample_id")


def publish_protein_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import protein levels, with each antibody's genes resolved."""
    return _import_matrix(spark, data_dir, "protein_level", routes.PROTEIN_LEVELS)


def publish_generic_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import sample-level and patient-level generic assays, preserving detection limits."""
    model = DataModel.of("generic_assay_value")
    return views.assay_values(
        _run_import(spark, data_dir, model, routes.GENERIC_ASSAYS)
    )


def publish_gene_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each sample's current link to a molecular profile and its gene panel."""
    links = _import_matrix(spark, data_dir, "sample_profile", routes.GENE_PANELS)
    id_columns = (STUDY, "profile_stable_id", *views.SAMPLE_NAME_COLUMNS)
    return links.select(*id_columns, "change_set_id", "panel_id", "panels")


def publish_geneset_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import gene-set scores, each paired with its p-value."""
    scores = _import_matrix(spark, data_dir, "geneset_score", routes.GENESET_SCORES)
    id_columns = (
        "change_set_id",
        STUDY,
        "profile_stable_id",
        "geneset_id",
        *views.SAMPLE_NAME_COLUMNS,
    )
    return scores.select(*id_columns, "score", "p_value")


def publish_significant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import recurrent copy-number peaks and rankings of mutated genes, resolving their genes."""
    model = DataModel.of("gistic_to_gene", "mut_sig")
    routes_to_load = (routes.GISTIC_PEAKS, routes.MUTSIG)
    return views.significant_genes(_run_import(spark, data_dir, model, *routes_to_load))


def replace_reloaded_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queue, replace re-uploaded studies, and compare row counts before and after."""
    dataset = open_dataset(spark, data_dir)
    production = ProductionDatabase.scratch(spark)
    tables_to_count = {
        "patients": "patient",
        "samples": "sample",
        "profiles": "genetic_profile",
        "patient_values": "clinical_patient",
        "mutations": "mutation",
    }
    baseline_tables = {
        f"old_{name}": tables_to_count[name]
        for name in ("patients", "samples", "mutations")
    }

    def summarise_studies(columns: dict[str, str]) -> DataFrame:
        snapshot = production.snapshot()
        counts = views.count_rows_per_study(
            snapshot, {name: snapshot[t] for name, t in columns.items()}
        )
        return counts.select(STUDY, "change_set_id", *columns)

    publish(dataset, production)
    baseline = summarise_studies(baseline_tables).withColumnRenamed(
        "change_set_id", "introduced_by"
    )
    replace_studies(dataset, production)
    replaced_expr = "change_set_id != introduced_by AS replaced"
    comparison = summarise_studies(tables_to_count).join(baseline, STUDY)
    return comparison.selectExpr(
        STUDY, "change_set_id", replaced_expr, *tables_to_count, *baseline_tables
    )


def stage_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt staging after the clinical tables, rerun it twice and count rows."""
    area = StagingArea.scratch(spark)
    uploads = read_uploaded_files(spark, data_dir)
    interrupted_run = StagingRun(area, uploads)
    interrupted_run.start()
    run_concurrently(
        spark,
        [
            interrupted_run.store_descriptors,
            partial(interrupted_run.load, routes.CLINICAL_ROUTES),
        ],
    )
    stage(area, uploads)
    stage(area, uploads)

    tables_to_count = {
        "patient_values": tables.PATIENT_VALUES,
        "sample_values": tables.SAMPLE_VALUES,
        "expression_values": tables.MRNA_EXPRESSION,
        "maf_rows": tables.MAF,
    }
    table_names = {"descriptors": tables.META_TABLE} | {
        column: table.name for column, table in tables_to_count.items()
    }
    sum_exprs = (
        f"sum(if(staging_table = '{t}', row_count, 0)) AS {c}"
        for c, t in table_names.items()
    )
    row_counts = area.row_counts(list(tables_to_count.values()))
    totals = row_counts.groupBy("change_set_id").agg(*map(F.expr, sum_exprs))
    finish_events = filter_by_status(area.log(), Status.FINISHED_STAGING).groupBy(
        "change_set_id"
    )
    return finish_events.agg(F.count("*").alias("finished_marks")).join(
        totals, "change_set_id"
    )


def publish_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt publishing after samples, rerun it twice and audit each study."""
    dataset = open_dataset(spark, data_dir)
    production = ProductionDatabase.scratch(spark)
    interrupted_run = PublishRun(dataset, production)
    interrupted_run.start()
    interrupted_run.write(DataModel.of("sample").tables)
    publish(dataset, production)
    publish(dataset, production)

    snapshot = production.snapshot()
    tables_to_count = {
        "patients": snapshot["patient"],
        "samples": snapshot["sample"],
        "profiles": snapshot["genetic_profile"],
        "patient_values": snapshot["clinical_patient"],
        "mutations": snapshot["mutation"],
        "dangling_keys": views.find_orphaned_mutations(snapshot),
    }
    return views.count_rows_per_study(snapshot, tables_to_count).select(
        STUDY, *tables_to_count
    )


def publish_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish half the queue, merge in the rest, and summarise each addition to a study."""
    dataset = open_dataset(spark, data_dir)
    production = ProductionDatabase.scratch(spark)
    finished = get_finished_change_sets(dataset["change_set_log"])
    first_run = publish(dataset, production, get_first_half_of_queue(finished))
    second_run = publish(dataset, production)
    outcome_counts = count_mutation_outcomes(first_run.roster).union(
        count_mutation_outcomes(second_run.roster)
    )
    return summarise_additions(production.snapshot(), outcome_counts)


def publish_to_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the published state from the log, then publish the pending change sets to a clone."""
    dataset = open_dataset(spark, data_dir)
    original = ProductionDatabase.scratch(spark)
    publish(
        dataset,
        original,
        filter_by_status(dataset["change_set_log"], Status.FINISHED_PUBLISHING),
    )
    clone = original.clone(ProductionDatabase.scratch(spark).root)
    publish(dataset, clone)
    return summarise_clone_additions(original.snapshot(), clone.snapshot())


def audit_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queue, then check that all stored keys are unique, gap-free and resolvable."""
    production = ProductionDatabase.scratch(spark)
    publish(open_dataset(spark, data_dir), production)
    return audit(production.snapshot())
