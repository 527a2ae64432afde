"""Staging jobs over the ``study_files`` table of a dataset folder.

Jobs that write data use a new staging area in the shared scratch folder. They return the staged
rows, with each descriptor ID replaced by the descriptor's path.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.dataset import read_uploaded_files
from cohortmill.functions.numbers import BIGINT
from cohortmill.functions.paths import extract_folder
from cohortmill.functions.text import render_map
from cohortmill.operators.materialize import checkpoint
from cohortmill.sources.descriptors import (
    filter_descriptor_lines,
    find_descriptors,
    parse_properties,
    find_uploads_without_descriptors,
)
from cohortmill.sources.zone import Status, new_run_id
from cohortmill.staging import routes, tables
from cohortmill.staging.area import StagingArea
from cohortmill.staging.intake import FIXED_KEYS, Intake
from cohortmill.staging.job import StagingRun, Strictness
from cohortmill.staging.layouts import RECORD
from cohortmill.staging.resources import DEFINITION_COLUMNS, with_definitions
from cohortmill.staging.routes import Route
from cohortmill.staging.shapes import compute_file_statistics
from cohortmill.staging.tables import Field, StagingTable, text_fields


def _run_staging(
    spark: SparkSession, data_dir: str, *chosen: Route, table: str = "study_files"
) -> StagingRun:
    """Load the readable files for the given routes; report unreadable files and invalid numbers."""
    uploads = read_uploaded_files(spark, data_dir, table)
    run = StagingRun(StagingArea.scratch(spark), uploads, chosen, Strictness.LENIENT)
    run.load()
    run.report()
    return run


def _read_staged_table(
    run: StagingRun, table: StagingTable, details: Sequence[str] = ()
) -> DataFrame:
    """Return staged rows, prefixed with the descriptor path and the ``details`` columns.

    ``details`` holds SQL expressions evaluated against the descriptor catalog.
    """
    descriptors = run.intake.catalog.select(
        "stage_meta_id", "meta_path", *map(F.expr, details)
    )
    staged_df = run.rows(table).drop("bad_numbers")
    joined_df = descriptors.join(staged_df, ["stage_meta_id"])
    if table.keeps_other:
        joined_df = joined_df.withColumn("other", render_map("other", "\t"))
    return joined_df.select(*descriptors.rows.columns[1:], *staged_df.columns[1:])


def _stage_route(
    spark: SparkSession, data_dir: str, route: Route, details: Sequence[str] = ()
) -> DataFrame:
    return _read_staged_table(
        _run_staging(spark, data_dir, route), route.table, details
    )


def discover_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List descriptors and case lists, and report uploads without a usable descriptor."""
    lines = read_uploaded_files(spark, data_dir).table
    descriptors_df = checkpoint(find_descriptors(lines))
    invalid_uploads_df = find_uploads_without_descriptors(lines, descriptors_df).toDF(
        "change_set_id"
    )
    StagingArea.scratch(spark).report_without_descriptors(
        invalid_uploads_df, new_run_id()
    )
    return descriptors_df


def parse_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all descriptors and case lists into key-value pairs."""
    return parse_properties(
        filter_descriptor_lines(read_uploaded_files(spark, data_dir).table)
    )


def descriptor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the descriptor catalog and return it with its file paths, which are not stored."""
    uploads = read_uploaded_files(spark, data_dir)
    run = StagingRun(StagingArea.scratch(spark), uploads, strictness=Strictness.LENIENT)
    run.store_descriptors()
    return run.intake.catalog.rows.select(
        "meta_path",
        "stage_meta_id",
        "change_set_id",
        *FIXED_KEYS,
        "data_path",
        render_map("other", "\n").alias("other"),
    )


def route_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's layout and staging table, and whether it can be loaded."""
    routing_df = Intake(read_uploaded_files(spark, data_dir)).routing()
    return routing_df.select(
        "meta_path", "staging_table", "layout", "data_path", "outcome"
    )


def scan_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dimensions, ragged rows and duplicates for data files expected to have a header."""
    uploads = read_uploaded_files(spark, data_dir)
    files_with_header = Intake(uploads).catalog.where(
        f"NOT {routes.CANCER_TYPES.takes_sql()}"
    )
    return compute_file_statistics(
        uploads.table, files_with_header.select(F.col("data_path").alias("file_path"))
    )


def stage_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every upload as a change set and count its staged rows per table.

    A failed upload appears as a single row with the last status it reached.
    """
    area = StagingArea.scratch(spark)
    run = StagingRun(area, read_uploaded_files(spark, data_dir))
    failed_df = run.complete().where("NOT accepted")
    finished_df = (
        area.row_counts(run.tables)
        .groupBy("change_set_id", "staging_table")
        .agg(
            F.expr(f"'{Status.FINISHED_STAGING}' AS status"),
            F.sum("row_count").alias("row_count"),
        )
    )
    return finished_df.union(
        failed_df.selectExpr("change_set_id", "''", f"'{Status.STARTED_STAGING}'", "0L")
    )


def staging_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every upload and return failure reasons and numeric parse errors."""
    run = StagingRun(StagingArea.scratch(spark), read_uploaded_files(spark, data_dir))
    run.complete()
    return run.problems()


def stage_cancer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cancer-type files, which have five columns and no header."""
    return _stage_route(spark, data_dir, routes.CANCER_TYPES)


def stage_clinical_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the attribute definitions from the headers of patient and sample files."""
    run = _run_staging(
        spark, data_dir, routes.PATIENT_ATTRIBUTES, routes.SAMPLE_ATTRIBUTES
    )
    patient_df = _read_staged_table(
        run, tables.PATIENT_ATTRIBUTES, ["'patient' AS attr_level"]
    )
    return patient_df.unionByName(
        _read_staged_table(run, tables.SAMPLE_ATTRIBUTES, ["'sample' AS attr_level"])
    )


def stage_clinical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage patient files as one row per patient and attribute."""
    return _stage_route(spark, data_dir, routes.PATIENT_VALUES)


def stage_clinical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sample files as one row per sample and attribute."""
    return _stage_route(spark, data_dir, routes.SAMPLE_VALUES)


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage timeline events, storing columns specific to an event type in ``other``."""
    return _stage_route(spark, data_dir, routes.TIMELINE)


def stage_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage mutation files with varying schemas into one typed table."""
    return _stage_route(spark, data_dir, routes.MUTATIONS)


def stage_structural_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage structural variants (rearrangements between two genomic sites)."""
    return _stage_route(spark, data_dir, routes.STRUCTURAL_VARIANTS)


def stage_cna_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage copy-number segments."""
    return _stage_route(spark, data_dir, routes.CNA_SEGMENTS)


def stage_gistic_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage GISTIC peaks (regions recurrently amplified or deleted in a study)."""
    return _stage_route(spark, data_dir, routes.GISTIC_PEAKS)


def stage_mutsig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rankings of significantly mutated genes, treating N and n as distinct columns."""
    return _stage_route(spark, data_dir, routes.MUTSIG)


def stage_cna_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage discrete copy-number matrices as one row per gene and sample."""
    return _stage_route(spark, data_dir, routes.CNA_DISCRETE).drop("other")


def stage_cna_discrete_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage discrete copy numbers that are already in long format."""
    return _stage_route(spark, data_dir, routes.CNA_DISCRETE_LONG)


def stage_cna_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage linear and log2 copy-number matrices, distinguished by ``datatype``."""
    return _stage_route(spark, data_dir, routes.CNA_CONTINUOUS, ["datatype"])


def stage_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage expression and methylation matrices, distinguished by descriptor type."""
    return _stage_route(
        spark, data_dir, routes.EXPRESSION, ["genetic_alteration_type", "datatype"]
    )


def stage_methylation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the methylation matrices, which share a table with expression data."""
    return _stage_route(
        spark, data_dir, replace(routes.EXPRESSION, types=(routes.METHYLATION,))
    )


def stage_protein_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage protein matrices as one row per antibody and sample."""
    return _stage_route(spark, data_dir, routes.PROTEIN_LEVELS)


def stage_geneset_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage gene-set scores and p-values as one row per gene set and sample."""
    return _stage_route(spark, data_dir, routes.GENESET_SCORES)


def stage_generic_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage generic assays as strings to preserve categorical values and limits such as ``>8``."""
    return _stage_route(spark, data_dir, routes.GENERIC_ASSAYS)


def stage_gene_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the mapping from samples to the gene panels they were profiled with."""
    return _stage_route(spark, data_dir, routes.GENE_PANELS)


def stage_driver_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the oncogenic driver annotation files referenced by ``annotations_filename``."""
    return _stage_route(spark, data_dir, routes.DRIVER_ANNOTATIONS)


def stage_study_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each study's tags from its ``tags_file``, groups and free-form keys."""
    return _stage_route(spark, data_dir, routes.STUDY_TAGS, ["cancer_study_identifier"])


def stage_tag_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the nested tags files in ``tagged_study_files``, recording each entry's section."""
    route = replace(routes.STUDY_TAGS, supplement=None)
    run = _run_staging(spark, data_dir, route, table="tagged_study_files")
    return _read_staged_table(run, route.table, ["cancer_study_identifier"])


def stage_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage resource definitions and links, and return each link joined to its definition."""
    run = _run_staging(
        spark, data_dir, routes.RESOURCE_DEFINITIONS, *routes.RESOURCE_LINKS
    )
    details = ["other['resource_type'] AS resource_type"]
    links_df = reduce(
        DataFrame.union,
        (_read_staged_table(run, r.table, details) for r in routes.RESOURCE_LINKS),
    )
    definitions_df = _read_staged_table(run, tables.RESOURCE_DEFINITION)
    enriched_df = with_definitions(
        links_df.withColumn("folder", extract_folder("meta_path")),
        definitions_df.withColumn("folder", extract_folder("meta_path")),
    )
    return enriched_df.select(*links_df.columns, "is_defined", *DEFINITION_COLUMNS)


def stage_custom_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage gene fusions as an example of adding a file type that has no built-in route."""
    fusion_table = StagingTable(
        "fusion",
        (
            Field("hugo_symbol"),
            Field("entrez_gene_id", BIGINT),
            Field("sample_id", header="tumor_sample_barcode"),
            *text_fields("fusion", "frame"),
        ),
        sort_by=("sample_id", "hugo_symbol"),
    )
    return _stage_route(
        spark, data_dir, Route(fusion_table, RECORD, types=("FUSION/FUSION",))
    )
