"""Validation jobs that run on a dataset folder. Stored output goes to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.dataset import open_dataset, read_uploaded_files
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.sources.zone import Zone, new_run_id
from cohortmill.staging.area import StagingArea
from cohortmill.staging.job import StagingRun, Strictness
from cohortmill.validation import clinical, files, identifiers, samples
from cohortmill.validation.job import BLANK_IDS, read_latest_findings, validate


def validate_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank, invalid, unresolved and unpublishable rows in finished change sets."""
    report_zone = Zone.scratch(spark)
    validate(open_dataset(spark, data_dir), report_zone)
    return read_latest_findings(report_zone)


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required columns that are missing or blank in uploaded record files."""
    return files.find_blank_required_columns(read_uploaded_files(spark, data_dir))


def validate_blank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank IDs in staged matrices, driver annotations and resources."""
    staging_area = StagingArea.scratch(spark)
    uploads = read_uploaded_files(spark, data_dir)
    run = StagingRun(
        staging_area, uploads, identifiers.CHECKED_ROUTES, Strictness.LENIENT
    )
    run.load()
    staging_area.append(BLANK_IDS.table, identifiers.count_blank_ids(run.rows), run.id)
    report = staging_area.read(BLANK_IDS.table, identifiers.BLANK_IDS_SCHEMA).drop(
        "run"
    )
    meta_paths = run.intake.catalog.select("stage_meta_id", "meta_path")
    return meta_paths.join(report, ["stage_meta_id"]).select(
        "meta_path", *report.columns[1:]
    )


def quarantine_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable cells in numeric matrices so that the data owner can fix them."""
    quarantine_zone = Zone.scratch(spark)
    quarantine_zone.append(
        "matrix_cells",
        files.find_bad_matrix_cells(read_uploaded_files(spark, data_dir)),
        new_run_id(),
    )
    return quarantine_zone.read("matrix_cells", files.BAD_CELLS_SCHEMA).drop("run")


def quarantine_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine molecular rows that publishing would drop, and count them by sample and reason."""
    return samples.quarantine_orphans(
        EntityRegistry(open_dataset(spark, data_dir)), Zone.scratch(spark)
    )


def validate_clinical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clinical values that don't match their attribute's declared type."""
    return clinical.count_type_mismatches(open_dataset(spark, data_dir))


def find_clinical_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting clinical values, and samples linked to multiple patients."""
    return clinical.find_conflicts(EntityRegistry(open_dataset(spark, data_dir)))


def profile_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each molecular file's coverage of its study's samples."""
    return samples.compute_sample_coverage(
        EntityRegistry(open_dataset(spark, data_dir))
    )


def expand_case_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each case list, and flag those that match no sample in the study."""
    return samples.get_case_list_members(EntityRegistry(open_dataset(spark, data_dir)))
