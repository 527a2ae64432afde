"""Streaming jobs that run on a dataset folder by replaying its stored history in batches.

Each job stops after every batch and restarts from its checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.dataset import open_dataset, read_table
from cohortmill.publishing import views
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.events import IDENTITY_BY_SITE
from cohortmill.publishing.model import CORE_MODEL, DataModel
from cohortmill.publishing.production import ProductionDatabase, Snapshot
from cohortmill.sources.zone import LOG_TABLE, Zone
from cohortmill.streaming.files import TableReplayer
from cohortmill.streaming.followers import (
    publish_new_change_sets,
    screen_new_change_sets,
)
from cohortmill.streaming.monitors import (
    Monitor,
    MutatedSamplesMonitor,
    StatusMonitor,
    StepDurationMonitor,
    ThroughputMonitor,
)
from cohortmill.validation.job import MOLECULAR_SCREEN, read_latest_findings


def _publish_from_log_stream(
    spark: SparkSession, data_dir: str, model: DataModel
) -> Snapshot:
    dataset = open_dataset(spark, data_dir)
    production = ProductionDatabase.scratch(spark)
    replayer = TableReplayer(dataset[LOG_TABLE], in_order_of="logged_at")
    for _ in replayer:
        publish_new_change_sets(
            replayer.stream, lambda pending: dataset, production, model
        )
    return production.snapshot()


def _run_monitor[M: Monitor](
    kind: type[M], df: DataFrame, *monitor_args: DataFrame
) -> M:
    replayer = TableReplayer(df)
    monitor = kind(replayer.stream, Zone.scratch(df.sparkSession), *monitor_args)
    for _ in replayer:
        monitor.catch_up()
    return monitor


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten core tables as change sets finish staging, and count the rows each added."""
    return views.count_rows_per_change_set(
        _publish_from_log_stream(spark, data_dir, CORE_MODEL)
    )


def stream_cancer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each change set's cancer types once, as soon as it finishes staging."""
    return _publish_from_log_stream(spark, data_dir, DataModel.of("type_of_cancer"))[
        "type_of_cancer"
    ]


def stream_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each study when the change set that introduces it finishes staging."""
    table = "cancer_study"
    return _publish_from_log_stream(spark, data_dir, DataModel.of(table))[table].drop(
        "import_date"
    )


def stream_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish patients as change sets finish staging. Existing patients keep their keys."""
    return views.with_study_identifier(
        _publish_from_log_stream(spark, data_dir, DataModel.of("patient")), "patient"
    )


def stream_attribute_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish patient and sample attribute definitions as change sets finish staging."""
    table = "clinical_attribute_meta"
    return views.with_study_identifier(
        _publish_from_log_stream(spark, data_dir, DataModel.of(table)), table
    )


def stream_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish samples as change sets finish staging, including samples of existing patients."""
    snapshot = _publish_from_log_stream(spark, data_dir, DataModel.of("sample"))
    return views.with_patient_names(snapshot, "sample", "patient_id")


def stream_genetic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each molecular profile when the first change set referencing it finishes staging."""
    table = "genetic_profile"
    return views.with_study_identifier(
        _publish_from_log_stream(spark, data_dir, DataModel.of(table)), table
    )


def stream_mutation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each change set's mutation events when it finishes staging."""
    table = "mutation_event"
    return _publish_from_log_stream(spark, data_dir, DataModel.of(table))[table].drop(
        "maf_rows"
    )


def stream_clinical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish studies, patients, attributes, samples and sample values as change sets finish."""
    snapshot = _publish_from_log_stream(
        spark, data_dir, DataModel.of("clinical_attribute_meta", "clinical_sample")
    )
    return views.with_sample_names(snapshot, "clinical_sample", "internal_id")


def stream_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish profiles, events and mutations as change sets finish staging."""
    mutations = views.with_call_names(
        _publish_from_log_stream(spark, data_dir, DataModel.of("mutation")), "mutation"
    )
    return mutations.select(
        "change_set_id",
        STUDY,
        "profile_stable_id",
        "sample_stable_id",
        *IDENTITY_BY_SITE.key,
        "amino_acid_change",
        "mutation_event_id",
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each change set's molecular rows once, as soon as it finishes staging."""
    dataset = open_dataset(spark, data_dir)
    report_zone = Zone.scratch(spark)
    replayer = TableReplayer(dataset[LOG_TABLE])
    for _ in replayer:
        screen_new_change_sets(replayer.stream, lambda pending: dataset, report_zone)
    return read_latest_findings(report_zone, MOLECULAR_SCREEN)


def stream_change_set_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each change set's current status."""
    return _run_monitor(StatusMonitor, read_table(spark, data_dir, LOG_TABLE)).report()


def stream_overdue_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step durations for each change set, and flag steps that exceed 30 minutes."""
    return _run_monitor(
        StepDurationMonitor, read_table(spark, data_dir, LOG_TABLE)
    ).report()


def stream_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change sets, descriptors and mutation rows that finish staging each day."""
    dataset = open_dataset(spark, data_dir)
    return _run_monitor(ThroughputMonitor, dataset[LOG_TABLE]).report(dataset)


def stream_mutated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count mutated samples per study and gene as mutation rows arrive."""
    dataset = open_dataset(spark, data_dir)
    mutations = dataset["staged_maf"].select(*MutatedSamplesMonitor.COLUMNS)
    return _run_monitor(
        MutatedSamplesMonitor, mutations, dataset["staged_meta"]
    ).report()
