"""Publishing jobs over the staged tables of a dataset folder.

Each publishing job writes the target table and its dependencies to a new database in the shared
scratch folder, and returns the stored rows with natural keys alongside their surrogate keys.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.dataset import open_dataset
from cohortmill.operators.lookup import Lookup
from cohortmill.publishing import views
from cohortmill.publishing.admission import (
    STUDY,
    get_first_half_of_queue,
    get_latest_per_study,
)
from cohortmill.publishing.current_values import CurrentValuesTable
from cohortmill.publishing.events import (
    IDENTITY_BY_ALLELE,
    IDENTITY_BY_SITE,
    build_shared_event_registry,
)
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.job import publish
from cohortmill.publishing.model import CORE_MODEL, DataModel
from cohortmill.publishing.production import ProductionDatabase, Snapshot
from cohortmill.publishing.revisions import diff_rejected_reloads
from cohortmill.publishing.roster import EntityRegistry


def _publish(spark: SparkSession, data_dir: str, model: DataModel) -> Snapshot:
    production = ProductionDatabase.scratch(spark)
    publish(open_dataset(spark, data_dir), production, model=model)
    return production.snapshot()


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def publish_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole queue to the ten core tables and count the rows added per change set."""
    return views.count_rows_per_change_set(_publish(spark, data_dir, CORE_MODEL))


def publish_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission decision (new, addition or rejected) per change set and study."""
    decisions = EntityRegistry(open_dataset(spark, data_dir)).admission.decisions()
    return decisions.selectExpr(
        "change_set_id",
        STUDY,
        "turn AS queue_position",
        "descriptors",
        "declarations",
        "outcome",
    )


def publish_cancer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cancer types of every finished change set, including duplicates."""
    return _publish(spark, data_dir, DataModel.of("type_of_cancer"))["type_of_cancer"]


def publish_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each study with its surrogate key, properties and reference genome."""
    studies = _publish(spark, data_dir, DataModel.of("cancer_study"))["cancer_study"]
    return _move_columns_first(studies, STUDY, "cancer_study_id")


def publish_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patients referenced by each study's clinical values."""
    patients = views.with_study_identifier(
        _publish(spark, data_dir, DataModel.of("patient")), "patient"
    )
    return _move_columns_first(patients, STUDY, "stable_id", "internal_id")


def publish_attribute_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the definitions of patient and sample attributes."""
    table = "clinical_attribute_meta"
    return views.with_study_identifier(
        _publish(spark, data_dir, DataModel.of(table)), table
    )


def publish_clinical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clinical values with their patient keys."""
    table = "clinical_patient"
    return views.with_patient_names(
        _publish(spark, data_dir, DataModel.of(table)), table, "internal_id"
    )


def publish_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples of known patients, with their types."""
    samples = views.with_patient_names(
        _publish(spark, data_dir, DataModel.of("sample")), "sample", "patient_id"
    )
    return _move_columns_first(
        samples,
        STUDY,
        "patient_stable_id",
        "stable_id",
        "sample_type",
        "internal_id",
        "patient_id",
    )


def publish_clinical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clinical values with their sample keys."""
    table = "clinical_sample"
    return views.with_sample_names(
        _publish(spark, data_dir, DataModel.of(table)), table, "internal_id"
    )


def publish_genetic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the molecular profiles declared in descriptors."""
    table = "genetic_profile"
    profiles = views.with_study_identifier(
        _publish(spark, data_dir, DataModel.of(table)), table
    )
    return _move_columns_first(profiles, STUDY, "stable_id", "genetic_profile_id")


def publish_mutation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each change set's mutation events, deduplicated by gene, site and class."""
    return _publish(spark, data_dir, DataModel.of("mutation_event"))[
        "mutation_event"
    ].drop("maf_rows")


def publish_events_by_allele(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mutation events, adding tumour allele and protein change to the deduplication key."""
    snapshot = _publish(
        spark, data_dir, DataModel.of("mutation_event", events=IDENTITY_BY_ALLELE)
    )
    return snapshot["mutation_event"].select(
        "change_set_id",
        *IDENTITY_BY_ALLELE.key,
        "mutation_event_id",
        "reference_allele",
        "maf_rows"
    )


def publish_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every mutation call with its event, profile and sample keys."""
    return views.with_call_names(
        _publish(spark, data_dir, DataModel.of("mutation")), "mutation"
    )


def publish_structural_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish structural variants with their sample keys."""
    table = "structural_variant"
    return views.with_sample_names(
        _publish(spark, data_dir, DataModel.of(table)), table, "sample_id"
    )


def publish_gene_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish copy-number, expression and methylation values by profile, sample and gene."""
    table = "gene_value"
    return views.with_profile_and_sample_names(
        _publish(spark, data_dir, DataModel.of(table)), table
    )


def publish_case_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the members of each case list with their sample keys."""
    table = "case_list_member"
    return views.with_sample_names(
        _publish(spark, data_dir, DataModel.of(table)), table, "sample_id"
    )


def publish_allele_copy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each mutation's mutant copies and clonality, as reported or from reads and purity."""
    table = "allele_specific_copy_number"
    return views.with_call_names(_publish(spark, data_dir, DataModel.of(table)), table)


def derive_mutation_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a keyword per mutation event that groups events of similar effect across studies."""
    snapshot = _publish(spark, data_dir, DataModel.of("mutation_keyword"))
    keywords = Lookup.of(snapshot["mutation_keyword"].drop("change_set_id"))
    events = snapshot["mutation_event"].select(
        "mutation_event_id", "change_set_id", *IDENTITY_BY_SITE.key
    )
    return keywords.join(events, ["mutation_event_id"])


def resolve_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching genes, if any, for each symbol and id in the staged mutations."""
    dataset = open_dataset(spark, data_dir)
    return GeneIndex(dataset["gene"]).explain_matches(dataset["staged_maf"])


def number_shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one mutation event registry across all change sets, with stable, gap-free keys."""
    return build_shared_event_registry(EntityRegistry(open_dataset(spark, data_dir)))


def latest_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change set for each study, by staging completion time."""
    dataset = open_dataset(spark, data_dir)
    return get_latest_per_study(dataset["staged_meta"], dataset["change_set_log"])


def upsert_patient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current patient values from half the queue, then the rest, then replay that half."""
    registry = EntityRegistry(open_dataset(spark, data_dir))
    current_values = CurrentValuesTable.scratch(spark)
    first_batch = get_first_half_of_queue(registry.queue.rows)
    for batch in (first_batch, None, first_batch):
        current_values.upsert(registry, batch)
    return current_values.table()


def diff_study_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient values that a rejected reload of a study would have changed."""
    return diff_rejected_reloads(EntityRegistry(open_dataset(spark, data_dir)))
