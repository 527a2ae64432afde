"""Build the rows that pending change sets add to each production table.

Each builder returns at least the columns of its target table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import DOUBLE, is_finite
from cohortmill.operators.lookup import Lookup
from cohortmill.publishing import assays, regions, timelines
from cohortmill.publishing.admission import PUBLISHED_TURN, STUDY
from cohortmill.publishing.allele_copies import (
    CALL_COLUMNS,
    reported_ascn_entries,
    get_sample_purities,
    with_allele_copies,
    with_allele_segment,
)
from cohortmill.publishing.case_lists import get_case_list_samples
from cohortmill.publishing.events import EVENT_KEY, mutation_keyword
from cohortmill.publishing.keys import KeyedEntityRegistry
from cohortmill.publishing.model import TABLES
from cohortmill.publishing.roster import (
    PATIENTS,
    SAMPLES,
    SubjectCounts,
    EntityRegistry,
    prune_descriptors,
    join_known_entities,
    join_subjects,
)


def _get_new_entities(roster: EntityRegistry, entities: Lookup) -> DataFrame:
    new_entities = entities.rows.where(f"since > {PUBLISHED_TURN}")
    return roster.with_change_set(new_entities.withColumnRenamed("since", "turn"))


def _with_properties(
    roster: KeyedEntityRegistry, rows: DataFrame, *property_names: str
) -> DataFrame:
    property_exprs = (f"other['{name}'] AS {name}" for name in property_names)
    properties = roster.dataset["staged_meta"].selectExpr(
        "stage_meta_id", *property_exprs
    )
    # Force a sort-merge join: the descriptors compress so well that Spark would otherwise
    # broadcast all of them to match only a few.
    return rows.join(properties.hint("merge"), "stage_meta_id")


def admissions(roster: KeyedEntityRegistry) -> DataFrame:
    """Return the admission decision per change set and study, including rejections."""
    return roster.admission.decisions().where("turn IS NOT NULL")


def cancer_types(roster: EntityRegistry) -> DataFrame:
    """Return the cancer types of every queued change set, as they are not study-specific."""
    descriptors = roster.queue.join(roster.dataset["staged_meta"], ["change_set_id"])
    lineage = Lookup.of(descriptors.select("stage_meta_id", "change_set_id"))
    column_renames = {
        "type_of_cancer": "type_of_cancer_id",
        "cancer_name": "name",
        "parent_type_of_cancer": "parent",
    }
    staged = roster.dataset["staged_cancer_types"].withColumnsRenamed(column_renames)
    return prune_descriptors(lineage, staged).join(staged, ["stage_meta_id"])


def studies(roster: KeyedEntityRegistry) -> DataFrame:
    """Return new studies, marked private and available, including any with an unknown genome."""
    genomes = (
        roster.dataset["reference_genome"]
        .groupBy(F.expr("genome_name AS reference_genome"))
        .agg(F.expr("min(reference_genome_id) AS reference_genome_id"))
    )
    property_names = (
        "type_of_cancer",
        "name",
        "description",
        "pmid",
        "groups",
        "citation",
        "reference_genome",
    )
    return (
        _with_properties(
            roster, _get_new_entities(roster, roster.studies), *property_names
        )
        .join(genomes, "reference_genome", "left")
        .selectExpr(
            "*",
            "type_of_cancer AS type_of_cancer_id",
            "0 AS public",
            "1 AS status",
            "current_timestamp() AS import_date",
        )
    )


def patients(roster: KeyedEntityRegistry) -> DataFrame:
    """Return new patients."""
    return roster.with_study_key(
        _get_new_entities(roster, roster.patients)
    ).withColumnsRenamed({"patient_key": "internal_id", "patient_id": "stable_id"})


def attribute_definitions(roster: KeyedEntityRegistry) -> DataFrame:
    """Return patient and sample attribute definitions, distinguished by descriptor datatype."""
    is_patient_attribute = F.expr(
        "int(datatype <=> 'PATIENT_ATTRIBUTES') AS patient_attribute"
    )
    descriptors = roster.descriptors.select(
        "stage_meta_id", "change_set_id", STUDY, is_patient_attribute
    )
    staged = roster.dataset["staged_attributes"]
    admitted = prune_descriptors(descriptors, staged).join(staged, ["stage_meta_id"])
    return roster.with_study_key(admitted).withColumnRenamed("attr_type", "datatype")


def patient_values(roster: KeyedEntityRegistry) -> DataFrame:
    """Return the patient values to append, even if a patient already has the attribute."""
    staged = roster.dataset["staged_patient_values"]
    lineage = roster.lineage(roster.descriptors)
    keyed = join_subjects(staged, lineage, roster.patients, ("patient_id",))
    return keyed.withColumnRenamed("patient_key", "internal_id")


def samples(roster: KeyedEntityRegistry) -> DataFrame:
    """Return new samples with their patient keys. The long change set id is joined afterwards."""
    new_samples = roster.samples.rows.where(
        f"since > {PUBLISHED_TURN}"
    ).withColumnRenamed("since", "turn")
    patient_keys = roster.patients.select(*PATIENTS.identity, PATIENTS.key)
    keyed = roster.with_change_set(patient_keys.join(new_samples, PATIENTS.identity))
    return roster.with_study_key(keyed).selectExpr(
        "change_set_id",
        "sample_key AS internal_id",
        "sample_id AS stable_id",
        "sample_type",
        "patient_key AS patient_id",
        "cancer_study_id",
    )


def sample_values(roster: KeyedEntityRegistry) -> DataFrame:
    """Return one row per value and known sample with matching patient and sample ids."""
    staged = roster.dataset["staged_sample_values"]
    lineage = roster.lineage(roster.descriptors)
    sample_keys = roster.samples.select(*SAMPLES.identity, "since", SAMPLES.key)
    keyed = join_subjects(staged, lineage, sample_keys, ("patient_id", "sample_id"))
    return keyed.withColumnRenamed("sample_key", "internal_id")


def profiles(roster: KeyedEntityRegistry) -> DataFrame:
    """Return new molecular profiles with the display settings from their descriptors."""
    string_properties = (
        "profile_name",
        "generic_assay_type",
        "description",
        "sort_order",
    )
    parsed_properties = {
        "show_profile_in_analysis_tab": F.expr(
            "if(show_profile_in_analysis_tab = 'true', 1, 0)"
        ),
        "pivot_threshold": DOUBLE.parse("pivot_threshold"),
    }
    new_profiles = roster.with_study_key(_get_new_entities(roster, roster.profiles))
    enriched = _with_properties(
        roster, new_profiles, *string_properties, *parsed_properties
    ).withColumns(parsed_properties)
    return enriched.selectExpr(
        "*", "profile_name AS name", "int(of_patients) AS patient_level"
    )


def mutation_events(roster: KeyedEntityRegistry) -> DataFrame:
    """Return mutation events, scoped to their change set. Keywords go in a separate table."""
    events = roster.with_change_set(roster.events.rows)
    return events.selectExpr(
        "*", "event.*", "1 AS canonical_transcript", "'' AS keyword"
    )


def mutation_keywords(roster: KeyedEntityRegistry) -> DataFrame:
    """Derive the keyword for each mutation event."""
    events = roster.genes.genes.join(
        mutation_events(roster), ["entrez_gene_id"], "left"
    )
    return events.withColumn("keyword", mutation_keyword())


def _resolve_molecular_keys(
    roster: KeyedEntityRegistry, staged: DataFrame | SubjectCounts
) -> DataFrame:
    """Add keys to molecular rows with a known profile, one row per matching gene and sample."""
    lineage = roster.lineage(roster.profiled_descriptors, "genetic_profile_id")
    return roster.genes.resolve(roster.with_sample_key(staged, lineage))


def _resolve_call_keys(roster: KeyedEntityRegistry, staged: SubjectCounts) -> DataFrame:
    calls = roster.identity.with_event(_resolve_molecular_keys(roster, staged))
    events = roster.events.select(*EVENT_KEY, "mutation_event_id", "maf_rows")
    if events.fits_broadcast or not roster.queue.fits_broadcast:
        return events.join(calls, EVENT_KEY, uses="maf_rows")
    # Shuffle on the queue position instead of the change set id. It is also the leading sort key,
    # so each change set's calls are stored contiguously and compress well.
    keyed = events.join(
        calls.drop("change_set_id", "event_hash"), ["turn", "event"], uses="maf_rows"
    )
    return roster.with_change_set(keyed)


def mutations(roster: KeyedEntityRegistry) -> DataFrame:
    """Return every mutation call with its event, profile and sample keys."""
    return (
        _resolve_call_keys(roster, roster.mutation_mentions)
        .drop("sample_id")
        .withColumnsRenamed(
            {
                "sample_key": "sample_id",
                "t_alt_count": "tumor_alt_count",
                "t_ref_count": "tumor_ref_count",
                "n_alt_count": "normal_alt_count",
                "n_ref_count": "normal_ref_count",
                "hgvsp_short": "amino_acid_change",
            }
        )
    )


def allele_copy_numbers(roster: KeyedEntityRegistry) -> DataFrame:
    """Return allele copy numbers per mutation, using new or previously published sample purity."""
    tables = ("sample", "clinical_sample")
    clinical_dfs = [
        roster.published_rows(table).union(new_rows(roster, table)) for table in tables
    ]
    segments = roster.live(
        roster.dataset["staged_allele_segments"], roster.profiled_descriptors
    )
    calls = _resolve_call_keys(
        roster, roster.mutation_mentions.with_column("other", reported_ascn_entries())
    )
    key_columns = (
        "change_set_id",
        "cancer_study_id",
        "genetic_profile_id",
        "mutation_event_id",
    )
    calls = with_allele_segment(calls.select(*key_columns, *CALL_COLUMNS), segments)
    copy_numbers = with_allele_copies(calls, get_sample_purities(*clinical_dfs))
    return copy_numbers.withColumn("sample_id", F.col("sample_key"))


def structural_variants(roster: KeyedEntityRegistry) -> DataFrame:
    """Return one row per variant and known sample with a matching id. No profile is required."""
    staged = roster.dataset["staged_structural_variants"]
    keyed = roster.with_sample_key(staged, roster.lineage(roster.descriptors))
    return keyed.withColumn("sample_id", F.col("sample_key"))


def gene_values(roster: KeyedEntityRegistry) -> DataFrame:
    """Return copy-number, expression and methylation values with their gene and sample keys.

    Keys are resolved as for mutations. The uploaded symbol is preserved so that values with no
    matching gene remain identifiable. NaN and infinities become null, as they do when read from a
    file, since a single one would corrupt any average.
    """
    finite_value = F.when(is_finite("gene_value"), F.col("gene_value"))
    keyed = _resolve_molecular_keys(
        roster,
        roster.dataset["staged_gene_values"].withColumn("gene_value", finite_value),
    )
    return keyed.withColumn("sample_id", F.col("sample_key"))


def case_list_members(roster: KeyedEntityRegistry) -> DataFrame:
    """Return the known samples in each case list. A re-uploaded list is appended again."""
    members = roster.with_study_key(get_case_list_samples(roster))
    sample_keys = roster.samples.select(STUDY, "sample_id", "since", SAMPLES.key)
    keyed = join_known_entities(members, sample_keys, (STUDY, "sample_id"))
    return keyed.withColumn("sample_id", F.col("sample_key"))


_TABLE_BUILDERS: dict[str, Callable[[KeyedEntityRegistry], DataFrame]] = {
    "admission": admissions,
    "type_of_cancer": cancer_types,
    "cancer_study": studies,
    "patient": patients,
    "clinical_attribute_meta": attribute_definitions,
    "clinical_patient": patient_values,
    "sample": samples,
    "clinical_sample": sample_values,
    "genetic_profile": profiles,
    "mutation_event": mutation_events,
    "mutation": mutations,
    "structural_variant": structural_variants,
    "gene_value": gene_values,
    "case_list_member": case_list_members,
    "mutation_keyword": mutation_keywords,
    "allele_specific_copy_number": allele_copy_numbers,
    "clinical_event": timelines.clinical_events,
    "clinical_event_data": timelines.event_attributes,
    "copy_number_seg": regions.segments,
    "gistic": regions.peaks,
    "gistic_to_gene": regions.peak_genes,
    "mut_sig": regions.ranked_genes,
    "protein_level": assays.protein_levels,
    "generic_entity": assays.assay_entities,
    "generic_assay_value": assays.assay_values,
    "sample_profile": assays.panel_links,
    "geneset_score": assays.geneset_scores,
}


def new_rows(roster: KeyedEntityRegistry, table: str) -> DataFrame:
    """Return the rows to append to a table, projected to its schema."""
    return _TABLE_BUILDERS[table](roster).selectExpr(
        *(f"`{name}`" for name in TABLES[table].columns)
    )
