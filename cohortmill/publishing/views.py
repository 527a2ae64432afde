"""Denormalized views of production tables, with natural keys alongside the surrogate keys."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.lookup import Lookup
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.events import IDENTITY_BY_SITE
from cohortmill.publishing.model import CORE_TABLES
from cohortmill.publishing.production import Snapshot

SAMPLE_NAME_COLUMNS = ("patient_stable_id", "sample_stable_id", "sample_type")


def _select_names_first(
    df: DataFrame, name_cols: Sequence[str], joined_df: DataFrame
) -> DataFrame:
    """Select the change set ID, the name columns, then the rest of ``df`` except the study key."""
    leading_cols = ["change_set_id", *name_cols]
    other_cols = (
        name for name in df.columns if name not in (*leading_cols, "cancer_study_id")
    )
    return joined_df.select(*leading_cols, *other_cols)


def with_study_identifier(snapshot: Snapshot, table: str) -> DataFrame:
    """Return a table with the study's surrogate key replaced by its identifier."""
    df = snapshot[table]
    studies = Lookup.of(snapshot["cancer_study"].select("cancer_study_id", STUDY))
    return _select_names_first(df, [STUDY], studies.join(df, ["cancer_study_id"]))


def with_patient_names(snapshot: Snapshot, table: str, join_key: str) -> DataFrame:
    """Add study and patient identifiers to a table whose ``join_key`` references a patient."""
    df = with_study_identifier(snapshot, table)
    patients = Lookup.of(snapshot["patient"].select("internal_id", "stable_id"))
    patients = patients.renamed(internal_id=join_key, stable_id="patient_stable_id")
    joined_df = patients.join(df, [join_key], uses=snapshot[table])
    return _select_names_first(df, [STUDY, "patient_stable_id"], joined_df)


def _get_sample_names(snapshot: Snapshot, join_key: str) -> DataFrame:
    return with_patient_names(snapshot, "sample", "patient_id").selectExpr(
        f"internal_id AS {join_key}",
        STUDY,
        "patient_stable_id",
        "stable_id AS sample_stable_id",
        "sample_type",
    )


def with_sample_names(snapshot: Snapshot, table: str, join_key: str) -> DataFrame:
    """Add study and sample identifiers to a table whose ``join_key`` references a sample."""
    df = snapshot[table]
    samples = Lookup.of(_get_sample_names(snapshot, join_key))
    return _select_names_first(
        df, [STUDY, *SAMPLE_NAME_COLUMNS], samples.join(df, [join_key])
    )


def _get_profile_names(snapshot: Snapshot) -> DataFrame:
    profiles_df = snapshot["genetic_profile"]
    return profiles_df.selectExpr(
        "genetic_profile_id", "stable_id AS profile_stable_id"
    )


def with_profile_and_sample_names(snapshot: Snapshot, table: str) -> DataFrame:
    """Add profile and sample identifiers to a table of molecular values."""
    df = with_sample_names(snapshot, table, "sample_id")
    profiles = Lookup.of(_get_profile_names(snapshot))
    joined_df = profiles.join(df, ["genetic_profile_id"], uses=snapshot[table])
    return _select_names_first(
        df, [STUDY, "profile_stable_id", *SAMPLE_NAME_COLUMNS], joined_df
    )


def timeline(snapshot: Snapshot) -> DataFrame:
    """Return one row per clinical event attribute. Events without attributes appear once."""
    events_df = with_patient_names(snapshot, "clinical_event", "patient_id").drop(
        "patient_id"
    )
    attributes_df = snapshot["clinical_event_data"].drop(
        "change_set_id", "cancer_study_id"
    )
    joined_df = events_df.join(attributes_df, "clinical_event_id", "left")
    return joined_df.select(*events_df.columns, "attr_id", "attr_value")


def assay_values(snapshot: Snapshot) -> DataFrame:
    """Return generic assay values with profile, entity, patient and (if any) sample identifiers."""
    table = "generic_assay_value"
    entity_cols = ("entity_stable_id", "entity_name")
    df = with_sample_names(snapshot, table, "sample_id").unionByName(
        with_patient_names(snapshot, table, "patient_id"), allowMissingColumns=True
    )
    entities_df = snapshot["generic_entity"].select(
        "generic_entity_id", "stable_id", "name"
    )
    for dim_df in (
        _get_profile_names(snapshot),
        entities_df.toDF("generic_entity_id", *entity_cols),
    ):
        df = Lookup.of(dim_df).join(df, dim_df.columns[:1], uses=snapshot[table])
    value_cols = ("assay_value", "limit_sign", "numeric_value")
    return df.select(
        "change_set_id",
        STUDY,
        "profile_stable_id",
        *entity_cols,
        *SAMPLE_NAME_COLUMNS,
        *value_cols,
    )


def significant_genes(snapshot: Snapshot) -> DataFrame:
    """Return genes from GISTIC peaks and MutSig rankings. Peaks without genes appear once."""
    genes_df = snapshot["gistic_to_gene"].drop("change_set_id", "cancer_study_id")
    peaks_df = with_study_identifier(snapshot, "gistic").join(
        genes_df, "gistic_roi_id", "left"
    )
    mutsig_df = with_study_identifier(snapshot, "mut_sig").withColumn(
        "genetic_alteration_type", F.lit("MUTSIG")
    )
    return peaks_df.unionByName(mutsig_df, allowMissingColumns=True).select(
        "change_set_id",
        STUDY,
        "genetic_alteration_type",
        "hugo_symbol",
        "entrez_gene_id",
        "chromosome",
        "peak_start",
        "peak_end",
        "gene_rank",
        "p_value",
        "q_value",
    )


def _join_dimensions(
    df: DataFrame, dimensions: Sequence[DataFrame], how: str
) -> DataFrame:
    """Join each dimension table in order, using its first column as the join key."""
    lookups = run_concurrently(
        df.sparkSession, [partial(Lookup.of, dim_df) for dim_df in dimensions]
    )
    joined_df = df
    for lookup in lookups:
        joined_df = lookup.join(joined_df, lookup.rows.columns[:1], how, uses=df)
    return joined_df


def with_call_names(snapshot: Snapshot, table: str) -> DataFrame:
    """Add profile, sample and event identifiers to a table of mutation calls.

    A call shares its event's change set and its profile's study. These long strings are taken from
    the dimension tables, so they are only added after the joins that may shuffle the calls.
    """
    df = snapshot[table].drop("entrez_gene_id")
    profiles_df = with_study_identifier(snapshot, "genetic_profile")
    dimensions = [
        _get_sample_names(snapshot, "sample_id").drop(STUDY),
        snapshot["mutation_event"].select(
            "mutation_event_id", "change_set_id", *IDENTITY_BY_SITE.key
        ),
        profiles_df.selectExpr(
            "genetic_profile_id", STUDY, "stable_id AS profile_stable_id"
        ),
    ]
    name_cols = [
        STUDY,
        "profile_stable_id",
        *SAMPLE_NAME_COLUMNS,
        *IDENTITY_BY_SITE.key,
    ]
    return _select_names_first(
        df, name_cols, _join_dimensions(df.drop("change_set_id"), dimensions, "inner")
    )


def find_orphaned_mutations(snapshot: Snapshot) -> DataFrame:
    """Return mutations with a dangling event, profile or sample foreign key. Should be empty."""
    mutations_df = snapshot["mutation"].drop("entrez_gene_id")
    profiles_df = _get_profile_names(snapshot).where("profile_stable_id IS NOT NULL")
    samples_df = _get_sample_names(snapshot, "sample_id").where(
        "sample_stable_id IS NOT NULL"
    )
    dimensions = [
        profiles_df.selectExpr("genetic_profile_id", "true AS has_profile"),
        samples_df.selectExpr("sample_id", "true AS has_sample"),
        snapshot["mutation_event"].selectExpr("mutation_event_id", "true AS has_event"),
    ]
    return (
        _join_dimensions(mutations_df, dimensions, "left")
        .where("has_profile IS NULL OR has_sample IS NULL OR has_event IS NULL")
        .select(*mutations_df.columns)
    )


def count_rows_per_change_set(
    snapshot: Snapshot, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Count rows by change set and table."""
    tagged_dfs = (
        snapshot[name].selectExpr("change_set_id", f"'{name}' AS target_table")
        for name in tables
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("change_set_id", "target_table")
        .agg(F.count("*").alias("rows_added"))
    )


def count_rows_per_study(snapshot: Snapshot, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each study with one row count column per entry in ``dfs``, named after its key."""
    tagged_dfs = (
        df.selectExpr("cancer_study_id", f"'{name}' AS kind")
        for name, df in dfs.items()
    )
    counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("cancer_study_id")
        .agg(*(F.expr(f"count_if(kind = '{name}') AS {name}") for name in dfs))
    )
    return (
        snapshot["cancer_study"]
        .join(counts_df, "cancer_study_id", "left")
        .fillna(0, list(dfs))
    )
