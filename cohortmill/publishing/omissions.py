"""Report which timeline, segment, matrix and ranking data a publish omits, and why.

Rows are aggregated by descriptor and subject first, so the lookups join only to those counts.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing import assays, regions
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.keys import KeyedEntityRegistry

_WHEN_BLANK_ID = "WHEN is_blank THEN 'blank_id'"
_WHEN_UNKNOWN_PROFILE = "WHEN of_patients IS NULL THEN 'unknown_profile'"
_WHEN_UNKNOWN_SAMPLE = "WHEN NOT is_sample THEN 'unknown_sample'"
_WHEN_UNKNOWN_PATIENT = "WHEN NOT is_patient THEN 'unknown_patient'"


def omissions(roster: KeyedEntityRegistry, tables: Iterable[str]) -> DataFrame | None:
    """Count active rows with a missing ID or reference, by descriptor, ``reason`` and ``subject``.

    Rows flagged ``unknown_gene`` are published with a null gene ID; other flagged rows are dropped.
    Return None if none of the given production tables has an omissions report.
    """
    lineage_cols = ("change_set_id", STUDY, "stage_meta_id")
    reports = [
        _REPORT_BUILDERS[table](roster)
        .where("reason IS NOT NULL")
        .selectExpr(
            *lineage_cols,
            f"'{table}' AS target_table",
            "reason",
            "subject",
            "count AS row_count",
        )
        for table in tables
        if table in _REPORT_BUILDERS
    ]
    return reduce(DataFrame.union, reports) if reports else None


def _tallies(
    roster: KeyedEntityRegistry,
    table: str,
    subject_col: str,
    row_id_sql: str = "'-'",
    *extra_cols: str,
) -> DataFrame:
    """Count active rows per descriptor and ``subject``, adding profile columns and match flags."""
    group_exprs = (
        f"{subject_col} AS subject",
        f"coalesce({row_id_sql}, '') = '' AS is_blank",
        *extra_cols,
    )
    staged_counts_df = (
        roster.dataset[table]
        .groupBy("stage_meta_id", *map(F.expr, group_exprs))
        .count()
    )
    counts_df = roster.live(checkpoint(staged_counts_df))
    descriptors = roster.profiled_descriptors.select(
        "stage_meta_id", "of_patients", "datatype"
    )
    counts_df = descriptors.join(counts_df, ["stage_meta_id"], "left")
    for subject_type, entities in (
        ("sample", roster.sample_ids),
        ("patient", roster.patients),
    ):
        subjects = entities.select(
            STUDY, F.col(f"{subject_type}_id").alias("subject"), "since"
        )
        counts_df = subjects.join(counts_df, [STUDY, "subject"], "left").selectExpr(
            "* EXCEPT (since)", f"coalesce(since <= turn, false) AS is_{subject_type}"
        )
    return counts_df


def _with_reason(df: DataFrame, *when_clauses: str) -> DataFrame:
    return df.withColumn("reason", F.expr(f"CASE {' '.join(when_clauses)} END"))


def _find_timeline_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    return _with_reason(
        _tallies(roster, "staged_timeline", "patient_id"), _WHEN_UNKNOWN_PATIENT
    )


def _find_segment_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    return _with_reason(
        _tallies(roster, "staged_cna_segments", "sample_id"), _WHEN_UNKNOWN_SAMPLE
    )


def _find_protein_level_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    counts_df = _tallies(
        roster, "staged_protein_level", "sample_id", "composite_element_ref"
    )
    return _with_reason(
        counts_df, _WHEN_BLANK_ID, _WHEN_UNKNOWN_PROFILE, _WHEN_UNKNOWN_SAMPLE
    )


def _find_assay_value_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    counts_df = _tallies(roster, "staged_generic_assay", "attr_id", "entity_stable_id")
    when_patient_level = f"WHEN of_patients THEN CASE {_WHEN_UNKNOWN_PATIENT} END"
    return _with_reason(
        counts_df,
        _WHEN_BLANK_ID,
        _WHEN_UNKNOWN_PROFILE,
        when_patient_level,
        _WHEN_UNKNOWN_SAMPLE,
    )


def _find_panel_link_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    counts_df = _tallies(
        roster, "staged_gene_panel", "sample_id", "sample_id", "profile_id"
    )
    profiles = roster.profiles.select(
        STUDY, F.col("stable_id").alias("profile_id"), "since"
    )
    when_unknown_profile = "WHEN since IS NULL OR since > turn THEN 'unknown_profile'"
    return (
        _with_reason(
            profiles.join(counts_df, [STUDY, "profile_id"], "left"),
            _WHEN_UNKNOWN_SAMPLE,
            when_unknown_profile,
        )
        .withColumn("subject", F.expr("if(is_sample, profile_id, subject)"))
        .groupBy("change_set_id", STUDY, "stage_meta_id", "reason", "subject")
        .agg(F.sum("count").alias("count"))
    )


def _find_geneset_score_omissions(roster: KeyedEntityRegistry) -> DataFrame:
    counts_df = _tallies(roster, "staged_geneset", "sample_id", "geneset_id")
    when_score = f"WHEN {assays.SCORES} THEN CASE {_WHEN_UNKNOWN_SAMPLE} END"
    staged_df = roster.dataset["staged_geneset"].where("geneset_id != ''")
    scores_df, p_values_df = (
        roster.live(staged_df, roster.profiled_descriptors.where(predicate))
        for predicate in (assays.SCORES, assays.P_VALUES)
    )
    unmatched_df = (
        p_values_df.groupBy(*assays.GENESET_CELL_KEY, "change_set_id", "stage_meta_id")
        .count()
        .join(
            scores_df.select(*assays.GENESET_CELL_KEY).distinct(),
            [*assays.GENESET_CELL_KEY],
            "left_anti",
        )
        .groupBy(
            "change_set_id",
            STUDY,
            "stage_meta_id",
            F.col("geneset_id").alias("subject"),
        )
        .agg(F.sum("count").alias("count"), F.lit("no_score").alias("reason"))
    )
    flagged_df = _with_reason(
        counts_df, _WHEN_BLANK_ID, _WHEN_UNKNOWN_PROFILE, when_score
    )
    return unmatched_df.unionByName(flagged_df.select(*unmatched_df.columns))


def _find_unknown_genes(df: DataFrame) -> DataFrame:
    return (
        df.where("hugo_symbol IS NOT NULL AND entrez_gene_id IS NULL")
        .groupBy(
            "change_set_id",
            STUDY,
            "stage_meta_id",
            F.col("hugo_symbol").alias("subject"),
        )
        .agg(F.count("*").alias("count"), F.lit("unknown_gene").alias("reason"))
    )


_REPORT_BUILDERS: dict[str, Callable[[KeyedEntityRegistry], DataFrame]] = {
    "clinical_event": _find_timeline_omissions,
    "copy_number_seg": _find_segment_omissions,
    "protein_level": _find_protein_level_omissions,
    "generic_assay_value": _find_assay_value_omissions,
    "sample_profile": _find_panel_link_omissions,
    "geneset_score": _find_geneset_score_omissions,
    "gistic_to_gene": lambda roster: _find_unknown_genes(regions.peak_genes(roster)),
    "mut_sig": lambda roster: _find_unknown_genes(regions.ranked_genes(roster)),
}
