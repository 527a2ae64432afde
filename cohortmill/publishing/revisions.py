"""Diffs and summaries of later change sets for studies that are already published."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import to_sql_literals, non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.model import TABLES
from cohortmill.publishing.production import Snapshot
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations


def diff_rejected_reloads(registry: EntityRegistry) -> DataFrame:
    """Compare the patient values of each rejected reload with the study's original upload."""
    decisions = checkpoint(registry.admission.decisions())
    reloads = decisions.where("outcome = 'already_published'").selectExpr(
        STUDY, "change_set_id AS reload"
    )
    originals = decisions.where("outcome = 'introduced'").join(reloads, STUDY)
    versions = reloads.selectExpr(
        STUDY, "reload", "reload AS change_set_id", "false AS is_old"
    ).union(originals.selectExpr(STUDY, "reload", "change_set_id", "true"))
    descriptors = registry.dataset["staged_meta"].join(
        versions, ["change_set_id", STUDY]
    )
    values = registry.dataset["staged_patient_values"].where(
        non_empty("patient_id") & F.col("attr_value").isNotNull()
    )
    group_keys = ["reload", STUDY, "patient_id", "attr_id"]
    change_kind_expr = """CASE WHEN old_value IS NULL THEN 'added'
        WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END"""
    return (
        Lookup.of(descriptors.select("stage_meta_id", "reload", STUDY, "is_old"))
        .join(values, ["stage_meta_id"])
        .groupBy(*group_keys, "attr_value")
        .agg(
            F.expr("bool_or(is_old) AS in_old"), F.expr("bool_or(NOT is_old) AS in_new")
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("bool_or(in_old != in_new) AS differs"),
            F.expr("min(attr_value) FILTER (WHERE in_old) AS old_value"),
            F.expr("min(attr_value) FILTER (WHERE in_new) AS new_value"),
        )
        .where("differs")
        .selectExpr(
            *group_keys, f"{change_kind_expr} AS change_kind", "old_value", "new_value"
        )
        .withColumnRenamed("reload", "change_set_id")
    )


def count_mutation_outcomes(registry: EntityRegistry) -> DataFrame:
    """Count admitted mutation rows with and without a known sample, per change set and study."""
    counts = (
        get_staged_mutations(registry.dataset)
        .groupBy("stage_meta_id", "sample_id")
        .count()
    )
    return (
        registry.with_sample_turn(counts)
        .groupBy("change_set_id", STUDY)
        .agg(
            F.expr("sum(if(since <= turn, count, 0)) AS placed_maf_rows"),
            F.expr("sum(if(since <= turn, 0, count)) AS dropped_maf_rows"),
        )
    )


def summarise_additions(snapshot: Snapshot, mutation_outcomes: DataFrame) -> DataFrame:
    """Count the rows stored by each study addition, joined with :func:`count_mutation_outcomes`."""
    group_keys = ["change_set_id", "cancer_study_id"]
    patient_value_counts = (
        snapshot["clinical_patient"].groupBy(*group_keys, "internal_id").count()
    )
    dfs = [
        patient_value_counts.selectExpr(*group_keys, "'valued' AS kind", "count"),
        *(
            snapshot[t].selectExpr(*group_keys, f"'{t}'", "0")
            for t in ("patient", "sample", "genetic_profile")
        ),
    ]
    stored_counts = (
        reduce(DataFrame.union, dfs)
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(kind = 'patient') AS new_patients"),
            F.expr(
                "count_if(kind = 'valued') - count_if(kind = 'patient') AS reused_patients"
            ),
            F.expr("count_if(kind = 'sample') AS new_samples"),
            F.expr("count_if(kind = 'genetic_profile') AS new_profiles"),
            F.expr("sum(count) AS appended_values"),
        )
        .join(
            snapshot["cancer_study"].select("cancer_study_id", STUDY), "cancer_study_id"
        )
        .drop("cancer_study_id")
    )
    join_keys = ["change_set_id", STUDY]
    additions = snapshot["admission"].where("outcome = 'addition'").select(*join_keys)
    return (
        additions.join(stored_counts, join_keys, "left")
        .join(mutation_outcomes, join_keys, "left")
        .fillna(0)
    )


def summarise_clone_additions(original: Snapshot, clone: Snapshot) -> DataFrame:
    """Return each entity table's original row count, and the count and key range a clone added."""
    key_columns = {
        t: TABLES[t].key
        for t in ("cancer_study", "patient", "sample", "genetic_profile")
    }

    def select_entity_keys(snapshot: Snapshot, prefix: str) -> DataFrame:
        dfs = (
            snapshot[table].selectExpr(
                "change_set_id", f"'{table}' AS target_table", f"{key} AS {prefix}_id"
            )
            for table, key in key_columns.items()
        )
        return reduce(DataFrame.union, dfs)

    added = select_entity_keys(clone, "new").join(
        original.published(), "change_set_id", "left_anti"
    )
    # Add a placeholder row with null keys per table so empty tables still appear in the report.
    placeholders = added.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(*key_columns)})) AS target_table"
    )
    return (
        select_entity_keys(original, "base")
        .unionByName(added, allowMissingColumns=True)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("target_table")
        .agg(
            F.count("base_id").alias("base_rows"),
            F.count("new_id").alias("added_rows"),
            F.min("new_id").alias("first_new_id"),
            F.max("new_id").alias("last_new_id"),
        )
    )
