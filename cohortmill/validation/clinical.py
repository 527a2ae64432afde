"""Type and consistency checks for clinical values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.numbers import DOUBLE
from cohortmill.functions.text import ascii_upper
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry

# SQL predicate matching invalid values, for each declared type that restricts its values.
_TYPE_MISMATCH_CONDITIONS = {
    "NUMBER": f"{DOUBLE.parse_sql('attr_value')} IS NULL",
    "BOOLEAN": r"NOT attr_value RLIKE r'(?i)^(true|false)\z'",
}


def count_type_mismatches(dataset: Dataset) -> DataFrame:
    """Count the values that don't match their declared type, per file and attribute.

    Values are checked against every type during aggregation, so only the counts need to be joined.
    """
    key_cols = ["stage_meta_id", "attr_id"]
    mismatch_exprs = [
        f"CASE WHEN {condition} THEN attr_value END AS not_{attr_type}"
        for attr_type, condition in _TYPE_MISMATCH_CONDITIONS.items()
    ]
    patient_values, sample_values = (
        dataset[f"staged_{level}_values"].selectExpr(
            f"'{level}' AS attr_level", *key_cols, "attr_value", *mismatch_exprs
        )
        for level in ("patient", "sample")
    )
    summary_exprs = [
        f"struct(count(not_{attr_type}) AS bad_values, min(not_{attr_type}) AS first_bad_value) AS as_{attr_type}"
        for attr_type in _TYPE_MISMATCH_CONDITIONS
    ]
    counts = (
        patient_values.union(sample_values)
        .groupBy("attr_level", *key_cols)
        .agg(
            F.expr("count(*) AS value_rows"),
            F.expr("count_if(attr_value IS NULL) AS null_values"),
            *map(F.expr, summary_exprs),
        )
    )
    declared_types = (
        dataset["staged_attributes"]
        .groupBy(*key_cols)
        .agg(F.min(ascii_upper("attr_type")).alias("declared_type"))
    )
    when_clauses = " ".join(
        f"WHEN '{attr_type}' THEN as_{attr_type}"
        for attr_type in _TYPE_MISMATCH_CONDITIONS
    )
    return (
        counts.join(declared_types, key_cols, "left")
        .withColumn("verdict", F.expr(f"CASE declared_type {when_clauses} END"))
        .selectExpr(
            "attr_level",
            *key_cols,
            "declared_type",
            "value_rows",
            "null_values",
            "coalesce(verdict.bad_values, 0) AS bad_values",
            "verdict.first_bad_value",
        )
    )


def find_conflicts(registry: EntityRegistry) -> DataFrame:
    """Find conflicting patient or sample attribute values, and samples with multiple patients."""
    stack_aliases = "(conflict, entity_id, attr_id, value)"
    patient_values = registry.dataset["staged_patient_values"].selectExpr(
        "stage_meta_id",
        f"stack(1, 'patient_value', patient_id, attr_id, attr_value) AS {stack_aliases}",
    )
    sample_values = registry.dataset["staged_sample_values"].selectExpr(
        "stage_meta_id",
        f"""stack(2,
            'sample_value', sample_id, attr_id, attr_value,
            'sample_patient', sample_id, 'PATIENT_ID', nullif(patient_id, '')) AS {stack_aliases}""",
    )
    key_cols = [STUDY, "conflict", "entity_id", "attr_id"]
    return (
        registry.live(
            patient_values.union(sample_values).where(
                "entity_id != '' AND value IS NOT NULL"
            )
        )
        .select(*key_cols, "value")
        .distinct()
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .where("distinct_values > 1")
    )
