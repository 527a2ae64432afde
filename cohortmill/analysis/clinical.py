"""Reports on patients' clinical values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import DOUBLE
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.publishing.admission import STUDY

# The two values of OS_STATUS, the overall survival status.
DECEASED = "1:DECEASED"
LIVING = "0:LIVING"


def value_counts(patient_values: DataFrame) -> DataFrame:
    """Return the count and share of each study's patients by attribute and value."""
    study_sizes = patient_values.groupBy(STUDY).agg(
        F.count_distinct("patient_id").alias("study_patients")
    )
    counts = (
        patient_values.where("attr_value IS NOT NULL")
        .groupBy(STUDY, "attr_id", "attr_value")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )
    counts_with_totals = Lookup.of(study_sizes).join(counts, [STUDY])
    return counts_with_totals.selectExpr(
        "*", "patients / study_patients AS patient_share"
    )


def survival_times(patient_values: DataFrame) -> DataFrame:
    """Return ``months`` and ``OS_STATUS`` for patients with exactly one valid time and status."""

    def get_unique_value(attribute: str) -> Column:
        value_sql = f"CASE WHEN attr_id = '{attribute}' THEN attr_value END"
        return F.expr(
            f"CASE WHEN min({value_sql}) = max({value_sql}) THEN min({value_sql}) END AS {attribute}"
        )

    return (
        patient_values.where("attr_id IN ('OS_MONTHS', 'OS_STATUS')")
        .groupBy(STUDY, "patient_id")
        .agg(get_unique_value("OS_MONTHS"), get_unique_value("OS_STATUS"))
        .withColumn("months", DOUBLE.parse("OS_MONTHS"))
        .where(f"months >= 0 AND OS_STATUS IN ('{DECEASED}', '{LIVING}')")
    )


def kaplan_meier(patient_values: DataFrame) -> DataFrame:
    """Estimate each study's overall survival curve from patients with one valid time and status."""
    event_counts = (
        survival_times(patient_values)
        .groupBy(STUDY, "months")
        .agg(
            F.expr(f"count_if(OS_STATUS = '{DECEASED}') AS deaths"),
            F.expr(f"count_if(OS_STATUS = '{LIVING}') AS censored"),
        )
    )
    risk_table = with_running_aggregates(
        event_counts,
        [STUDY],
        [F.desc("months")],
        {"at_risk": F.expr("deaths + censored")},
    )
    # Compute the product as a sum of logs. Decimal addition is exact, so the curve never increases.
    log_factor_sql = (
        "CAST(if(deaths < at_risk, log1p(-deaths / at_risk), 0) AS decimal(24, 20))"
    )
    curve = with_running_aggregates(
        risk_table, [STUDY], ["months"], {"log_survival": F.expr(log_factor_sql)}
    )
    return curve.selectExpr(
        STUDY,
        "months",
        "at_risk",
        "deaths",
        "censored",
        "if(deaths < at_risk, exp(log_survival), 0) AS survival",
    )
