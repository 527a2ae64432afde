"""Screen every mutated gene in a study for an association with survival or expression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.analysis.clinical import DECEASED, survival_times
from cohortmill.analysis.expression import average_duplicate_cells
from cohortmill.analysis.mutations import non_silent_calls
from cohortmill.functions.numbers import is_finite
from cohortmill.functions.text import non_empty
from cohortmill.operators.contrasts import welch_contrasts
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry

# Results below this magnitude are treated as floating-point error and set to zero.
ZERO_TOLERANCE = 1e-9


def log_rank_by_gene(registry: EntityRegistry, min_patients: int = 3) -> DataFrame:
    """Run a log-rank test per gene, comparing mutated patients with the rest of the study.

    Only patients with a sample and exactly one valid survival time and status are included.

    The test sums ``m * a(t) - m * m * b(t)`` over all times, with ``m`` mutated patients at risk.
    This equals a sum over the mutated patients of the cumulative sums of ``a`` and ``b`` at each
    patient's survival time, so the cost scales with mutations rather than genes times patients.
    """
    patient_key = [STUDY, "patient_id"]
    gene_key = [STUDY, "hugo_symbol"]
    patient_samples = registry.samples.narrow(
        lambda df: df.select(*patient_key, "sample_id").distinct()
    )
    survival = survival_times(registry.patient_values())
    patients = Lookup.of(
        survival.join(
            patient_samples.rows.select(*patient_key).distinct(), patient_key
        ).selectExpr(
            *patient_key, "months + 0 AS months", f"OS_STATUS = '{DECEASED}' AS died"
        )
    )
    calls = non_silent_calls(registry).select(*gene_key, "sample_id").distinct()
    mutated_patients = patient_samples.join(
        calls, [STUDY, "sample_id"], costly=True
    ).select(*gene_key, "patient_id")
    risk_table = _build_risk_table(
        patients.join(mutated_patients.distinct(), patient_key, costly=True), gene_key
    )

    # Decrease in m * m when these patients leave the risk set.
    squared_risk_delta_sql = "decimal(leaving) * decimal(2 * at_risk - leaving)"
    sum_terms = {
        "mutated_patients": "leaving",
        "observed_deaths": "deaths",
        "expected_deaths": "leaving * hazard",
        "variance": f"leaving * linear - double({squared_risk_delta_sql}) * square",
        "mixed_pairs": f"decimal(leaving) * exposed - {squared_risk_delta_sql} * decimal(telling)",
    }
    study_sizes = patients.narrow(lambda df: df.groupBy(STUDY).count())
    gene_totals = (
        _cumulative_hazards(patients.rows)
        .join(risk_table, [STUDY, "months"])
        .groupBy(*gene_key)
    )
    gene_totals = gene_totals.agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_terms.items())
    )
    chi_square_sql = "pow(observed_deaths - expected_deaths, 2) / nullif(variance, 0)"
    return (
        study_sizes.join(gene_totals, [STUDY], costly=True)
        .withColumn("variance", F.expr("if(mixed_pairs = 0, 0, variance)"))
        .selectExpr(
            *gene_key,
            "mutated_patients",
            "count - mutated_patients AS other_patients",
            "observed_deaths",
            "expected_deaths",
            "variance",
            f"{_zero_if_negligible(chi_square_sql)} AS chi_square",
        )
        .where(f"least(mutated_patients, other_patients) >= {min_patients}")
    )


def _build_risk_table(patients: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count patients ``at_risk``, those ``leaving`` the risk set and ``deaths`` by group and time."""
    event_counts = patients.groupBy(*group_cols, "months").agg(
        F.expr("count(*) AS leaving"), F.expr("count_if(died) AS deaths")
    )
    return with_running_aggregates(
        event_counts, group_cols, [F.desc("months")], {"at_risk": F.col("leaving")}
    )


def _cumulative_hazards(patients: DataFrame) -> Lookup:
    """Compute each study's cumulative hazard and variance terms over time.

    ``telling`` counts the times at which some but not all at-risk patients die, and ``exposed``
    sums the patients at risk at those times. Both are integers, so zero variance can be detected
    without rounding error.
    """
    variance_factor_sql = "deaths * (at_risk - deaths) / greatest(at_risk - 1, 1)"
    sum_terms = {
        "hazard": "deaths / at_risk",
        "linear": f"{variance_factor_sql} / at_risk",
        "square": f"{variance_factor_sql} / at_risk / at_risk",
        "telling": f"int({variance_factor_sql} > 0)",
        "exposed": f"if({variance_factor_sql} > 0, at_risk, 0)",
    }
    sum_exprs = {name: F.expr(sql) for name, sql in sum_terms.items()}
    running_totals = with_running_aggregates(
        _build_risk_table(patients, [STUDY]), [STUDY], ["months"], sum_exprs
    )
    return Lookup.of(running_totals.select(STUDY, "months", *sum_terms))


def expression_by_mutation(registry: EntityRegistry, min_samples: int = 5) -> DataFrame:
    """Run Welch's t-test on each gene's expression between samples with and without a mutation.

    Every expression matrix is tested against every gene that is mutated in its study. Duplicate
    cells are averaged, and missing values are excluded from both groups.
    """
    gene_values = registry.dataset["staged_gene_values"]
    valid_values = gene_values.where(non_empty("hugo_symbol") & is_finite("gene_value"))
    expression_descriptors = registry.descriptors.where(
        "genetic_alteration_type = 'MRNA_EXPRESSION'"
    )
    matched_values = registry.placed(valid_values, expression_descriptors)
    cells = average_duplicate_cells(matched_values)
    profiled_samples = Lookup.of(
        matched_values.select(STUDY, "sample_id", "stage_meta_id").distinct()
    )
    calls = (
        non_silent_calls(registry).select(STUDY, "hugo_symbol", "sample_id").distinct()
    )
    mutated_samples = profiled_samples.join(calls, [STUDY, "sample_id"], costly=True)
    group_members = mutated_samples.select("stage_meta_id", "hugo_symbol", "sample_id")
    contrasts = welch_contrasts(
        cells.toDF("matrix", "feature", "sample", "value"),
        write_scratch(group_members.toDF("matrix", "label", "sample")),
        min_samples,
    )
    return contrasts.selectExpr(
        "matrix AS stage_meta_id",
        "label AS mutated_symbol",
        "feature AS expressed_symbol",
        "n_inside AS mutated_samples",
        "n_outside AS other_samples",
        f"{_zero_if_negligible('mean_inside')} AS mutated_mean",
        f"{_zero_if_negligible('mean_outside')} AS other_mean",
        f"{_zero_if_negligible('t')} AS t_statistic",
    )


def _zero_if_negligible(value_sql: str) -> str:
    return f"if(abs({value_sql}) < {ZERO_TOLERANCE}, 0, {value_sql})"
