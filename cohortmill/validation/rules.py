"""Validation rules applied to staged rows before they are published."""

from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import STAGED_TABLES, Dataset, filter_by_descriptors
from cohortmill.functions.text import is_blank
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.lookup import Lookup
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations
from cohortmill.sources.change_sets import only

_IS_DISCRETE = "datatype IN ('DISCRETE', 'DISCRETE_LONG')"
_IS_INVALID_COPY_NUMBER = "NOT coalesce(gene_value IN (-2, -1, 0, 1, 2), false)"

# Row-level rules per table, as SQL predicates that are true for invalid rows.
_ROW_RULES = {
    "staged_maf": {
        "unknown_gene": "size(matched_genes) = 0",
        "ambiguous_gene": "size(matched_genes) > 1",
    },
    "staged_gene_values": {"cna_range": _IS_INVALID_COPY_NUMBER},
}
# Referential integrity: (rule, column that must reference a known patient or sample) per table.
_SUBJECT_REFERENCE_RULES = {
    "staged_sample_values": ("unknown_patient", "patient_id"),
    "staged_maf": ("unknown_sample", "tumor_sample_barcode"),
    "staged_structural_variants": ("unknown_sample", "sample_id"),
    "staged_gene_values": ("unknown_sample", "sample_id"),
}
# The rule violated by all rows in a group, if any. Requires the descriptor and subject lookups.
_DROP_REASON_SQL = """CASE
    WHEN turn IS NULL THEN if(table_name = 'staged_cancer_types', NULL, 'not_live')
    WHEN since IS NULL OR since > turn THEN nullif(subject_rule, '')
END"""


def find_violations(dataset: Dataset, change_sets: DataFrame) -> DataFrame:
    """Count rule violations in the given completed change sets, per descriptor and rule.

    Each table's rows are pre-aggregated by descriptor and subject. Only the aggregates are joined
    to the entity registry, which covers the affected studies across the dataset's entire queue.
    """
    meta = dataset["staged_meta"]
    selected_meta = only(meta, change_sets)
    study_meta = meta.join(selected_meta.select(STUDY).distinct(), STUDY, "left_semi")
    registry = EntityRegistry(ChainMap({"staged_meta": study_meta}, dataset))
    staged = filter_by_descriptors(dataset, selected_meta)

    def build_descriptor_lookup() -> Lookup:
        queue_positions = registry.descriptors.select("stage_meta_id", "turn")
        attributes = selected_meta.select(
            "stage_meta_id", "change_set_id", STUDY, "datatype"
        )
        return Lookup.of(queue_positions.join(attributes, ["stage_meta_id"], "left"))

    def build_subject_lookup() -> Lookup:
        def select_subjects(entities: Lookup, rule: str, column: str) -> Lookup:
            subject_columns = F.lit(rule).alias("subject_rule"), F.col(column).alias(
                "subject"
            )
            return entities.select(STUDY, *subject_columns, "since")

        patients = select_subjects(registry.patients, "unknown_patient", "patient_id")
        return patients.union(
            select_subjects(registry.sample_ids, "unknown_sample", "sample_id")
        )

    descriptor_lookup, subject_lookup, gene_index = run_concurrently(
        selected_meta.sparkSession,
        [
            build_descriptor_lookup,
            build_subject_lookup,
            lambda: GeneIndex(dataset["gene"]),
        ],
    )
    tables = {name: staged[name] for name in STAGED_TABLES}
    tables["staged_maf"] = gene_index.with_matches(tables["staged_maf"])
    counts = reduce(
        DataFrame.union, (_tallies(name, df) for name, df in tables.items())
    )
    enriched_counts = descriptor_lookup.join(counts, ["stage_meta_id"], costly=True)
    drop_finding_sql = _build_finding_sql(_DROP_REASON_SQL, "", "row_count")
    return (
        subject_lookup.join(
            enriched_counts, [STUDY, "subject_rule", "subject"], "left", costly=True
        )
        .selectExpr(
            "* EXCEPT (faults)", f"inline(array_append(faults, {drop_finding_sql}))"
        )
        .where(f"rule IS NOT NULL AND (rule != 'cna_range' OR {_IS_DISCRETE})")
        .groupBy("stage_meta_id", "table_name", "rule", "column_name", "change_set_id")
        .agg(F.sum("violations").alias("violations"))
    )


def _build_finding_sql(rule_sql: str, column: str, count_sql: str) -> str:
    return f"named_struct('rule', {rule_sql}, 'column_name', '{column}', 'violations', {count_sql})"


def _tallies(table_name: str, df: DataFrame) -> DataFrame:
    """Count a table's rows and row-level violations (``faults``) per descriptor and subject."""
    required_columns = [
        field.name for field in STAGED_TABLES[table_name].fields if field.required
    ]
    checks = [
        ("blank_required", column, f"coalesce({column}, '') = ''")
        for column in required_columns
    ]
    checks += [
        (rule, "", predicate)
        for rule, predicate in _ROW_RULES.get(table_name, {}).items()
    ]
    findings_sql = ", ".join(
        _build_finding_sql(f"'{rule}'", c, f"count_if({predicate})")
        for rule, c, predicate in checks
    )
    subject_rule, subject_sql = _SUBJECT_REFERENCE_RULES.get(table_name, ("", "''"))
    return df.groupBy("stage_meta_id", F.expr(f"{subject_sql} AS subject")).agg(
        F.expr(f"'{table_name}' AS table_name"),
        F.expr(f"'{subject_rule}' AS subject_rule"),
        F.expr("count(*) AS row_count"),
        F.expr(
            f"filter(array({findings_sql}), fault -> fault.violations > 0) AS faults"
        ),
    )


def screen_molecular_rows(dataset: Dataset, change_sets: DataFrame) -> DataFrame:
    """Return one row per change set, counting violations that don't depend on other change sets."""
    dataset = filter_by_descriptors(dataset, only(dataset["staged_meta"], change_sets))
    mutations = GeneIndex(dataset["gene"]).with_matches(get_staged_mutations(dataset))

    def count_violations(
        df: DataFrame, unknown_gene_sql: str, invalid_cna_sql: str
    ) -> DataFrame:
        return df.groupBy("stage_meta_id").agg(
            F.expr("count(*) AS checked_rows"),
            F.count_if(is_blank("sample_id")).alias("blank_samples"),
            F.expr(f"count_if({unknown_gene_sql}) AS unknown_genes"),
            F.expr(f"count_if({invalid_cna_sql}) AS bad_copy_numbers"),
        )

    counts = count_violations(
        mutations, _ROW_RULES["staged_maf"]["unknown_gene"], "false"
    ).union(
        count_violations(
            dataset["staged_gene_values"], "false", _IS_INVALID_COPY_NUMBER
        )
    )
    totals = (
        counts.join(dataset["staged_meta"], "stage_meta_id")
        .withColumn(
            "bad_copy_numbers", F.expr(f"if({_IS_DISCRETE}, bad_copy_numbers, 0)")
        )
        .groupBy("change_set_id")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )
    return (
        change_sets.join(totals, "change_set_id", "left")
        .fillna(0)
        .withColumn(
            "is_clean", F.expr("blank_samples + unknown_genes + bad_copy_numbers = 0")
        )
    )
