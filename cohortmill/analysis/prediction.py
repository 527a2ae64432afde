"""Predict a sample's cancer type from its mutated genes using cross-validated naive Bayes.

The model consists only of counts, and a fold's training counts are the totals minus its own
counts. All folds are therefore trained in one aggregation and scored in one join.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.analysis.cancer_types import declared_types
from cohortmill.functions.text import to_sql_literals, non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import measured, write_scratch
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations

FOLDS = 5
MIN_TYPE_PERCENT = 1
# Per-gene pseudocount, split across types by their share of all mutations. This down-weights rare
# passenger mutations.
PRIOR_PSEUDOCOUNT = 30
# Scores are summed as scaled integers, so summation order cannot change a prediction.
_SCORE_SCALE = 10**6

_EXAMPLE_COLUMNS = (STUDY, "sample_id", "declared_type", "fold")


def cross_validated_types(registry: EntityRegistry) -> DataFrame:
    """Return the out-of-fold prediction for each sample of a common cancer type."""
    mutations = registry.live(
        get_staged_mutations(registry.dataset).where(non_empty("sample_id"))
    )
    fold_sql = f"int(pmod(xxhash64({STUDY}, sample_id), {FOLDS})) AS fold"
    sample_genes = write_scratch(
        Lookup.of(declared_types(registry))
        .join(mutations, [STUDY])
        .selectExpr(
            STUDY,
            "sample_id",
            "declared_type",
            fold_sql,
            "coalesce(hugo_symbol, '') AS gene",
        )
        .distinct()
    )
    sample_counts, mutation_counts = _common_type_counts(sample_genes)
    labels = sorted({label for label, _ in sample_counts})
    sample_genes = sample_genes.where(F.col("declared_type").isin(labels))
    if not labels:
        return sample_genes.selectExpr(
            *_EXAMPLE_COLUMNS, "declared_type AS predicted_type"
        )

    priors = _training_shares(sample_counts, labels)
    scores_sql = ", ".join(
        f"sum(weights[{index}]) + bigint(ln({prior_sql}[fold]) * {_SCORE_SCALE})"
        for index, prior_sql in enumerate(priors)
    )
    argmax_sql = "int(array_position(scores, array_max(scores)))"
    return (
        _gene_weights(sample_genes, labels, _training_shares(mutation_counts, labels))
        .join(sample_genes, ["gene", "fold"])
        .groupBy(*_EXAMPLE_COLUMNS)
        .agg(F.expr(f"array({scores_sql}) AS scores"))
        .selectExpr(
            *_EXAMPLE_COLUMNS,
            f"element_at(array({to_sql_literals(*labels)}), {argmax_sql}) AS predicted_type",
        )
    )


def _common_type_counts(sample_genes: DataFrame) -> tuple[Counter, Counter]:
    """Count samples and mutated genes per common type and fold. At most 100 types are collected."""
    type_counts = (
        sample_genes.groupBy(*_EXAMPLE_COLUMNS)
        .count()
        .groupBy("declared_type", "fold")
        .agg(F.expr("count(*) AS examples"), F.expr("sum(count) AS mutations"))
        .groupBy("declared_type")
        .agg(
            F.expr("sum(examples) AS examples"),
            F.expr("collect_list(struct(fold, examples, mutations)) AS folds"),
        )
    )
    type_counts, metrics = measured(
        type_counts, total=F.expr("coalesce(sum(examples), 0)")
    )
    common_type_rows = (
        type_counts.where(
            f"declared_type != '' AND examples * 100 >= {metrics['total'] * MIN_TYPE_PERCENT}"
        )
        .selectExpr("declared_type", "inline(folds)")
        .collect()
    )
    return (
        Counter(
            {(row.declared_type, row.fold): row.examples for row in common_type_rows}
        ),
        Counter(
            {(row.declared_type, row.fold): row.mutations for row in common_type_rows}
        ),
    )


def _training_shares(counts: Counter, labels: list[str]) -> list[str]:
    """Return one SQL array per label with its smoothed share of each fold's training counts."""
    training_counts = {
        label: [
            1 + sum(counts[label, f] for f in range(FOLDS) if f != fold)
            for fold in range(FOLDS)
        ]
        for label in labels
    }
    totals = [sum(fold_counts) for fold_counts in zip(*training_counts.values())]
    return [
        f"array({', '.join(f'{count / total!r}D' for count, total in zip(training_counts[label], totals))})"
        for label in labels
    ]


def _gene_weights(
    sample_genes: DataFrame, labels: list[str], share_exprs: list[str]
) -> Lookup:
    """Compute each gene's log enrichment per label and fold, using counts from the other folds."""
    fold_counts = sample_genes.groupBy("gene", "fold").agg(
        F.expr("count(*) AS seen"),
        *(
            F.expr(
                f"count_if(declared_type = {to_sql_literals(label)}) AS seen_{index}"
            )
            for index, label in enumerate(labels)
        ),
    )

    def build_training_count_sql(count_col: str) -> str:
        return f"(sum({count_col}) OVER (PARTITION BY gene) - {count_col})"

    weights_sql = ", ".join(
        f"""bigint({_SCORE_SCALE} * ln(
            ({build_training_count_sql(f'seen_{index}')} / {share_sql}[fold] + {PRIOR_PSEUDOCOUNT})
            / ({build_training_count_sql('seen')} + {PRIOR_PSEUDOCOUNT})))"""
        for index, share_sql in enumerate(share_exprs)
    )
    return Lookup.of(
        fold_counts.selectExpr("gene", "fold", f"array({weights_sql}) AS weights")
    )
