"""Reports on the mutations and other alterations that would be published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.text import non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.operators.ordering import compute_exact_medians
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.allele_copies import ALLELE_FRACTION
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations

VARIANT_COLUMNS = (
    "chromosome",
    "start_position",
    "end_position",
    "reference_allele",
    "tumor_seq_allele2",
)

_SKETCH_BITS = 14
_MUTATION_PROFILE_FILTER = "genetic_alteration_type = 'MUTATION_EXTENDED'"
_DISCRETE_CNA_FILTER = """genetic_alteration_type = 'COPY_NUMBER_ALTERATION'
    AND datatype IN ('DISCRETE', 'DISCRETE_LONG')"""


def non_silent_calls(registry: EntityRegistry) -> DataFrame:
    """Return non-silent mutation calls that have a gene symbol and match a known sample."""
    calls = get_staged_mutations(registry.dataset).where(
        "hugo_symbol != '' AND variant_classification IS DISTINCT FROM 'Silent'"
    )
    return registry.placed(calls, registry.descriptors.where(_MUTATION_PROFILE_FILTER))


def gene_frequencies(registry: EntityRegistry) -> DataFrame:
    """Rank each study's genes by mutation frequency across all of the study's samples."""
    gene_index = GeneIndex(registry.dataset["gene"])
    matched_calls = registry.placed(
        get_staged_mutations(registry.dataset),
        registry.profiled_descriptors.where(_MUTATION_PROFILE_FILTER),
    )
    mutated_counts = (
        gene_index.resolve(matched_calls)
        .where("entrez_gene_id IS NOT NULL")
        .groupBy(STUDY, "entrez_gene_id")
        .agg(F.count_distinct("sample_id").alias("mutated_samples"))
    )
    study_sizes = registry.sample_ids.narrow(
        lambda df: df.groupBy(STUDY).agg(F.expr("count(*) AS study_samples"))
    )
    # Each window partition holds at most one row per gene in the gene table.
    rank_window = Window.partitionBy(STUDY).orderBy(
        F.desc("mutated_samples"), "entrez_gene_id"
    )
    return study_sizes.join(
        gene_index.genes.join(mutated_counts, ["entrez_gene_id"]), [STUDY]
    ).select(
        STUDY,
        "entrez_gene_id",
        "hugo_gene_symbol",
        "mutated_samples",
        "study_samples",
        F.expr("mutated_samples / study_samples AS frequency"),
        F.row_number().over(rank_window).cast("bigint").alias("gene_rank"),
    )


def mutation_burden(registry: EntityRegistry) -> DataFrame:
    """Compute each sample's distinct variant count and median allele fraction."""
    sample_key = [STUDY, "sample_id"]
    variants = checkpoint(
        non_silent_calls(registry)
        .groupBy(*sample_key, *VARIANT_COLUMNS)
        .agg(F.expr(f"max({ALLELE_FRACTION}) AS fraction"))
        .select(*sample_key, "fraction")
    )
    return (
        registry.sample_ids.rows.join(
            variants.groupBy(*sample_key).count(), sample_key, "left"
        )
        .join(
            compute_exact_medians(variants, sample_key, "fraction"), sample_key, "left"
        )
        .selectExpr(
            *sample_key, "coalesce(count, 0) AS variants", "median AS median_fraction"
        )
    )


def hotspots(registry: EntityRegistry, min_samples: int = 3) -> DataFrame:
    """Find recurrently mutated protein positions and the most frequent change at each."""
    position_sql = "regexp_extract(hgvsp_short, '^p[.][A-Z]([0-9]{1,9})(?![0-9])')"
    site_key = ["hugo_symbol", "protein_position"]
    protein_changes = (
        non_silent_calls(registry)
        .withColumn("protein_position", F.expr(f"int(nullif({position_sql}, ''))"))
        .where("protein_position IS NOT NULL")
        .select(*site_key, "hgvsp_short", STUDY, "sample_id")
        .distinct()
    )
    site_counts = (
        protein_changes.groupBy(*site_key, STUDY)
        .agg(F.count_distinct("sample_id").alias("samples"))
        .groupBy(*site_key)
        .agg(F.sum("samples").alias("samples"), F.count("*").alias("studies"))
        .where(f"samples >= {min_samples}")
    )
    top_changes = (
        protein_changes.groupBy(*site_key, "hgvsp_short")
        .count()
        .groupBy(*site_key)
        .agg(
            F.expr("min(struct(-count, hgvsp_short)).hgvsp_short AS top_change"),
            F.expr("max(count) AS top_change_samples"),
        )
    )
    return site_counts.join(top_changes, site_key)


def alteration_matrix(registry: EntityRegistry) -> DataFrame:
    """Flag the genes that are mutated, amplified, deeply deleted or rearranged in each sample."""
    cell_key = [STUDY, "sample_id", "hugo_symbol"]
    extreme_values = registry.dataset["staged_gene_values"].where(
        "gene_value IN (-2, 2)"
    )
    rearranged_genes = registry.dataset["staged_structural_variants"].selectExpr(
        "stage_meta_id",
        "sample_id",
        "explode(array(site1_hugo_symbol, site2_hugo_symbol)) AS hugo_symbol",
    )
    mutation_calls = non_silent_calls(registry).selectExpr(
        *cell_key, "'mutated' AS kind"
    )
    cna_calls = registry.placed(
        extreme_values, registry.descriptors.where(_DISCRETE_CNA_FILTER)
    )
    alteration_kinds = ("mutated", "amplified", "deleted", "rearranged")
    return (
        mutation_calls.union(
            cna_calls.selectExpr(
                *cell_key, "if(gene_value > 0, 'amplified', 'deleted')"
            )
        )
        .union(registry.placed(rearranged_genes).selectExpr(*cell_key, "'rearranged'"))
        .where(non_empty("hugo_symbol"))
        .groupBy(*cell_key)
        .agg(
            *(
                F.expr(f"bool_or(kind = '{kind}') AS {kind}")
                for kind in alteration_kinds
            )
        )
    )


def cooccurrence(registry: EntityRegistry, top_n: int = 10) -> DataFrame:
    """Compute the contingency table and odds ratio for each pair of a study's most mutated genes.

    Each sample is reduced to a bitmask of those genes, so pairs are generated from at most
    ``2 ** top_n`` aggregated masks per study rather than from individual samples.
    """
    if top_n > 62:
        raise ValueError("A sample's genes must fit the bits of one number.")
    calls = non_silent_calls(registry)
    rank_window = Window.partitionBy(STUDY).orderBy(F.desc("samples"), "hugo_symbol")
    top_genes = Lookup.of(
        calls.groupBy(STUDY, "hugo_symbol")
        .agg(F.count_distinct("sample_id").alias("samples"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(f"rank <= {top_n}")
        .groupBy(STUDY)
        .agg(F.expr("sort_array(collect_list(hugo_symbol)) AS genes"))
    )
    # Bit i represents the i-th entry of the genes array (1-based), and bit 0 all other genes.
    mask_counts = (
        top_genes.join(calls, [STUDY])
        .groupBy(STUDY, "sample_id")
        .agg(
            F.expr(
                "bit_or(shiftleft(1L, int(array_position(genes, hugo_symbol)))) AS mask"
            )
        )
        .groupBy(STUDY, "mask")
        .count()
    )
    contingency_cells = {
        "n_both": (1, 1),
        "n_only_a": (1, 0),
        "n_only_b": (0, 1),
        "n_neither": (0, 0),
    }
    count_exprs = (
        f"sum(if(getbit(mask, a + 1) = {a} AND getbit(mask, b + 1) = {b}, count, 0)) AS {name}"
        for name, (a, b) in contingency_cells.items()
    )
    odds_ratio_sql = (
        "(n_both + 0.5D) * (n_neither + 0.5D) / ((n_only_a + 0.5D) * (n_only_b + 0.5D))"
    )
    return (
        top_genes.join(mask_counts, [STUDY])
        .selectExpr("*", "posexplode(genes) AS (a, gene_a)")
        .selectExpr("*", "posexplode(genes) AS (b, gene_b)")
        .where("a < b")
        .groupBy(STUDY, "gene_a", "gene_b")
        .agg(*map(F.expr, count_exprs))
        .selectExpr("*", f"{odds_ratio_sql} AS odds_ratio")
    )


def estimate_distinct_counts(dataset: Dataset) -> DataFrame:
    """Estimate distinct variants, genes and samples per study, plus a total with an empty study id.

    The total merges the per-study theta sketches. These retain the smallest hashes, so estimates
    are unaffected by row order or duplicates. The standard error is under 1%.
    """
    columns_by_metric = {
        "variants": VARIANT_COLUMNS,
        "genes": ("hugo_symbol",),
        "samples": (STUDY, "sample_id"),
    }

    def build_sketch_sql(metric: str) -> str:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_args = ", ".join(
            f"{column}, {column} IS NULL" for column in columns_by_metric[metric]
        )
        return f"theta_sketch_agg(xxhash64({hash_args}), {_SKETCH_BITS}) AS {metric}"

    def build_estimate_sql(metric: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({metric}, {_SKETCH_BITS})) AS {metric}"

    studies = Lookup.of(
        dataset["staged_meta"].where(non_empty(STUDY)).select("stage_meta_id", STUDY)
    )
    empty_total = studies.rows.sparkSession.sql(f"SELECT '' AS {STUDY}, 0L AS maf_rows")
    return (
        studies.join(get_staged_mutations(dataset), ["stage_meta_id"])
        .groupBy(STUDY)
        .agg(
            F.expr("count(*) AS maf_rows"),
            *(F.expr(build_sketch_sql(metric)) for metric in columns_by_metric),
        )
        .withColumn(STUDY, F.expr(f"explode(array({STUDY}, ''))"))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy(STUDY)
        .agg(
            F.expr("sum(maf_rows) AS maf_rows"),
            *(F.expr(build_estimate_sql(metric)) for metric in columns_by_metric),
        )
    )
