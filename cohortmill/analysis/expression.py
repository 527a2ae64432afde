"""Statistics and models for staged expression matrices, with one matrix per descriptor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.numbers import is_finite
from cohortmill.functions.text import non_empty
from cohortmill.operators.correlation import correlated_features
from cohortmill.operators.fitting import fit_and_apply
from cohortmill.operators.learners import KMeans, PrincipalAxes
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.operators.matrices import (
    CENTRED_EXPR,
    Z_SCORE_EXPR,
    TiledMatrices,
    compute_feature_statistics,
)
from cohortmill.operators.sizing import estimate_num_tasks

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def expression_cells(dataset: Dataset) -> DataFrame:
    """Return raw expression profiles as ``matrix, feature, sample, value``, averaging duplicates."""
    profiles = dataset["staged_meta"].where(
        "genetic_alteration_type = 'MRNA_EXPRESSION' AND datatype = 'CONTINUOUS'"
    )
    valid_values = dataset["staged_gene_values"].where(
        non_empty("hugo_symbol", "sample_id") & is_finite("gene_value")
    )
    profile_ids = Lookup.of(profiles.select("stage_meta_id"))
    cells = average_duplicate_cells(
        profile_ids.join(valid_values, ["stage_meta_id"], "left_semi")
    )
    return cells.toDF("matrix", "feature", "sample", "value")


def average_duplicate_cells(gene_values: DataFrame) -> DataFrame:
    """Return the mean value per descriptor, gene symbol and sample.

    Nearly every row has a unique key, so rows are repartitioned first. Map-side aggregation would
    hold all of a file's rows in memory at once.
    """
    cell_key = ("stage_meta_id", "hugo_symbol", "sample_id")
    materialized = Lookup.of(gene_values.select(*cell_key, "gene_value"), write_scratch)
    num_partitions = estimate_num_tasks(gene_values.sparkSession, materialized.size)
    repartitioned = materialized.rows.repartition(
        num_partitions, "stage_meta_id", "sample_id"
    )
    return repartitioned.groupBy(*cell_key).agg(F.avg("gene_value").alias("gene_value"))


def zscores(cells: DataFrame) -> DataFrame:
    """Compute each cell's z-score within its gene, or null if the gene has zero variance."""
    cells = write_scratch(cells)
    return (
        Lookup.of(compute_feature_statistics(cells))
        .join(cells, ["matrix", "feature"])
        .selectExpr("matrix", "feature", "sample", f"round({Z_SCORE_EXPR}, 6)")
        .toDF("stage_meta_id", "hugo_symbol", "sample_id", "zscore")
    )


def coexpression(
    cells: DataFrame, min_samples: int = 10, min_abs_correlation: float = 0.7
) -> DataFrame:
    """Find positively or negatively correlated gene pairs, using samples with values for both."""
    pairs = correlated_features(cells, min_samples, min_abs_correlation)
    return pairs.toDF("stage_meta_id", "gene_a", "gene_b", "samples", "correlation")


def cluster_subtypes(
    cells: DataFrame, num_clusters: int = 3, min_samples: int = 20
) -> DataFrame:
    """Cluster each profile's samples by k-means on their z-scores. The result is deterministic."""
    clusters = fit_and_apply(
        TiledMatrices(cells, min_samples),
        f"coalesce({Z_SCORE_EXPR}, 0)",
        KMeans(num_clusters),
    )
    return clusters.toDF("stage_meta_id", "sample_id", "subtype")


def principal_components(cells: DataFrame, min_samples: int = 20) -> DataFrame:
    """Project each profile's samples onto two principal components. Genes are centred, not scaled."""
    projections = fit_and_apply(
        TiledMatrices(cells, min_samples, min_features=2), CENTRED_EXPR, PrincipalAxes()
    )
    return projections.toDF("stage_meta_id", "sample_id", "pc1", "pc2")


def value_quantiles(gene_values: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of each matrix's finite values using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "gene_value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        gene_values.where(is_finite("gene_value"))
        .groupBy("stage_meta_id")
        .agg(F.count("*").alias("value_count"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "stage_meta_id",
            "value_count",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )
