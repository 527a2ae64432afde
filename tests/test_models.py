"""Test approximate aggregates and statistical models against NumPy results and exact counts."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortmill.analysis import queries
from cohortmill.analysis.expression import expression_cells
from cohortmill.analysis.mutations import estimate_distinct_counts
from cohortmill.analysis.prediction import cross_validated_types
from cohortmill.dataset import SCHEMAS, open_dataset
from cohortmill.expected_sql import expand_includes
from cohortmill.operators import matrices as tiling
from cohortmill.operators.contrasts import welch_contrasts
from cohortmill.operators.correlation import correlated_features
from cohortmill.operators.fitting import fit_and_apply
from cohortmill.operators.learners import KMeans, PrincipalAxes
from cohortmill.operators.materialize import checkpoint
from cohortmill.operators.matrices import (
    CENTRED_EXPR,
    Z_SCORE_EXPR,
    TiledMatrices,
    to_tiles,
    deserialize_array,
)
from cohortmill.operators.sizing import TASK_BYTES_SETTING
from cohortmill.publishing.roster import EntityRegistry
from tests.support import to_multiset, data_dir, make_df, run_sql, settings

CELLS_SCHEMA = "matrix string, feature string, sample string, value double"
ONE_TILE, MANY_TILES = 10**6, 1


def to_pandas_matrix(values: np.ndarray) -> pd.DataFrame:
    samples, features = ([f"{i:04d}" for i in range(size)] for size in values.shape)
    return pd.DataFrame(values, samples, features)


@pytest.fixture(scope="module")
def tables() -> dict[str, pd.DataFrame]:
    """Build matrices: clusters with NaNs and a constant gene, wide noise, outliers, zero variance."""
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(3, 12))[rng.integers(3, size=1200)] * 3 + 1e4
    clustered += rng.normal(size=clustered.shape)
    clustered[:, 0] = 0.1
    clustered[rng.random(clustered.shape) < 0.1] = np.nan
    clustered[15:, 10:] = np.nan
    outlier = rng.normal(size=(300, 20))
    outlier[7] += 500
    extreme_outlier = rng.normal(size=(150, 1)) + rng.normal(size=(150, 2))
    extreme_outlier[0] = 1e30, np.nan
    arrays = {
        "drowned": extreme_outlier,
        "clustered": clustered,
        "noise": rng.normal(size=(200, 130)),
        "outlier": outlier,
        "flat": np.ones((70, 2)),
    }
    return {name: to_pandas_matrix(values) for name, values in arrays.items()}


@pytest.fixture(scope="module")
def cells(spark, tables):
    rows = [
        (name, feature, sample, value)
        for name, matrix in tables.items()
        for (sample, feature), value in matrix.stack().dropna().items()
    ]
    return make_df(spark, rows, CELLS_SCHEMA)


@pytest.fixture(scope="module")
def profiles() -> dict[str, pd.DataFrame]:
    """Load the expression profiles with at least 20 samples from the sample dataset."""
    sql = expand_includes("WITH\n-- include analysis/expression_cells\nFROM cells")
    return {
        name: profile_pdf.pivot(index="sample_id", columns="hugo_symbol", values="cell")
        for name, profile_pdf in run_sql(sql, data_dir("sf0.01"))
        .to_pandas()
        .groupby("stage_meta_id")
        if profile_pdf.sample_id.nunique() >= 20
    }


def outputs_by_matrix(result_df, matrices):
    """Pair each input matrix with its model output, aligned to the matrix's sample order."""
    result_pdf = result_df.toPandas().set_index(result_df.columns[:2]).sort_index()
    assert len(result_pdf) == sum(map(len, matrices.values()))
    return [
        (matrix, result_pdf.loc[name].loc[matrix.index])
        for name, matrix in matrices.items()
    ]


def assert_principal(result_df, matrices):
    for matrix, scores in outputs_by_matrix(result_df, matrices):
        variances = np.linalg.eigvalsh((matrix - matrix.mean()).fillna(0).cov())[::-1][
            :2
        ]
        assert np.allclose(
            scores.cov(), np.diag(variances), rtol=0, atol=1e-4 * variances[0]
        )


def assert_well_clustered(result_df, matrices):
    def compute_inertia(points, labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def compute_reference_inertia(points, seed):
        centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
        for _ in range(40):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return compute_inertia(points, labels)

    for matrix, labels in outputs_by_matrix(result_df, matrices):
        points = (
            ((matrix - matrix.mean()) / matrix.std().where(matrix.nunique() > 1))
            .fillna(0)
            .to_numpy()
        )
        labels = labels.iloc[:, 0].to_numpy()
        assert set(labels) <= {0, 1, 2}
        assert compute_inertia(points, labels) <= 1.05 * min(
            compute_reference_inertia(points, seed) for seed in range(10)
        )


def fit_with_each_strategy(cells_df, value_expr, learner, **options):
    """Fit with a single tile, with many tiles in one task, and with passes over many tasks."""
    tiled = TiledMatrices(cells_df.repartition(5), tile_cells=MANY_TILES)
    strategies = [
        (TiledMatrices(cells_df, tile_cells=ONE_TILE), 1),
        (tiled, 100),
        (tiled, 1),
    ]
    return [
        checkpoint(
            fit_and_apply(
                matrices, value_expr, learner, tiles_per_slab=num_tiles, **options
            )
        )
        for matrices, num_tiles in strategies
    ]


def test_principal_axes_maximize_variance_regardless_of_tiling(cells, tables):
    result_dfs = fit_with_each_strategy(cells, CENTRED_EXPR, PrincipalAxes())
    for result_df in result_dfs:
        assert_principal(result_df, tables)
        outputs = (outputs_by_matrix(df, tables) for df in (result_df, result_dfs[0]))
        for (_, scores), (_, baseline) in zip(*outputs):
            assert np.allclose(
                scores, baseline, rtol=0, atol=1e-7 * baseline.abs().max(axis=None)
            )


def test_k_means_has_low_inertia_and_is_independent_of_tiling(cells, tables):
    baseline_df, *other_dfs = fit_with_each_strategy(
        cells, f"coalesce({Z_SCORE_EXPR}, 0)", KMeans(3)
    )
    assert_well_clustered(baseline_df, tables)
    assert all(to_multiset(df) == to_multiset(baseline_df) for df in other_dfs)


def test_hitting_max_steps_gives_complete_results_independent_of_tiling(cells, tables):
    baseline_df, *other_dfs = fit_with_each_strategy(
        cells, f"coalesce({Z_SCORE_EXPR}, 0)", KMeans(3), max_steps=4
    )
    assert baseline_df.count() == sum(map(len, tables.values()))
    assert all(to_multiset(df) == to_multiset(baseline_df) for df in other_dfs)


@pytest.mark.parametrize(
    "unshared, tile_cells", [(0, ONE_TILE), (20, ONE_TILE), (300, MANY_TILES)]
)
def test_correlations_use_only_pairwise_complete_samples(spark, unshared, tile_cells):
    value_fns = {"A": lambda i: 1e7 + i, "B": float, "flat": lambda i: 1e7 + 0.1}
    rows = [
        ("m", gene, f"s{i}", value_fn(i))
        for gene, value_fn in value_fns.items()
        for i in range(12)
    ]
    rows += [
        ("m", gene, f"{gene}{i}", 0.0)
        for gene in ("A", "flat")
        for i in range(unshared)
    ]
    pairs_df = correlated_features(
        make_df(spark, rows, CELLS_SCHEMA), 10, 0.0, tile_cells=tile_cells
    )
    assert list(map(tuple, pairs_df.collect())) == [
        ("m", "A", "B", 12, pytest.approx(1))
    ]


@pytest.mark.parametrize("block_width, tile_cells", [(512, ONE_TILE), (3, MANY_TILES)])
def test_contrasts_match_reference_welch_t_tests(
    spark, cells, tables, block_width, tile_cells
):
    names = ["drowned", "clustered", "flat"]
    expected = {}
    label_rows = []
    for name, step in itertools.product(names, (2, 3, 7, 13, 400)):
        group_pdf = tables[name][1::step]
        label_rows += [
            (name, str(step), sample) for sample in [*group_pdf.index, "unmeasured"]
        ]
        for feature in group_pdf:
            a = group_pdf[feature].dropna()
            b = tables[name][feature].drop(group_pdf.index).dropna()
            if min(len(a), len(b)) >= 5:
                has_variance = max(a.nunique(), b.nunique()) > 1
                t_stat = (
                    (a.mean() - b.mean()) / np.hypot(a.sem(), b.sem())
                    if has_variance
                    else None
                )
                expected_stats = pytest.approx((a.mean(), b.mean(), t_stat))
                expected[name, str(step), feature, len(a), len(b)] = expected_stats
    labels_df = make_df(spark, label_rows, "matrix string, label string, sample string")
    selected_cells_df = cells.where(F.col("matrix").isin(names))
    actual = welch_contrasts(
        selected_cells_df, labels_df, 5, block_width, tile_cells
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:5]: row[5:] for row in actual} == expected
    )


@pytest.mark.parametrize(
    ("block_width", "tile_cells"), [(512, ONE_TILE), (5, ONE_TILE), (5, MANY_TILES)]
)
def test_correlations_match_pandas_pairwise_correlations(
    cells, tables, block_width, tile_cells
):
    expected = {}
    for name, matrix in tables.items():
        correlations = matrix.loc[:, matrix.nunique() > 1].corr(min_periods=10)
        for a, b in itertools.combinations(correlations, 2):
            if abs(correlations[a][b]) >= 0.22:
                expected[name, a, b, len(matrix[[a, b]].dropna())] = correlations[a][b]
    pairs = correlated_features(cells, 10, 0.22, block_width, tile_cells).collect()
    assert len(pairs) == len(expected)
    assert {row[:4]: row.correlation for row in pairs} == pytest.approx(expected)


def test_principal_components_on_sample_data(spark, profiles):
    components_df = queries.expression_components(spark, data_dir("sf0.01"))
    assert_principal(
        components_df,
        {name: matrix for name, matrix in profiles.items() if matrix.shape[1] >= 2},
    )


def test_expression_clustering_on_sample_data(spark, profiles):
    assert_well_clustered(
        queries.cluster_expression_samples(spark, data_dir("sf0.01")), profiles
    )


@pytest.fixture(params=["sample", "unruly", "empty"])
def any_dataset(request) -> str:
    if request.param == "sample":
        return data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dataset")


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dataset):
    sql = """SELECT stage_meta_id, list(gene_value ORDER BY gene_value) AS sorted
        FROM staged_gene_values WHERE isfinite(gene_value) GROUP BY ALL"""
    sorted_values = dict(zip(*run_sql(sql, any_dataset).to_pydict().values()))
    estimates = queries.approx_profile_quantiles(spark, any_dataset).collect()
    assert {row[0]: row.value_count for row in estimates} == {
        k: len(v) for k, v in sorted_values.items()
    }
    for name, count, *quantiles in estimates:
        for probability, value in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            ranks = np.flatnonzero(np.array(sorted_values[name]) == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, any_dataset):
    sql = """SELECT coalesce(study, ''), count(*),
            count(DISTINCT (chromosome, start_position, end_position, reference_allele,
                tumor_seq_allele2)),
            count(DISTINCT hugo_symbol), count(DISTINCT (owner, tumor_sample_barcode))
        FROM (SELECT *, cancer_study_identifier AS study, study AS owner FROM staged_meta)
        JOIN staged_maf USING (stage_meta_id) WHERE study != '' GROUP BY ROLLUP (study)"""
    exact_counts = {
        row[0]: row[1:] for row in zip(*run_sql(sql, any_dataset).to_pydict().values())
    }
    estimates = queries.approx_distinct_variants(spark, any_dataset).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (k, v[0]) for k, v in exact_counts.items()
    )
    for study, *counts in estimates:
        assert counts == pytest.approx(exact_counts[study], rel=0.04, abs=1)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    dataset = dict(open_dataset(spark, data_dir("sf0.1")))
    duplicated_df = (
        dataset["staged_maf"]
        .union(dataset["staged_maf"])
        .repartition(5, "start_position")
    )
    expected, actual = (
        to_multiset(
            estimate_distinct_counts(dataset | {"staged_maf": maf_df}).drop("maf_rows")
        )
        for maf_df in (dataset["staged_maf"], duplicated_df)
    )
    assert expected == actual


def test_mislabelled_sample_is_predicted_as_its_true_type(spark):
    class_sizes = {"lung": 150, "it's skin": 100, "rare": 2, "": 9}
    mutations = [
        {
            "stage_meta_id": cancer_type,
            "tumor_sample_barcode": f"S{i}",
            "hugo_symbol": gene,
        }
        for cancer_type, size in class_sizes.items()
        for i in range(size)
        for gene in (
            "COMMON",
            "COMMON",
            "",
            f"marker of {cancer_type if i else 'lung'}",
        )
    ]
    rows_by_table = {
        "change_set_log": [("cs", "FINISHED_STAGING", 0)],
        "staged_meta": [
            (k, f"study {k}", "", "", "", {"type_of_cancer": k}, "cs")
            for k in class_sizes
        ],
        "staged_maf": mutations,
    }
    registry = EntityRegistry(
        {
            name: make_df(spark, rows, SCHEMAS[name])
            for name, rows in rows_by_table.items()
        }
    )
    assert to_multiset(
        cross_validated_types(registry), "declared_type", "predicted_type"
    ) == {
        ("lung", "lung"): 150,
        ("it's skin", "it's skin"): 99,
        ("it's skin", "lung"): 1,
    }


def test_predictions_outperform_majority_class_baseline(spark):
    rows = queries.predict_cancer_type(spark, data_dir("sf0.01")).collect()
    majority_count = max(Counter(row.declared_type for row in rows).values())
    correct_count = sum(row.predicted_type == row.declared_type for row in rows)
    assert correct_count - majority_count > 0.15 * len(rows)
    assert all(
        0.1 < size / len(rows) < 0.3
        for size in Counter(row.fold for row in rows).values()
    )


def test_predictions_cover_all_samples_of_common_cancer_types(spark, any_dataset):
    sql = """WITH\n-- include publishing/roster
        FROM (SELECT DISTINCT study, sample_id, s.other['type_of_cancer'] AS kind
            FROM live_maf JOIN studies s USING (study) WHERE sample_id != '')
        QUALIFY kind != '' AND 100 * count(*) OVER (PARTITION BY kind) >= count(*) OVER ()"""
    expected = run_sql(expand_includes(sql), any_dataset).to_pydict()
    rows = queries.predict_cancer_type(spark, any_dataset).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(zip(*expected.values()))
    assert {row.predicted_type for row in rows} <= set(expected["kind"])


def test_cross_validation_does_not_leak_held_out_fold(spark):
    """When every gene is unique to one sample, the model can only predict the majority class."""
    dataset = dict(open_dataset(spark, data_dir("sf0.01")))
    gene_expr = "concat_ws('/', stage_meta_id, tumor_sample_barcode, n)"
    unique_genes_expr = f"explode(transform(sequence(1, 9), n -> {gene_expr}))"
    dataset["staged_maf"] = dataset["staged_maf"].withColumn(
        "hugo_symbol", F.expr(unique_genes_expr)
    )
    assert (
        len(
            to_multiset(
                cross_validated_types(EntityRegistry(dataset)), "fold", "predicted_type"
            )
        )
        == 5
    )


@pytest.mark.parametrize("samples", [200, 1000])
def test_averaging_partition_size_stays_bounded_as_matrix_grows(spark, samples):
    profile = ("m", "study", "MRNA_EXPRESSION", "CONTINUOUS", "mrna", {}, "a")
    values_df = spark.range(20 * samples, numPartitions=1).selectExpr(
        "'m' AS stage_meta_id",
        "string(id % 10) AS hugo_symbol",
        "string(id div 20) AS sample_id",
        "float(id % 20) AS gene_value",
    )
    meta_df = make_df(spark, [profile], SCHEMAS["staged_meta"])
    with settings(spark, {TASK_BYTES_SETTING: "80000"}):
        averaged_df = expression_cells(
            {"staged_meta": meta_df, "staged_gene_values": values_df}
        )
    assert to_multiset(averaged_df, "feature", "value") == {
        (str(n), n + 5): samples for n in range(10)
    }
    assert max(to_multiset(averaged_df.select(F.spark_partition_id())).values()) < 1000


@pytest.mark.parametrize("batch_rows", [1, 70])
def test_tile_is_built_in_bounded_batches(
    spark, cells, tables, monkeypatch, batch_rows
):
    matrix = tables["outlier"]
    original_to_dense = tiling._to_dense

    def to_dense_with_limit(batch, fill_value):
        if len(batch) > batch_rows + matrix.shape[1]:
            raise MemoryError(f"{len(batch)} cells at once")
        return original_to_dense(batch, fill_value)

    monkeypatch.setattr(tiling, "_to_dense", to_dense_with_limit)
    selected_cells_df = TiledMatrices(cells.where("matrix = 'outlier'")).cells(
        "value", "true"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        (tile,) = to_tiles(selected_cells_df, 0.0, tasks=2).collect()
    assert tile.samples == list(matrix.index) and np.array_equal(
        deserialize_array(tile.array), matrix
    )
