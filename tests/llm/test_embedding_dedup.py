"""Tests for embedding deduplication with lattice hashing."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortmill.llm import embedding_dedup
from cohortmill.llm.e8 import ROOTS, LatticeHash, nearest_points
from cohortmill.llm.embedding_dedup import group_similar_embeddings
from cohortmill.llm.queries import near_duplicate_embeddings
from tests.llm.texts import find_connected_components
from tests.support import to_multiset, data_dir, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def table(spark, vectors):
    return make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA).repartition(
        3, "vec_id"
    )


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return to_multiset(
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_points_are_decoded_to_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    decoded = nearest_points(points)
    assert len(ROOTS) == 240 and (np.square(ROOTS).sum(1) == 2).all()
    assert (decoded.sum(1) % 2 == 0).all() and (np.ptp(decoded % 1, axis=1) == 0).all()
    assert ((points - decoded) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("length", [16, 64, 768])
def test_high_recall_at_threshold_and_low_false_positive_rate(length):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(1000, length)))

    def compute_collision_rate(cosine):
        cells = (
            LatticeHash().cells(v, 0.95)
            for v in (originals, random_vectors_at_cosine(rng, originals, cosine))
        )
        return np.mean([bool(set(a) & set(b)) for a, b in zip(*cells)])

    assert (
        compute_collision_rate(0.95) >= 0.95
        and compute_collision_rate(0.98) >= 0.998
        and compute_collision_rate(0.0) <= 0.01
    )


@pytest.mark.parametrize("part_rows", [1024, 8])
def test_matches_brute_force_at_full_recall(spark, request, part_rows):
    if part_rows == 8:
        request.getfixturevalue("at_scale")
    rng = np.random.default_rng(3)
    centroids = np.repeat(
        normalize_vectors(rng.normal(size=(12, 24))), [1, 2, 3, 5, 9, 40] * 2, 0
    )
    vectors = random_vectors_at_cosine(
        rng, centroids, rng.uniform(0.94, 1, len(centroids))
    )
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[::7], vectors[::14], 3 * vectors[:9]])
    )
    high_recall_hash = LatticeHash(tables=16, lattices=2, spread=0.1)
    actual = group_similar_embeddings(
        table(spark, vectors), 0.95, high_recall_hash, part_rows
    )
    assert to_multiset(actual) == brute_force_dedup(vectors)


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(4)
    originals = normalize_vectors(rng.normal(size=(1200, 64)))
    vectors = np.concatenate(
        [
            originals,
            random_vectors_at_cosine(
                rng, originals, rng.uniform(0.94, 0.96, len(originals))
            ),
        ]
    )
    actual = dict(
        to_multiset(
            group_similar_embeddings(table(spark, vectors)), "vec_id", "n_links"
        ).keys()
    )
    expected = {row[0]: row[1] for row in brute_force_dedup(vectors)}
    assert all(actual[n] <= expected[n] for n in expected)
    assert sum(actual.values()) >= 0.95 * sum(expected.values()) > 0


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng, outlier_counts = np.random.default_rng(5), []
    cluster = random_vectors_at_cosine(
        rng, np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 3000, 0), 0.995
    )
    original_compare = embedding_dedup.compare_in_tiles

    def compare_spy(members, *args):
        outlier_counts.append(members.where("outsider").count())
        return original_compare(members, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_spy)
    actual = group_similar_embeddings(table(spark, cluster))
    assert (
        to_multiset(actual, "n_links", "component_id") == {(2999, 0): 3000}
        and sum(outlier_counts) == 0
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors, 100), (None, [1.0, 2.0])]
    rows += [
        (1, [1.0, 2.0]),
        (2, [1e200, 2e200]),
        (3, [1e-200, 2e-200]),
        (4, [1.0, 2.0, 0.0]),
    ]
    rows += [(5, [-1.0, -2.0]), (6, [1.0, 2.0]), (6, [1.0, 2.0]), (6, [-5.0, 1.0])]
    embeddings = make_df(
        spark, [(*row, 0, 0) for row in rows], f"{VECTORS_SCHEMA}, id int, kept int"
    )
    singletons = [(n, 0, n, True) for n in (4, 5, *range(100, 112))]
    assert to_multiset(group_similar_embeddings(embeddings)) == to_multiset(
        singletons + [(n, 3, 1, n == 1) for n in (1, 2, 3, 6)]
    )


def test_handles_empty_table(spark):
    assert group_similar_embeddings(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark):
    embeddings = pq.read_table(f"{data_dir('sf0.01')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    expected = brute_force_dedup(np.array(embeddings["embedding"].to_pylist()))
    assert to_multiset(near_duplicate_embeddings(spark, data_dir("sf0.01"))) == expected
