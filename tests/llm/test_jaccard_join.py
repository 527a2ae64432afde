"""Tests for the parity-sketch Jaccard join."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import jaccard_join
from cohortmill.llm.jaccard_join import group_near_duplicates
from cohortmill.llm.parity_sketch import ShingleSets, shingle_sets, sketch_by_band
from cohortmill.llm.queries import near_duplicate_documents
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    find_connected_components,
    make_documents,
    apply_random_edits,
    generate_words,
)
from tests.support import to_multiset, data_dir, make_df


def make_shingles(text, width=5):
    words = split_ascii_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts: dict, width=5, threshold=Fraction(3, 4)):
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if x and len(x) >= threshold * len(y) and len(x & y) >= threshold * len(x | y)
    ]
    return to_multiset(
        (doc_id, len(shingles[doc_id]), c)
        for doc_id, c in find_connected_components(shingles, edges).items()
    )


def generate_near_duplicates(rng):
    """Generate near-threshold duplicates, transitive chains, shared passages and band-boundary sizes."""
    passage, texts = generate_words(rng, 60), []
    for size in (1, 4, 5, 7, 8, 12, 20, 36, 37, 68, 130, 400):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 20))
            for _ in range(12)
        ]
        texts += [
            original + generate_words(rng, extra) for extra in (1, size // 4, size // 3)
        ]
    chain_words = generate_words(rng, 300)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 13)]
    texts += [passage + generate_words(rng, rng.randint(6, 30)) for _ in range(60)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@given(st.lists(st.text("aAb \n\xa0", max_size=40), max_size=6), st.integers(1, 5))
def test_sets_have_one_hash_per_distinct_shingle(texts, width):
    actual = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [make_shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert len(set(actual.hashes.tolist())) == len(set().union(*expected))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([64, 58]),
)
def test_sketches_bound_the_difference_and_similar_sets_share_a_block(
    shared, only_a, only_b, bits
):
    rng = random.Random(shared)
    hashes = [rng.getrandbits(bits) for _ in range(only_a + shared + only_b)]
    a = sorted(hashes[: only_a + shared])
    b = sorted(hashes[only_a:])
    sets = ShingleSets(np.array(a + b, np.uint64), np.array([0, len(a), len(a + b)]))
    assert (
        np.bitwise_count(np.bitwise_xor(*sets.bit_sketches())).sum() <= only_a + only_b
    )

    sketches = sketch_by_band(sets, Fraction(3, 4))
    prefix_blocks = [set(), set()]
    for set_index, num_spare, (start, stop) in zip(
        sketches.owner, sketches.spare, pairwise(sketches.offsets)
    ):
        prefix_blocks[set_index] |= set(
            sorted(sketches.blocks[start:stop])[: stop - start - num_spare]
        )
    assert prefix_blocks[0] & prefix_blocks[1] or 4 * shared < 3 * len(hashes)


def test_matches_brute_force(spark):
    texts = generate_near_duplicates(random.Random(7))
    assert to_multiset(
        group_near_duplicates(make_documents(spark, texts))
    ) == brute_force_components(dict(enumerate(texts)))


@pytest.mark.parametrize(
    "width, threshold", [(5, Fraction(3, 4)), (2, Fraction(9, 10))]
)
def test_matches_brute_force_with_small_tiles_and_hot_blocks(
    spark, at_scale, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_HOT_SAMPLE", 0.7)
    texts = generate_near_duplicates(random.Random(8))
    actual = group_near_duplicates(
        make_documents(spark, texts), width, float(threshold), part_rows=8
    )
    assert to_multiset(actual) == brute_force_components(
        dict(enumerate(texts)), width, threshold
    )


def test_large_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, comparison_counts = random.Random(9), []
    original = generate_words(rng, 200)
    passage = generate_words(rng, 80)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)]
    texts += [passage + generate_words(rng, rng.randint(15, 90)) for _ in range(1500)]
    original_compare = jaccard_join.compare_in_tiles

    def compare_spy(members, *args):
        buckets = members.selectExpr(
            "bucket", "int(outsider) AS outer", "1 AS size"
        ).groupBy("bucket")
        comparison_counts.extend(
            num_outliers * size
            for _, num_outliers, size in buckets.sum("outer", "size").collect()
        )
        return original_compare(members, *args)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_spy)
    actual = group_near_duplicates(make_documents(spark, map(" ".join, texts)))
    assert to_multiset(actual, "component_id") == to_multiset(
        [(0,)] * 1500 + [(n,) for n in range(1500, 3000)]
    )
    assert sum(comparison_counts) < 10 * len(texts)


def test_handles_ties_and_edge_case_rows(spark):
    long_doc_words = generate_words(random.Random(10), 800_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tb c d e f g h"),
        (3, "q r s t u v"),
        (4, "q r s t u v w"),
        (5, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[100_000:])),
        (7, "a b c d e f g"),
        (7, "zzz"),
        (7, "zzz"),
        (None, "a b c d e f g"),
    ]
    docs = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{DOCUMENTS_SCHEMA}, id int, component_id int",
    )
    expected = [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 3),
        (4, 3, 4),
        (5, 799_996, 5),
        (6, 699_996, 5),
        (7, 1, 7),
    ]
    assert to_multiset(group_near_duplicates(docs)) == to_multiset(expected)


def test_handles_empty_table(spark):
    assert group_near_duplicates(make_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark):
    docs = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pydict()
    expected = brute_force_components(dict(zip(docs["doc_id"], docs["text"])))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert to_multiset(near_duplicate_documents(spark, data_dir("sf0.001"))) == expected
