"""Tests for detecting benchmark contamination in documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cohortmill.llm.decontamination import MatchConfig, find_passages, flag_contaminated
from cohortmill.llm.queries import contaminated_documents
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
)
from tests.support import to_multiset, data_dir, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old capital of the northern kingdom, and why is it red?"


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def compute_shingle_hash_bits(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    return hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)


def brute_force_best_windows(texts, items, config):
    """Yield the best matching window per document and item by exhaustive search, with no index."""
    item_shingles = [set(make_shingles(words_of(item))) for item in items]
    item_frequency = Counter(
        shingle for shingle_set in item_shingles for shingle in shingle_set
    )

    def sum_weights(shingles):
        return sum(1 / item_frequency[shingle] for shingle in shingles)

    for doc_id, words in enumerate(map(words_of, texts)):
        hash_bits = compute_shingle_hash_bits(words)
        for item_id, item in enumerate(map(words_of, items)):
            size = min(len(item), len(words))
            item_simhash = compute_shingle_hash_bits(item).mean(0) > 0.5
            matches = []
            for start in range(len(words) - size + 1 if size >= 5 else 0):
                hamming = int(
                    (
                        (hash_bits[start : start + size].mean(0) > 0.5) != item_simhash
                    ).sum()
                )
                window = make_shingles(words[start : start + size])
                window_weight = sum_weights(item_frequency.keys() & window) + sum(
                    s not in item_frequency for s in window
                )
                shared_weight = sum_weights(item_shingles[item_id].intersection(window))
                similarity = round(
                    shared_weight
                    / max(window_weight, sum_weights(item_shingles[item_id])),
                    12,
                )
                if hamming <= config.radius and similarity >= config.min_similarity:
                    matches.append((-similarity, start, hamming))
            if matches:
                similarity, start, hamming = min(matches)
                yield doc_id, item_id, start, size, hamming, -similarity


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(5, 0.4, radius=7, blocks=4)]
)
def test_matches_brute_force(spark, request, matching):
    if matching != MatchConfig():
        request.getfixturevalue("at_scale")
    rng = random.Random(5)
    template = generate_words(rng, 12)
    items = [generate_words(rng, size) for size in (5, 14, 30, 31, 70)]
    items += [template + generate_words(rng, size) for size in (2, 6, 18)]
    texts = [
        generate_words(rng, rng.choice([0, 3, 50, 69, 140]))
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 3))[
            rng.randint(0, 2) :
        ]
        + generate_words(rng, rng.choice([0, 40]))
        for _ in range(120)
    ]
    texts, items = [*map(" ".join, texts), *EDGE_CASE_TEXTS], list(map(" ".join, items))
    actual = find_passages(
        make_documents(spark, texts),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
        matching,
    )
    expected = to_multiset(brute_force_best_windows(texts, items, matching))
    assert 20 < len(expected) < 120 and to_multiset(actual) == expected


def test_handles_edge_case_rows(spark):
    filler = " ".join(generate_words(random.Random(6), 150_000))
    rows = [
        (1, f"Quiz:\n{QUESTION.upper().replace(',', ' --')}!"),
        (2, f"{filler} {QUESTION}"),
        (
            3,
            "Which river flows through the old capital? Nobody seems to know or care at all.",
        ),
        (4, QUESTION),
        (4, QUESTION),
        (5, None),
        (6, "yes"),
        (None, QUESTION),
    ]
    docs = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{DOCUMENTS_SCHEMA}, item_id int, first int",
    )
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (8, QUESTION),
        (9, None),
        (10, ""),
        (11, "yes"),
    ]
    benchmark = make_df(
        spark, [(*item, 0) for item in items], f"{ITEMS_SCHEMA}, doc_id int"
    )
    actual = {row[0]: row[1:] for row in flag_contaminated(docs, benchmark).collect()}
    flagged = (True, 2, [7, 8], 1.0)
    clean = (False, 0, [], 0.0)
    assert actual == {1: flagged, 2: flagged, 3: clean, 4: flagged, 5: clean, 6: clean}


def test_finds_long_item_with_edits(spark):
    rng = random.Random(7)
    item = generate_words(rng, 1500)
    filler = generate_words(rng, 2000)
    docs = make_documents(
        spark, [" ".join(filler + apply_random_edits(rng, item, 30) + filler)]
    )
    (passage,) = find_passages(
        docs, make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    ).collect()
    assert abs(passage.start_word - 2000) < 20 and 0.9 < passage.similarity < 1


def test_finds_item_with_null_id(spark):
    flags = flag_contaminated(
        make_documents(spark, [QUESTION]),
        make_df(spark, [(None, QUESTION)], ITEMS_SCHEMA),
    )
    assert to_multiset(flags, "contaminated", "n_items") == to_multiset([(True, 1)])


def test_handles_empty_tables(spark):
    benchmark = make_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert flag_contaminated(make_df(spark, [], DOCUMENTS_SCHEMA), benchmark).isEmpty()
    flags = flag_contaminated(
        make_documents(spark, [QUESTION]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert to_multiset(flags, "doc_id", "contaminated") == to_multiset([(0, False)])


def test_query_flags_only_documents_containing_an_item(spark):
    sf_dir = data_dir("sf0.01")
    items, docs = (
        pq.read_table(f"{sf_dir}/{t}.parquet").to_pylist()
        for t in ("benchmark", "documents")
    )
    item_texts = [" ".join(words_of(item["text"])) for item in items]
    doc_texts = {doc["doc_id"]: " ".join(words_of(doc["text"])) for doc in docs}
    expected = {
        doc_id: any(item_text in text for item_text in item_texts)
        for doc_id, text in doc_texts.items()
    }
    assert any(expected.values())
    assert to_multiset(
        contaminated_documents(spark, sf_dir), "doc_id", "contaminated"
    ) == to_multiset(expected.items())
