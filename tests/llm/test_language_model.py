"""Tests for word counts and the subword lattice model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmill.llm import vocabulary as model
from cohortmill.llm.lattice_lm import LatticeModel, refit, score_documents
from cohortmill.llm.queries import language_model_scores
from cohortmill.llm.word_counts import WordCounts
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    make_documents,
    generate_words,
    make_tiny_model,
)
from tests.support import to_multiset, data_dir, make_df

PIECE_SCORES = {
    " ": -2,
    "a": -2.5,
    "b": -3,
    " a": -1.5,
    "ab": -2,
    "aba": -4,
    " ab": -3.5,
    "bc": -5,
}
WORD_COUNTS_SCHEMA = "word string, count bigint"


def enumerate_segmentations(text, piece_ids, vocabulary):
    """Yield every segmentation of the text as a list of piece ids."""
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in piece_ids:
            head = [piece_ids[text[:end]]]
        elif end == 1 and len(vocabulary.byte_ids):
            head = vocabulary.byte_ids[list(text[0].encode())].tolist()
        elif end == 1:
            head = [vocabulary.unknown_id]
        else:
            continue
        yield from (
            head + tail
            for tail in enumerate_segmentations(text[end:], piece_ids, vocabulary)
        )


def brute_force_score(text, vocabulary, lattice):
    normalized = "".join(f" {word}" for word in split_ascii_words(text))
    paths = enumerate_segmentations(normalized, vocabulary.surfaces(), vocabulary)
    log_probs = [
        lattice.log_probabilities[[*path, vocabulary.end_id]].sum() for path in paths
    ]
    return np.logaddexp.reduce(log_probs) / math.log(10)


def brute_force_baseline(rows, is_training):
    counts = Counter(
        t
        for i, text in rows
        if is_training(i)
        for t in [*split_ascii_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_ascii_words(text), None]]
        score = math.fsum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        yield doc_id, len(token_counts), sum(c > 0 for c in token_counts), total, score


def assert_close(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda r: repr(r[:3]))
        for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )


@pytest.fixture
def unigram(tmp_path):
    return make_tiny_model(tmp_path / "m", model.UNIGRAM, PIECE_SCORES)


def test_unigram_scores_marginalize_over_all_segmentations(unigram):
    lattice = LatticeModel.of(unigram)
    texts = ["", "a", "ABa ab\n", "ababab", "abcé cb"]
    assert np.ptp(lattice.log_probabilities[3:] - list(PIECE_SCORES.values())) < 1e-9
    assert np.exp(lattice.log_probabilities).sum() == pytest.approx(1)
    expected = [brute_force_score(text, unigram, lattice) for text in texts]
    assert lattice.score_texts(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_scores_edge_case_rows_with_real_vocabulary(spark, vocabulary):
    lattice = LatticeModel.of(vocabulary)
    texts = [
        None,
        "",
        " \n",
        "The nation",
        "ÉÉ \x00",
        "a\N{EGYPTIAN HIEROGLYPH A001}b",
        "</s>",
    ]
    rows = [(doc_id, text, "x") for doc_id in (1, 1, None) for text in texts]
    scored = score_documents(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, score string"), lattice
    ).collect()
    expected = {text: brute_force_score(text, vocabulary, lattice) for text in texts}
    assert [row.score for row in scored] == pytest.approx(
        [expected[text] for _, text, _ in rows]
    )


def test_very_long_texts_and_words_do_not_underflow(unigram):
    lattice = LatticeModel.of(unigram)
    texts = ["", "aba", "aba " * 2_000_000, "b", "b" * 5001]
    eos_score, single_score, repeated_score, short_score, long_score = (
        lattice.score_texts(pa.array(texts)).to_pylist()
    )
    assert repeated_score - eos_score == pytest.approx(
        2_000_000 * (single_score - eos_score)
    )
    assert long_score - short_score == pytest.approx(
        5000 * lattice.log_probabilities[5] / math.log(10)
    )


def test_single_refit_pass_matches_expected_piece_counts(spark, unigram):
    initial_model = LatticeModel.of(unigram)
    word_counts = {"abab": 5, "ba": 2, "aé": 1, "abc": 3}
    expected_counts = 0.01 * np.isfinite(initial_model.log_probabilities)
    expected_counts[unigram.end_id] += 4
    for word, count in word_counts.items():
        paths = list(enumerate_segmentations(f" {word}", unigram.surfaces(), unigram))
        path_probs = np.exp(
            [initial_model.log_probabilities[path].sum() for path in paths]
        )
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected_counts, path, count * posterior)
    fitted_model = refit(
        initial_model,
        make_df(spark, word_counts.items(), WORD_COUNTS_SCHEMA).repartition(3),
        4,
        passes=1,
    )
    assert np.exp(fitted_model.log_probabilities) == pytest.approx(
        expected_counts / expected_counts.sum()
    )


def test_add_one_scores_match_brute_force(spark, any_scale):
    rng = random.Random(11)
    texts = [
        " ".join(generate_words(rng, n, "abC")) for n in [200_000, *range(60)]
    ] + EDGE_CASE_TEXTS * 2
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = make_df(
        spark, [(*row, 1) for row in rows], f"{DOCUMENTS_SCHEMA}, training int"
    ).repartition(4)
    counts = WordCounts(docs_df, F.col("doc_id") % 5 != 0)
    assert_close(
        counts.add_one_scores().collect(),
        brute_force_baseline(rows, lambda i: i and i % 5),
    )
    expected_counts = Counter(
        word for i, text in rows if i and i % 5 for word in split_ascii_words(text)
    )
    assert to_multiset(counts.table) == to_multiset(expected_counts.items())


def test_handles_empty_training_set(spark, unigram):
    counts = WordCounts(make_documents(spark, [None, "a b"]), F.lit(False))
    assert to_multiset(counts.add_one_scores()) == to_multiset(
        [(0, 1, 0, 0, 0.0), (1, 3, 0, 0, 0.0)]
    )
    initial_model = LatticeModel.of(unigram)
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    assert refit(initial_model, counts.table, counts.n_documents) is initial_model
    assert WordCounts(empty_df, F.lit(True)).add_one_scores().isEmpty()
    assert score_documents(empty_df, initial_model).collect() == []


def test_score_comparison_preserves_rows_with_null_or_duplicate_ids(
    spark, unigram, at_scale
):
    rows = [
        *[(1, "ab a")] * 300,
        (1, "b"),
        (1, None),
        (1, ""),
        (None, "a"),
        (None, "b"),
        (2, "b"),
    ]
    docs_df = make_df(
        spark, [(*row, 7) for row in rows], f"{DOCUMENTS_SCHEMA}, version int"
    ).repartition(3)
    lattice = LatticeModel.of(unigram)
    result_df = WordCounts(docs_df, F.lit(True)).compared_with(
        score_documents(docs_df, lattice)
    )
    scores = lattice.score_texts(pa.array([text or "" for _, text in rows])).to_pylist()
    expected = [
        (i, len(split_ascii_words(t)) + 1, round(s, 9))
        for (i, t), s in zip(rows, scores)
    ]
    assert to_multiset(
        (r.doc_id, r.n_tokens, round(r.score, 9)) for r in result_df.collect()
    ) == to_multiset(expected)


def test_query_outperforms_initial_model_on_held_out_text(spark, vocabulary):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = language_model_scores(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    baseline = brute_force_baseline(
        texts.items(), lambda doc_id: doc_id not in held_out_ids
    )
    assert_close([(row[0], *row[2:6]) for row in actual], baseline)
    initial_scores = LatticeModel.of(vocabulary).score_texts(
        pa.array([texts[i] for i in held_out_ids])
    )
    assert (
        0.8 * sum(initial_scores.to_pylist())
        < sum(row.score for row in actual if row.held_out)
        < 0
    )
