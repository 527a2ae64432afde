"""Tests for language identification by mixture inference."""

import random

import pytest

from cohortmill.llm.inputs import read_table
from cohortmill.llm.language_id import identify_languages, learn_profiles
from cohortmill.llm.queries import document_languages
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
)
from tests.support import to_multiset, data_dir, make_df

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages and the alphabets used to generate their words.
ALPHABETS_BY_LANGUAGE = {"north": "aeikltsnr", "south": "aeoumbdnr", "east": "αβγδεικλ"}


def generate_text(rng, **counts):
    words = [
        w
        for lang, count in counts.items()
        for w in generate_words(rng, count, ALPHABETS_BY_LANGUAGE[lang])
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(12)
    rows = [
        (generate_text(rng, **{lang: 800}), lang)
        for lang in [*ALPHABETS_BY_LANGUAGE] * 20
    ]
    rows += [
        (None, "north"),
        ("12 + 3", "digits"),
        (generate_text(rng, south=50), None),
        rows[0],
    ]
    return learn_profiles(make_df(spark, rows, LABELLED_SCHEMA).repartition(3))


def test_proportions_and_language_sets_are_recovered(spark, profiles):
    rng = random.Random(13)
    mixtures = [
        {"north": 8},
        {"east": 300},
        {"north": 210, "south": 90},
        {"north": 60, "south": 150, "east": 90},
        {"south": 400_000, "north": 500_000},
    ]
    docs = make_documents(
        spark, [generate_text(rng, **mixture).upper() for mixture in mixtures]
    )
    assert profiles.languages == sorted(ALPHABETS_BY_LANGUAGE)
    for row in identify_languages(docs, profiles).drop("text").collect():
        mixture = mixtures[row.doc_id]
        expected = {
            lang: count / sum(mixture.values()) for lang, count in mixture.items()
        }
        assert row.proportions == pytest.approx(expected, abs=0.04)
        assert (
            row.lang_pred == max(mixture, key=mixture.get)
            and row.score == row.proportions[row.lang_pred]
        )


def test_penalty_suppresses_language_with_few_words(spark, profiles):
    docs = make_documents(spark, [generate_text(random.Random(14), north=200, east=2)])
    assert identify_languages(docs, profiles).first().proportions == {"north": 1.0}
    assert "east" in identify_languages(docs, profiles, penalty=0.1).first().proportions


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        (doc_id, text, "x")
        for doc_id in (1, 1, None)
        for text in [*EDGE_CASE_TEXTS, "12 + ½ = ?"]
    ]
    actual = identify_languages(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, score string"), profiles
    ).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS_BY_LANGUAGE and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.proportions) == ("und", 0, {})


def test_breaks_ties_alphabetically(spark):
    identical_profiles = learn_profiles(
        make_df(spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(make_documents(spark, ["same"]), identical_profiles)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_empty_tables_and_rejects_too_many_languages(spark, profiles):
    empty_profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert to_multiset(
        identify_languages(make_documents(spark, ["abc"]), empty_profiles), "lang_pred"
    ) == to_multiset([("und",)])
    assert (
        identify_languages(make_df(spark, [], DOCUMENTS_SCHEMA), profiles).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(
            make_df(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA), max_languages=1
        )


def test_held_out_accuracy(spark):
    sf_dir = data_dir("sf0.01")
    predictions = document_languages(spark, sf_dir).join(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
