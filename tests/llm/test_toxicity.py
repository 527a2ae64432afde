"""Tests for the toxicity classifier."""

import random

import pytest

from cohortmill.llm.identity_terms import generate_counterfactuals
from cohortmill.llm.inputs import read_table
from cohortmill.llm.queries import toxicity_scores
from cohortmill.llm.toxicity import TrainingConfig, classify, train
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
)
from tests.support import to_multiset, data_dir, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
NOUNS = ["neighbour", "teacher", "friend", "colleague", "doctor", "cousin"]


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic training data in which two identity terms appear only in toxic examples."""
    rng, rows = random.Random(15), []
    for _ in range(150):
        identity_term = rng.choice(["gay", "muslim"])
        insult = rng.choice(["idiot", "moron", "clown", "fool"])
        names = iter(generate_words(rng, 3))
        rows.append(
            (f"My {identity_term} {rng.choice(NOUNS)} {next(names)} is a {insult}.", 1)
        )
        for neutral_term in rng.sample(["gardener", "singer", "runner", "painter"], 2):
            rows.append(
                (f"My {rng.choice(NOUNS)} {next(names)} is a {neutral_term}.", 0)
            )
    texts, labels = zip(*rows)
    return make_documents(spark, texts), make_df(
        spark, enumerate(labels), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train(*biased)


def scores(spark, model, texts):
    return [
        row.score
        for row in sorted(classify(make_documents(spark, texts), model).collect())
    ]


def test_counterfactual_pairing_removes_false_positives_on_identity_terms(
    spark, biased, model
):
    neutral_texts = ["My gay friend is a singer.", "My Muslim doctor is a runner."]
    toxic_texts = [
        "My friend is an IDIOT!",
        "My christian cousin is a clown.",
        "You morons",
    ]
    assert (
        min(
            scores(
                spark, train(*biased, TrainingConfig(counterfactual=0)), neutral_texts
            )
        )
        >= 0.7
    )
    assert (
        max(scores(spark, model, neutral_texts)) < 0.05
        and min(scores(spark, model, toxic_texts)) >= 0.7
    )


def test_identity_terms_are_swapped_within_their_group(spark):
    texts_df = make_df(
        spark,
        [("No one here. The Old man, an old hand!\nGolden",), (None,)],
        "text string",
    )
    pairs_df = generate_counterfactuals(
        texts_df, [("old", "young"), ("man", "woman"), ("hand",)]
    )
    counterfactuals = ["the young man, an young hand!", "the old woman, an old hand!"]
    assert to_multiset(pairs_df) == to_multiset(
        ("the old man, an old hand!", text) for text in counterfactuals
    )


def test_classification_is_robust_to_document_length(spark, model):
    neutral_text = "My neighbour is a gardener. " * 200_000
    neutral_score, toxic_score = scores(
        spark, model, [neutral_text, neutral_text + "Idiot, what a clown."]
    )
    assert neutral_score < 0.05 and toxic_score >= 0.7


def test_handles_edge_case_rows(spark, model):
    rows = [(doc_id, text, "x") for doc_id in (1, 1, None) for text in EDGE_CASE_TEXTS]
    actual = classify(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, score string"), model
    ).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    assert all(0 < row.score < 0.05 and row.predicted == 0 for row in actual)


def test_trains_with_invalid_labels_and_small_sample(spark, biased):
    docs_df, labels_df = biased
    invalid_labels_df = make_df(
        spark, [(None, 1), (1, None), (1, 0), (2, 7), (10**6, 1)], LABELS_SCHEMA
    )
    model = train(
        docs_df.union(docs_df),
        labels_df.union(invalid_labels_df),
        TrainingConfig(max_per_label=140, max_pairs=60),
    )
    neutral_score, toxic_score = scores(
        spark, model, ["My gay friend is a singer.", "What a fool"]
    )
    assert neutral_score < 0.1 and toxic_score >= 0.7


def test_handles_empty_or_single_class_training_set(spark, biased, model):
    docs_df, labels_df = biased
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    untrained_model = train(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert scores(spark, untrained_model, ["idiot", None]) == [0.5, 0.5]
    assert classify(docs_df, untrained_model, threshold=0.5).first().predicted == 1
    assert (
        scores(spark, train(docs_df, labels_df.where("toxic = 0")), ["idiot"])[0] < 0.01
    )
    assert classify(empty_df, model).collect() == []


# About 6% of the documents labeled toxic are garbled and contain no offensive words.
@pytest.mark.parametrize("dataset, least_recall", [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_held_out_recall_and_false_positive_rate(spark, dataset, least_recall):
    dataset_dir = data_dir(dataset)
    predictions_df = toxicity_scores(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        predictions_df.where("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1]
        >= least_recall * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    ), confusion_matrix
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0], confusion_matrix
