"""Tests for the corpus pipeline and its stages."""

import random

import pytest

import corpus_pipeline
from cohortmill.llm import stages
from cohortmill.llm.inputs import read_table
from cohortmill.operators.materialize import write_scratch
from tests.llm.texts import generate_words
from tests.support import to_multiset, data_dir, make_df

COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "score string, n_dropped string, row string, component_id string, given string"
)
FOOTER = "Subscribe to our newsletter today"


def generate_sentence(seed, n_words=40):
    return " ".join(generate_words(random.Random(seed), n_words))


# Synthetic corpus with a test case for each stage.
TEXTS = {
    **{n: f"{generate_sentence(n)} you worthless idiot" for n in range(10)},
    **{n: generate_sentence(n) for n in range(10, 40)},
    **{n: f"{generate_sentence(n)}\n{FOOTER}" for n in (40, 41, 42)},
    50: generate_sentence(50, 200),
    51: generate_sentence(50, 200) + " and a little more",
    60: f"{generate_sentence(60)} {generate_sentence('item', 20)} {generate_sentence(61)}",
    70: None,
    71: "",
    72: generate_sentence(72, 60_000),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [*TEXTS.items(), (39, TEXTS[39]), (None, generate_sentence("no id"))]
    tables = {
        "documents": (
            [(i, t, None, "web", t and len(t) or None, *"abcde") for i, t in rows],
            COLUMNS,
        ),
        "labels": (
            [(n, int(n < 10)) for n in range(2, 38)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": (
            [(1, generate_sentence("item", 20))],
            "item_id bigint, text string",
        ),
    }
    for name, table in tables.items():
        make_df(spark, *table).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, corpus, library):
    docs_df = read_table(spark, corpus, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(10), [], [39, 51], [60]]
    ):
        output_df = write_scratch(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        assert to_multiset(docs_df, "doc_id") == to_multiset(
            output_df, "doc_id"
        ) + to_multiset((n,) for n in dropped_ids)
        docs_df = output_df
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert [rows_by_id[n].text for n in (40, 42, 70, 71)] == [
        generate_sentence(40),
        TEXTS[42],
        None,
        "",
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values() if row.text)
    assert {row[5:] for row in rows_by_id.values()} == {tuple("abcde")}
    tokens = {
        row.doc_id: row.ids for row in stages.tokenize(spark, docs_df, corpus).collect()
    }
    assert tokens == {
        doc_id: library.encode(row.text or "") for doc_id, row in rows_by_id.items()
    }


def test_handles_empty_corpus(spark, corpus):
    docs_df = make_df(spark, [], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = write_scratch(stage(spark, docs_df, corpus))
    assert docs_df.isEmpty()


def test_runs_end_to_end_on_sample_data(spark):
    dataset_dir = data_dir("sf0.01")
    result_df = corpus_pipeline.run(spark, dataset_dir)
    assert 650 < result_df.count() < 900
    toxic_df = result_df.join(read_table(spark, dataset_dir, "labels"), "doc_id").where(
        "toxic = 1"
    )
    # These documents are labeled toxic, but their text is garbled and contains no offensive words.
    assert {row.doc_id for row in toxic_df.collect()} <= {499, 763, 881}
