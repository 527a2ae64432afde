"""Tests for encoding and decoding against the reference SentencePiece library."""

import dataclasses
import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import vocabulary as model
from cohortmill.llm.piece_codec import PieceCodec, decode, encode
from cohortmill.llm.queries import piece_round_trips
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    make_tiny_model,
)
from tests.support import to_multiset, data_dir, make_df


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary, check_every=0)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(st.text() | st.text(" ethn\n▁", max_size=120), max_size=6))
def test_encode_matches_sentencepiece(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([1, 28705, 31999])), max_size=5
    )
)
def test_decode_matches_sentencepiece(codec, library, lists):
    decoded = codec.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


def test_bytes_do_not_merge_across_control_pieces(codec, library):
    id_lists = [
        [197, 1, 131],
        [197, 131],
        [1, 197, 2, 1, 131, 2],
        [1, 28705, 229, 133, 1, 175],
    ]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("adds_prefix", [True, False])
@pytest.mark.parametrize("across_words", [{}, {"a ": -1, "a b": -2}])
def test_handles_tied_scores_and_unknown_characters(
    tmp_path, adds_prefix, across_words
):
    scores = {
        "ab": -1,
        "ba": -1,
        "aa": -1,
        "aba": -3,
        "bc": -4,
        " a": -5,
        "a": -9,
        "b": -9,
        " ": -9,
    }
    tiny_vocabulary = make_tiny_model(
        tmp_path / "m", model.BPE, scores | across_words, adds_prefix
    )
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=tiny_vocabulary.model_bytes
    )
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        for alphabet in ("aabc é", "aabcé") * 100
    ]
    codec = PieceCodec(tiny_vocabulary, check_every=0)
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert codec.decode(encoded).to_pylist() == reference.decode(
        reference.encode(texts)
    )


def test_raises_on_mismatch_with_sentencepiece(vocabulary):
    corrupted_vocabulary = dataclasses.replace(vocabulary, scores=-vocabulary.scores)
    with pytest.raises(ValueError, match="differently"):
        PieceCodec(corrupted_vocabulary).encode(
            pa.array(["thelyntion erressest whenothing"])
        )


def test_rejects_unsupported_models(tmp_path):
    for model_type, remove_extra_whitespace in (
        (model.UNIGRAM, False),
        (model.BPE, True),
    ):
        with pytest.raises(ValueError, match="Only BPE"):
            PieceCodec(
                make_tiny_model(
                    tmp_path / "m",
                    model_type,
                    {"a": -1},
                    squeezes=remove_extra_whitespace,
                )
            )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    long_text = " ".join(generate_words(random.Random(3), 50_000)) * 16
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    docs_df = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENTS_SCHEMA}, ids string, decoded string",
    )
    codec = PieceCodec(vocabulary, check_every=0)
    actual = decode(encode(docs_df, codec), codec).toArrow().to_pylist()
    assert to_multiset((row["doc_id"], row["text"]) for row in actual) == to_multiset(
        rows
    )
    for row in actual:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace(model.SPACE_MARK, " ")


def test_decode_handles_null_and_out_of_range_ids(spark, codec, library):
    ids_df = make_df(spark, [(None,), ([None, 272],), ([-1, 10**6],)], "ids array<int>")
    assert to_multiset(decode(ids_df, codec), "decoded") == to_multiset(
        [("",), ("the",), (library.decode([0, 0]),)]
    )


def test_handles_empty_input(spark, codec):
    assert (
        decode(encode(make_df(spark, [], DOCUMENTS_SCHEMA), codec), codec).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        texts = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()
    assert to_multiset(piece_round_trips(spark, data_dir("sf0.01"))) == to_multiset(
        map(build_expected_row, docs)
    )
