"""Tests for packing token ids into sequences."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortmill.llm.packing import (
    Tokenizer,
    best_fit_bin_pack,
    load_shard,
    write_packed,
)
from cohortmill.llm.queries import packed_sequences
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset, data_dir, make_df

END, PAD = 0x110000, 0x110001


@pytest.fixture
def characters():
    def encode(texts):
        return pa.array(
            [list(map(ord, text)) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    return Tokenizer(encode, PAD + 1, END, PAD)


def read_segments(index_df, shard_dir, pad_id):
    """Yield ``(doc_id, offset, ids)`` for every stored segment, validating each packed row."""
    shards = {}
    for entry in index_df.collect():
        arrays = shards.setdefault(entry.shard, None) or load_shard(
            shard_dir, entry.shard
        )
        shards[entry.shard] = arrays
        ids, positions = (
            arrays[name][entry.row].tolist() for name in ("input_ids", "position_ids")
        )
        cu_start, cu_end = arrays["cu_offsets"][entry.row : entry.row + 2]
        assert arrays["cu_seqlens"][cu_start:cu_end].tolist() == entry.cu_seqlens
        assert entry.cu_seqlens[0] == 0 and entry.cu_seqlens[-1] == entry.n_tokens
        assert set(ids[entry.n_tokens :]) <= {pad_id} and not any(
            positions[entry.n_tokens :]
        )
        bounds = pairwise(entry.cu_seqlens)
        for doc_id, offset, (start, end) in zip(
            entry.doc_ids, entry.doc_offsets, bounds, strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            yield doc_id, offset, tuple(ids[start:end])


def reassemble_documents(segments):
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, ids in sorted(segments):
        assert offset == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += ids
    return tokens_by_doc


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_assigns_each_item_to_best_fit_bin(case):
    capacity, sizes = case
    free_space = []
    for size, bin_index in zip(sizes, best_fit_bin_pack(sizes, capacity), strict=True):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            free_space.append(capacity)
        free_space[bin_index] -= size


def test_packs_small_example_into_expected_sequences(spark, tmp_path, characters):
    texts = ["a" * (size - 1) for size in (14, 7, 5, 2, 3)]
    docs_df = make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).coalesce(1)
    index_rows = (
        write_packed(docs_df, characters, str(tmp_path), sequence_length=8)
        .orderBy("row")
        .collect()
    )
    assert [row.cu_seqlens for row in index_rows] == [
        [0, 8],
        [0, 7],
        [0, 6, 8],
        [0, 5, 8],
    ]
    assert [row.doc_ids for row in index_rows] == [[0], [1], [0, 3], [2, 4]]


def test_preserves_all_tokens_and_splits_only_long_documents(
    spark, tmp_path, characters
):
    rng = random.Random(4)
    sizes = [62, 63, 64, 127, 128, 50_000, *(rng.randint(0, 90) for _ in range(200))]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices("abc ", k=size)) for size in sizes]
    output_dir = str(tmp_path / "a [b] c%20")
    index_df = write_packed(
        make_documents(spark, texts), characters, output_dir, 64, shard_tokens=500
    )
    segments = list(read_segments(index_df, output_dir, PAD))
    assert all(offset % 64 == 0 for _, offset, _ in segments)
    assert reassemble_documents(segments) == {
        i: [*map(ord, text or ""), END] for i, text in enumerate(texts)
    }


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark, tmp_path, characters):
    rows = [(None, "a", "x"), (1, "b", "x"), (1, "b", "x")]
    index_df = write_packed(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, row string"),
        characters,
        str(tmp_path),
    )
    expected = [(doc_id, 0, (ord(text), END)) for doc_id, text, _ in rows]
    assert to_multiset(read_segments(index_df, str(tmp_path), PAD)) == to_multiset(
        expected
    )


def test_handles_empty_input(spark, tmp_path, characters):
    assert write_packed(
        make_df(spark, [], DOCUMENTS_SCHEMA), characters, str(tmp_path)
    ).isEmpty()


def test_query_stores_all_tokens_with_low_padding_overhead(spark, library):
    index_df = packed_sequences(spark, data_dir("sf0.01"))
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: library.encode(doc["text"], add_eos=True) for doc in docs
    }
    assert (
        reassemble_documents(read_segments(index_df, index_df.first().folder, 0))
        == expected
    )
    assert sum(map(len, expected.values())) > 0.99 * 2048 * index_df.count()
