"""Corpus word counts and the add-one smoothed unigram model derived from them.

The vocabulary grows with the corpus, so it is never broadcast. Documents are materialized once as
dictionary-encoded blocks. Each block's distinct words are shuffled to their hash partition (the
``owner`` column), and the corpus-wide counts are shuffled back. This limits skew: even a word that
appears in every document adds only one entry per block to its partition.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    hash_strings,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    slice_batches,
    split_words,
    sanitize_text,
)
from cohortmill.operators.materialize import write_scratch
from cohortmill.operators.salting import salted_join
from cohortmill.session import get_shuffle_partitions

_BLOCK_BYTES = 8 * 2**20
# Bytes of input text per vocabulary partition, which bounds each partition's memory use.
_PARTITION_BYTES = 64 * 2**20
# Each row is either a document in a block, or one partition's shard of the block's dictionary.
# The binary columns are packed arrays, far cheaper to store and shuffle than one row per word.
_BLOCK_SCHEMA = (
    "block bigint, doc_id bigint, version bigint, codes binary, "
    "owner int, words binary, sizes binary, counts binary, n_training bigint"
)
_DOCUMENT_COLUMNS = ("doc_id", "version", "codes")
_BLOCK_TOTALS_SCHEMA = "block bigint, owner int, totals binary"
_DOCUMENT_STATS_SCHEMA = (
    "doc_id bigint, version bigint, n_words bigint, n_known bigint, log_counts double"
)


class WordCounts:
    """Word frequencies over the documents for which ``is_training`` is true.

    Text is split on ASCII whitespace and A-Z is lowercased. Null text is treated as empty. Every
    row is counted, even with a null or duplicate ``doc_id``; other columns are ignored.

    ``table`` has columns ``word, count``, and ``n_documents`` is the number of training documents.
    """

    def __init__(self, docs_df: DataFrame, is_training: Column):
        text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self._owners = n_partitions = max(
            get_shuffle_partitions(docs_df.sparkSession), text_bytes // _PARTITION_BYTES
        )
        schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
        prepared_df = docs_df.select(
            F.col("doc_id").cast("bigint"),
            _text_version(),
            sanitize_text().alias("text"),
            F.coalesce(is_training, F.lit(False)).alias("training"),
        )
        self._blocks = write_scratch(
            prepared_df.mapInArrow(
                lambda batches: _blocks(batches, n_partitions, schema), _BLOCK_SCHEMA
            )
        )
        self.table = write_scratch(
            self._parts().mapInArrow(_emit_word_counts, "word string, count bigint")
        )
        self.n_documents: int = self._blocks.agg(F.sum("n_training")).first()[0] or 0

    def add_one_scores(self) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score`` for each corpus row.

        A document's tokens are its words plus one end token. ``base_score`` is the sum of
        ``log10((c + 1) / (N + V + 1))`` over those tokens, where ``c`` is the token's training
        count, ``N`` is the number of training tokens (``train_tokens``) and ``V`` is the training
        vocabulary size. A token is known if ``c`` is nonzero.
        """
        return self._versioned_scores().drop("version")

    def compared_with(self, scored_df: DataFrame) -> DataFrame:
        """Join :meth:`add_one_scores` with another model's ``score`` for the same rows.

        Rows are matched on ``doc_id`` and ``text``, so each appears once with its own scores, even
        if its ID is null or duplicated.
        """
        join_key = F.struct("doc_id", "version").alias("key")
        other_scores_df = write_scratch(
            scored_df.select(F.col("doc_id").cast("bigint"), _text_version(), "score")
            .groupBy(join_key)
            .agg(F.max("score").alias("score"), F.count("*").alias("copies"))
        )
        base_scores_df = self._versioned_scores().select("*", join_key)
        joined_df = salted_join(
            base_scores_df, other_scores_df, ["key"], "inner", uses="copies"
        )
        return joined_df.drop("key", "version", "copies")

    def _versioned_scores(self) -> DataFrame:
        vocab_size, total_words = self.table.agg(F.count("*"), F.sum("count")).first()
        n_end_tokens = self.n_documents
        train_tokens = (total_words or 0) + n_end_tokens
        end_token_known = int(n_end_tokens > 0)
        docs_df = self._blocks.where("owner IS NULL").select(
            "block", *_DOCUMENT_COLUMNS
        )
        block_totals_df = self._parts().mapInArrow(
            _emit_block_totals, _BLOCK_TOTALS_SCHEMA
        )
        cogrouped = docs_df.groupBy("block").cogroup(block_totals_df.groupBy("block"))
        n_tokens = F.col("n_words") + 1
        log_denominator = float(
            np.log10(train_tokens + vocab_size + end_token_known + 1)
        )
        score = (
            F.col("log_counts")
            + float(np.log10(n_end_tokens + 1))
            - n_tokens * log_denominator
        )
        return cogrouped.applyInArrow(
            _compute_document_stats, _DOCUMENT_STATS_SCHEMA
        ).select(
            "doc_id",
            "version",
            n_tokens.alias("n_tokens"),
            (F.col("n_known") + end_token_known).alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            score.alias("base_score"),
        )

    def _parts(self) -> DataFrame:
        shards_df = self._blocks.where("owner IS NOT NULL").drop(
            *_DOCUMENT_COLUMNS, "n_training"
        )
        return shards_df.repartitionById(self._owners, "owner")


def _text_version() -> Column:
    """Hash the text to distinguish documents that share a ``doc_id``."""
    return F.xxhash64("text").alias("version")


def _blocks(
    batches: Iterable[pa.RecordBatch], n_partitions: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        slice_batches(batches, limit=_BLOCK_BYTES), first_block_id
    ):
        words = split_words(batch["text"])
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        training_codes = words.codes[np.repeat(is_training, np.diff(words.offsets))]
        counts = np.bincount(training_codes, minlength=len(words.distinct))

        # Renumber the words in partition order so their totals can be matched without a join key.
        partition_ids = (hash_strings(words.distinct) % np.uint64(n_partitions)).astype(
            np.int32
        )
        order = np.argsort(partition_ids, kind="stable")
        remapped_codes = np.empty(len(order), np.int32)
        remapped_codes[order] = np.arange(len(order))
        shard_offsets = run_offsets(partition_ids[order])
        word_bytes, word_offsets = flatten_bytes(words.distinct.take(order))
        documents = {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "codes": to_binary_array(remapped_codes[words.codes], words.offsets),
            "n_training": is_training.astype(np.int64),
        }
        dictionary = {
            "owner": partition_ids[order[shard_offsets[:-1]]],
            "words": to_binary_array(word_bytes, word_offsets[shard_offsets]),
            "sizes": to_binary_array(
                np.diff(word_offsets).astype(np.int32), shard_offsets
            ),
            "counts": to_binary_array(counts[order].astype(np.int32), shard_offsets),
        }
        for n_rows, columns in (
            (len(batch), documents),
            (len(shard_offsets) - 1, dictionary),
        ):
            columns["block"] = np.full(n_rows, block_id)
            arrays = [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in schema
            ]
            yield pa.record_batch(arrays, schema)


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _sum_word_counts(
    shards: pa.Table,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return a partition's dictionary-encoded words, per-word totals and shard offsets."""
    sizes, offsets = _unpack(shards["sizes"], np.int32)
    words = to_binary_array(
        _unpack(shards["words"], np.uint8)[0], sizes_to_offsets(sizes)
    ).dictionary_encode()
    totals = np.bincount(
        words.indices.to_numpy(), _unpack(shards["counts"], np.int32)[0]
    )
    return words, totals.astype(np.int64), offsets


def _emit_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        words, totals, _ = _sum_word_counts(pa.Table.from_batches(partition_batches))
        word_counts = pa.table(
            {"word": words.dictionary.cast(pa.string()), "count": totals}
        )
        yield from word_counts.filter(totals > 0).to_batches(2**16)


def _emit_block_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        shards = pa.Table.from_batches(partition_batches)
        words, totals, offsets = _sum_word_counts(shards)
        shard_totals = to_binary_array(totals[words.indices.to_numpy()], offsets)
        yield from shards.select(["block", "owner"]).append_column(
            "totals", shard_totals
        ).to_batches()


def _compute_document_stats(documents: pa.Table, replies: pa.Table) -> pa.Table:
    totals = _unpack(replies.sort_by("owner")["totals"], np.int64)[0]
    codes, offsets = _unpack(documents["codes"], np.int32)
    doc_indices = offsets_to_parent_indices(offsets)
    n_documents = len(documents)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "version": documents["version"],
            "n_words": np.diff(offsets),
            "n_known": np.bincount(
                doc_indices[(totals > 0)[codes]], minlength=n_documents
            ),
            "log_counts": np.bincount(
                doc_indices, np.log10(totals + 1)[codes], n_documents
            ).astype(float),
        }
    )
