"""Pack tokenised documents into fixed-length training sequences, stored as NumPy files.

Best-fit-decreasing packing (Ding et al., 2024) splits only documents that exceed the sequence
length. Each task packs its own partition, one bounded-size shard at a time, so tokens are never
shuffled. A few thousand documents per shard are enough to make padding negligible.
"""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
    sanitize_text,
)
from cohortmill.llm.task_files import open_file, write_file
from cohortmill.sources import storage

INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, cu_seqlens array<int>, doc_ids array<bigint>, "
    "doc_offsets array<bigint>"
)


@dataclass(frozen=True)
class Tokenizer:
    """Encodes an Arrow array of texts as lists of token ids. All ids are less than ``size``."""

    encode: Callable[[pa.Array], pa.Array]
    size: int
    end_id: int
    pad_id: int = 0


def write_packed(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    sequence_length: int = 2048,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Write packed token sequences to a new ``output_dir`` and return the sequence index.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than a
    sequence are split into full sequences plus a remainder, so no tokens are dropped. Each
    ``shards/*.npz`` file contains:

    - ``input_ids``: a matrix with one row per sequence, padded with ``pad_id``;
    - ``position_ids``: a matrix of positions that reset to 0 for each segment and are 0 in padding;
    - ``cu_seqlens``: the cumulative segment lengths of every row, each starting at 0. The values
      for row ``r`` are ``cu_seqlens[cu_offsets[r] : cu_offsets[r + 1]]``.

    The Parquet table ``index`` is written last and is the manifest of valid shards. For each
    ``row`` of a ``shard`` it stores ``n_tokens``, ``cu_seqlens``, and each segment's source
    document (``doc_ids``) and starting token offset in that document (``doc_offsets``).

    A null or empty text is encoded as ``end_id`` alone. All rows are packed, even those with a null
    or duplicate ``doc_id``. Equal-length segments are packed in input order. Other columns are
    ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    root = storage.qualify(spark, output_dir)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, sizes in _iter_shards(
            slice_batches(batches), tokenizer, shard_tokens
        ):
            arrays, index = _pack_shard(
                doc_ids, tokens, sizes, sequence_length, tokenizer.pad_id
            )
            shard_name = write_file(f"{root}/shards", ".npz", [_to_npz_bytes(arrays)])
            yield pa.record_batch(
                {"shard": pa.repeat(shard_name, len(index["row"])), **index}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    texts.mapInArrow(pack_partition, INDEX_SCHEMA).write.parquet(f"{root}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(storage.escape_glob(f"{root}/index"))


def load_shard(dataset_dir: str, shard_name: str) -> dict[str, np.ndarray]:
    """Load the arrays of a shard listed in the index, for use in training."""
    path = f"{dataset_dir}/shards/{shard_name}"
    with open_file(path) if ":/" in path else open(path, "rb") as stream:
        return dict(np.load(stream))


def best_fit_bin_pack(sizes: Iterable[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed."""
    tree = _CapacityTree(capacity)
    bins_by_free_space = defaultdict(list)
    assignments, n_bins = [], 0
    for size in sizes:
        if free_space := tree.smallest_from(size):
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                tree.set(free_space, False)
        else:
            assignments.append(n_bins)
            free_space, n_bins = capacity, n_bins + 1
        if remaining := free_space - size:
            bins_by_free_space[remaining].append(assignments[-1])
            tree.set(remaining, True)
    return assignments


class _CapacityTree:
    """Segment tree over free capacities. Each node stores the maximum available in its subtree.

    A lookup takes O(log capacity) time, regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def set(self, free_space: int, is_available: bool) -> None:
        largest = self._largest
        node = self._leaves + free_space
        value = free_space if is_available else 0
        while node and largest[node] != value:
            largest[node], value = value, max(value, largest[node ^ 1])
            node //= 2

    def smallest_from(self, size: int) -> int | None:
        largest, node = self._largest, 1
        if largest[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (largest[2 * node] < size)
        return node - self._leaves


def _iter_shards(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, tokens and token counts, flushing once ``shard_tokens`` are buffered."""
    dtype = np.uint16 if tokenizer.size <= 2**16 else np.uint32
    doc_ids, tokens, sizes = [], [], []
    for batch in batches:
        token_ids, offsets = flatten_lists(tokenizer.encode(batch["text"]))
        # Copy the column, since a view would keep the whole batch's texts in memory.
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        tokens.append(np.insert(token_ids.astype(dtype), offsets[1:], tokenizer.end_id))
        sizes.append(np.diff(offsets) + 1)
        if sum(map(len, tokens)) >= shard_tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(
                sizes
            )
            doc_ids, tokens, sizes = [], [], []
    if tokens:
        yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(sizes)


def _pack_shard(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_sizes: np.ndarray,
    seq_len: int,
    pad_id: int,
) -> tuple[dict[str, np.ndarray], dict[str, pa.Array]]:
    """Pack one shard and return its arrays and index columns."""
    n_segments = -(-doc_sizes // seq_len)
    doc_idx = np.repeat(np.arange(len(n_segments)), n_segments)
    doc_offsets = concat_ranges(0, n_segments) * seq_len
    sizes = np.minimum(doc_sizes[doc_idx] - doc_offsets, seq_len)
    longest_first = np.argsort(-sizes, kind="stable")
    row_idx = np.array(best_fit_bin_pack(sizes[longest_first].tolist(), seq_len))
    order = longest_first[np.argsort(row_idx, kind="stable")]
    row_idx, doc_idx, doc_offsets, sizes = (
        np.sort(row_idx),
        doc_idx[order],
        doc_offsets[order],
        sizes[order],
    )

    row_offsets = run_offsets(row_idx)
    segment_offsets = sizes_to_offsets(sizes)
    segment_ends = segment_offsets[1:] - segment_offsets[row_offsets[row_idx]]
    input_ids = np.full((row_idx[-1] + 1, seq_len), pad_id, tokens.dtype)
    position_ids = np.zeros(
        input_ids.shape, np.uint16 if seq_len <= 2**16 else np.uint32
    )
    positions = np.arange(seq_len)
    src_starts = sizes_to_offsets(doc_sizes)[doc_idx] + doc_offsets
    for row, stop, size, start in zip(
        *(v.tolist() for v in (row_idx, segment_ends, sizes, src_starts))
    ):
        input_ids[row, stop - size : stop] = tokens[start : start + size]
        position_ids[row, stop - size : stop] = positions[:size]

    cu_seqlens = np.insert(segment_ends, row_offsets[:-1], 0).astype(np.int32)
    cu_offsets = row_offsets + np.arange(len(row_offsets))
    arrays = {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "cu_offsets": cu_offsets,
    }
    return arrays, {
        "row": pa.array(range(len(input_ids)), pa.int32()),
        "n_tokens": pa.array(cu_seqlens[cu_offsets[1:] - 1]),
        "cu_seqlens": to_list_array(cu_seqlens, cu_offsets),
        "doc_ids": to_list_array(doc_ids.take(doc_idx), row_offsets),
        "doc_offsets": to_list_array(doc_offsets, row_offsets),
    }


def _to_npz_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """Serialise to deterministic NPZ bytes. Token ids compress poorly, so they are stored raw."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, array in arrays.items():
            np.save(entry := io.BytesIO(), array)
            compression = (
                zipfile.ZIP_STORED if name == "input_ids" else zipfile.ZIP_DEFLATED
            )
            archive.writestr(
                zipfile.ZipInfo(f"{name}.npy"), entry.getvalue(), compression, 1
            )
    return buffer.getvalue()
