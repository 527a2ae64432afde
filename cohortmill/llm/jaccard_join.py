"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate documents with identical shingle sets.
2. Run a pigeonhole join on parity sketches per size band, so every similar pair shares a bucket.
   Prefix filtering keeps only each document's rarest blocks, so most documents are in no bucket.
3. Compare each document with the most representative document in its buckets. This links a large
   cluster of near duplicates in linear time.
4. Compare the pairs that share a bucket and are not yet connected, in tiles of bounded size.

Each comparison filters on the Hamming distance of bit sketches before computing the exact overlap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    splitmix64,
    concat_ranges,
    run_offsets,
    slice_batches,
    sum_runs,
    sanitize_text,
)
from cohortmill.llm.comparisons import (
    PART_ROWS,
    compare_in_tiles,
    select_candidate_buckets,
)
from cohortmill.llm.corpus import (
    deduplicate_by_key,
    find_connected_components,
    with_canonical_ids,
)
from cohortmill.llm.parity_sketch import (
    BAND_MASK,
    ShingleSets,
    max_symmetric_difference,
    shingle_sets,
    sketch_by_band,
)
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import measured, write_scratch
from cohortmill.session import get_shuffle_partitions

_BLOCKS_PER_TASK = 2**21
# Hot (most frequent) blocks are detected by sampling. This only mitigates skew: a missed block is
# counted like any other, so the sample never affects the result.
_HOT_SAMPLE = 1 / 64
_HOT_SIGHTINGS = 8
_MOST_HOT_BLOCKS = 2**18
_HOT_BLOCK_DOC_FREQ = 2**48
_PROFILE_SCHEMA = (
    "id bigint, n_shingles bigint, digest binary, "
    "sketches array<struct<band: bigint, listed: bigint, spare: bigint>>"
)
_PARTITIONED_BLOCKS_SCHEMA = "task int, blocks array<bigint>, ids array<bigint>"
_SHARED_BLOCKS_SCHEMA = (
    "id bigint, band bigint, bucket bigint, holders bigint, blocks bigint"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` (the connected component's minimum ``doc_id``).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter document becomes a single shingle. Two
    documents are linked if the Jaccard similarity of their sets is at least ``min_similarity``
    (inclusive). Shingles are identified by a 64-bit hash. ``part_rows`` affects performance only.

    Null or blank texts have an empty set and are never linked. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError("The similarity must be in (0, 1] and a shingle needs a word.")
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    shingler = _Shingler(shingle_words, threshold)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_text().alias("text")
    )
    texts = deduplicate_by_key(texts, "id", "text")

    block_count = F.aggregate(
        "sketches.listed", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    profiles, metrics = measured(
        texts.mapInArrow(shingler.profile, _PROFILE_SCHEMA),
        write_scratch,
        blocks=F.sum(block_count),
    )
    canonical_ids = with_canonical_ids(profiles)
    duplicates = Lookup.of(canonical_ids.where("id != original").select("id"))
    # If too large to broadcast, treat exact duplicates as near duplicates: that is cheaper than
    # shuffling all texts to remove them.
    texts_to_index = (
        duplicates.join(texts, ["id"], "left_anti")
        if duplicates.fits_broadcast
        else texts
    )

    members = _bucket_members(
        texts_to_index, profiles, metrics["blocks"] or 0, shingler
    )
    candidate_docs = Lookup.of(members.select("id").distinct()).join(
        texts, ["id"], selective=True
    )
    doc_shingles = write_scratch(
        candidate_docs.mapInArrow(shingler.list_sets, "id long, shingles array<long>")
    )

    def find_links(buckets: DataFrame) -> DataFrame:
        links = compare_in_tiles(
            buckets, doc_shingles, shingler.link, "a long, b long", part_rows
        )
        return write_scratch(links)

    initial_components = find_connected_components(
        find_links(_build_star_buckets(members))
    )
    candidate_buckets = select_candidate_buckets(
        _assign_comparison_groups(
            members, doc_shingles, initial_components, threshold, part_rows // 4
        )
    )
    components = find_connected_components(
        find_links(candidate_buckets).union(initial_components.rows)
    )

    with_components = components.renamed(id="original").join(
        canonical_ids, ["original"], "left"
    )
    component_id = F.coalesce("component_id", "original").alias("component_id")
    return with_components.select(
        F.col("id").alias("doc_id"), "n_shingles", component_id
    )


def _bucket_members(
    texts: DataFrame, profiles: DataFrame, n_blocks: int, shingler: "_Shingler"
) -> DataFrame:
    """Return ``bucket, holders, id, bytes, oddity`` such that similar documents share a bucket.

    Blocks are ranked by document frequency, and each sketch drops its ``spare`` most frequent
    blocks. ``oddity`` is the fraction of a sketch's blocks that appear in no other document.
    """
    tasks = max(
        get_shuffle_partitions(texts.sparkSession), n_blocks // _BLOCKS_PER_TASK + 1
    )
    hot_blocks = _count_hot_blocks(texts, shingler)
    shared_blocks = (
        texts.mapInArrow(
            lambda batches: shingler.deal(batches, tasks, hot_blocks),
            _PARTITIONED_BLOCKS_SCHEMA,
        )
        .repartitionById(tasks, "task")
        .mapInArrow(
            lambda batches: _find_shared_blocks(batches, hot_blocks),
            _SHARED_BLOCKS_SCHEMA,
        )
        .repartition("id", "band")
        .groupBy("id", "band", "bucket", "holders")
        .agg(F.sum("blocks").alias("blocks"))
    )
    sketch_window = Window.partitionBy("id", "band")
    frequency_window = sketch_window.orderBy(F.desc("holders"), "bucket")
    return write_scratch(
        shared_blocks.join(
            profiles.select("id", "n_shingles", F.inline("sketches")), ["id", "band"]
        )
        .withColumn("oddity", 1 - F.sum("blocks").over(sketch_window) / F.col("listed"))
        .withColumn("reached", F.sum("blocks").over(frequency_window))
        .where("reached > spare")
        .selectExpr("bucket", "holders", "id", "8 * n_shingles AS bytes", "oddity")
    )


def _count_hot_blocks(texts: DataFrame, shingler: "_Shingler") -> pd.Series:
    """Return the counts of the most frequent blocks in a sample of the texts, indexed by block."""
    no_hot_blocks = pd.Series([], pd.Index([], np.int64), np.int64)
    block_counts = (
        texts.sample(_HOT_SAMPLE, seed=0)
        .mapInArrow(
            lambda batches: shingler.deal(batches, 1, no_hot_blocks),
            _PARTITIONED_BLOCKS_SCHEMA,
        )
        .select(F.explode("blocks").alias("block"))
        .groupBy("block")
        .count()
        .where(F.col("count") >= _HOT_SIGHTINGS)
        .orderBy(F.desc("count"))
        .limit(_MOST_HOT_BLOCKS)
        .toArrow()
    )
    return pd.Series(block_counts["count"].to_numpy(), block_counts["block"].to_numpy())


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Bucket each document with its hub: the lowest-``oddity`` document it shares a bucket with."""
    sort_key = F.struct("oddity", "id", "bytes")
    hubs = members.groupBy("bucket").agg(
        F.min(sort_key).alias("hub"), F.count("*").alias("size")
    )
    spokes = (
        Lookup.of(hubs.where("size > 1"))
        .join(members, ["bucket"], uses="size")
        .groupBy("id", "bytes")
        .agg(F.min("hub").alias("hub"))
        .where("id != hub.id")
    )
    stack_expr = (
        "stack(2, id, bytes, false, hub.id, hub.bytes, true) AS (id, bytes, outsider)"
    )
    star_buckets = spokes.selectExpr("hub.id AS bucket", stack_expr).distinct()
    return write_scratch(star_buckets.withColumn("clan", F.col("id")))


def _assign_comparison_groups(
    members: DataFrame,
    doc_shingles: DataFrame,
    components: Lookup,
    threshold: Fraction,
    large_bucket_size: int,
) -> DataFrame:
    """Add the current component (``clan``) and a group needing no internal comparisons (``camp``).

    Documents dominated by the same boilerplate form large buckets without being similar. They are
    pruned using the fraction of their shingles found in no other large-bucket document. For
    threshold ``t``, a document with a fraction above ``1 - t`` cannot match any of those documents.
    Documents above ``(1 - t) / (1 + t)`` cannot match each other, so they share a ``camp``.
    """
    in_large_bucket = F.col("holders") > large_bucket_size
    large_bucket_docs = doc_shingles.join(
        members.where(in_large_bucket).select("id").distinct(), "id", "left_semi"
    )
    unshared_counts = Lookup.of(
        large_bucket_docs.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .where("id = last")
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )

    def exceeds_unshared_ratio(ratio: Fraction) -> Column:
        unshared_bytes = 8 * F.coalesce("unshared", F.lit(0))
        return in_large_bucket & (
            unshared_bytes * ratio.denominator > F.col("bytes") * ratio.numerator
        )

    is_dissimilar = exceeds_unshared_ratio((1 - threshold) / (1 + threshold))
    group_id = F.coalesce("component_id", F.when(is_dissimilar, F.col("bucket")), "id")
    candidates = unshared_counts.join(members, ["id"], "left").where(
        ~exceeds_unshared_ratio(1 - threshold)
    )
    return write_scratch(
        components.join(candidates, ["id"], "left")
        .withColumns({"clan": F.coalesce("component_id", "id"), "camp": group_id})
        .select("bucket", "id", "bytes", "clan", "camp")
    )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side steps of the similarity join."""

    width: int
    threshold: Fraction

    def profile(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, shingle set digest and sketch metadata."""
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            sketches = sketch_by_band(sets, self.threshold)
            hash_sums = np.stack(
                [
                    sum_runs(h, sets.offsets)
                    for h in (sets.hashes, splitmix64(sets.hashes))
                ],
                1,
            )
            row_offsets = np.arange(len(batch) + 1)
            digests = to_binary_array(hash_sums, 2 * row_offsets).take(
                pa.array(row_offsets[:-1], mask=sets.sizes == 0)
            )
            metadata = pa.StructArray.from_arrays(
                [sketches.band, np.diff(sketches.offsets), sketches.spare],
                ["band", "listed", "spare"],
            )
            metadata_by_doc = to_list_array(
                metadata, np.searchsorted(sketches.owner, row_offsets)
            )
            columns = {
                "n_shingles": sets.sizes,
                "digest": digests,
                "sketches": metadata_by_doc,
            }
            yield pa.record_batch({"id": batch["id"], **columns})

    def list_sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle hashes."""
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            shingles = to_list_array(sets.hashes.view(np.int64), sets.offsets)
            yield pa.record_batch({"id": batch["id"], "shingles": shingles})

    def deal(
        self, batches: Iterable[pa.RecordBatch], tasks: int, hot_blocks: pd.Series
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition blocks into per-task lists, routing hot blocks by document id instead."""
        for batch in slice_batches(batches):
            sketches = sketch_by_band(
                shingle_sets(batch["text"], self.width), self.threshold
            )
            blocks = sketches.blocks
            ids = np.repeat(
                batch["id"].to_numpy()[sketches.owner], np.diff(sketches.offsets)
            )
            partition_ids = splitmix64(
                np.where(hot_blocks.index.get_indexer(blocks) < 0, blocks, ids)
            ) % np.uint64(tasks)
            partition_ids = partition_ids.astype(np.min_scalar_type(tasks))
            order = np.argsort(partition_ids, kind="stable")
            offsets = run_offsets(partition_ids[order])
            columns = {
                "blocks": to_list_array(blocks[order], offsets),
                "ids": to_list_array(ids[order], offsets),
            }
            yield pa.record_batch(
                {"task": partition_ids[order[offsets[:-1]]].astype(np.int32), **columns}
            )

    def link(self, tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
        """Return a spanning forest of a tile's links, skipping pairs that are already connected."""
        hashes, offsets = flatten_lists(tile["shingles"])
        sets = ShingleSets(hashes.view(np.uint64), offsets)
        sizes, sketches = sets.sizes, sets.bit_sketches()
        component_ids = tile["clan"].to_numpy().copy()
        links = []
        for a, row_mask in enumerate(pair_mask):
            candidates = np.flatnonzero(row_mask & (component_ids != component_ids[a]))
            max_diffs = max_symmetric_difference(
                sizes[a], sizes[candidates], self.threshold
            )
            passes_filter = (
                np.bitwise_count(sketches[candidates] ^ sketches[a]).sum(1, np.int64)
                <= max_diffs
            )
            for b, max_diff in zip(
                candidates[passes_filter].tolist(), max_diffs[passes_filter].tolist()
            ):
                if (
                    component_ids[b] != component_ids[a]
                    and sizes[a] + sizes[b] - 2 * sets.overlap(a, b) <= max_diff
                ):
                    component_ids[component_ids == component_ids[b]] = component_ids[a]
                    links.append((a, b))
        return tile["id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2).T]


def _find_shared_blocks(
    batches: Iterable[pa.RecordBatch], hot_blocks: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Bucket documents by shared block. Blocks found in the same documents form a single bucket."""
    if not (buffered := list(batches)):
        return
    blocks, ids = (
        np.concatenate([flatten_lists(b[c])[0] for b in buffered])
        for c in ("blocks", "ids")
    )
    del buffered
    order = np.argsort(blocks)
    offsets = run_offsets(blocks[order])
    unique_blocks, counts = blocks[order[offsets[:-1]]], np.diff(offsets)
    hot_idx = hot_blocks.index.get_indexer(unique_blocks)
    shared_idx = np.flatnonzero((counts > 1) | (hot_idx >= 0))
    unique_blocks, counts, hot_idx, starts = (
        unique_blocks[shared_idx],
        counts[shared_idx],
        hot_idx[shared_idx],
        offsets[shared_idx],
    )

    id_hashes = splitmix64(ids[order[concat_ranges(starts, counts)]])
    doc_set_hashes = sum_runs(id_hashes, np.append(0, np.cumsum(counts))).view(np.int64)
    buckets = np.where(
        hot_idx < 0,
        doc_set_hashes & ~BAND_MASK | unique_blocks & BAND_MASK,
        unique_blocks,
    )
    doc_freqs = np.where(
        hot_idx < 0,
        counts,
        _HOT_BLOCK_DOC_FREQ + np.append(hot_blocks.to_numpy(), 0)[hot_idx],
    )
    buckets, first_idx, blocks_per_bucket = np.unique(
        buckets, return_index=True, return_counts=True
    )
    columns = {
        "band": buckets & BAND_MASK,
        "bucket": buckets,
        "holders": doc_freqs[first_idx],
        "blocks": blocks_per_bucket,
    }
    repeated_columns = {
        name: np.repeat(values, counts[first_idx]) for name, values in columns.items()
    }
    table = pa.table(
        {
            "id": ids[order[concat_ranges(starts[first_idx], counts[first_idx])]],
            **repeated_columns,
        }
    )
    yield from table.to_batches(2**16)
