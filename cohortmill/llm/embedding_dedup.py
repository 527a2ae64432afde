"""Cluster near-duplicate embeddings by cosine similarity.

1. Collapse exact duplicates into one canonical vector.
2. Bucket nearby vectors with lattice LSH. A vector's *leader* is the minimum id across its buckets.
3. Among vectors with the same leader, those within half the threshold angle of the centroid form a
   *core*. Every pair in a core meets the threshold, so the links in a large cluster of near
   duplicates are counted in linear time.
4. Compare all remaining pairs that share a bucket by cosine similarity, in tiles of bounded size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    to_list_array,
    flatten_lists,
    offsets_to_parent_indices,
    run_offsets,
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
from cohortmill.llm.e8 import LatticeHash
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch

_HASH_BATCH_SIZE = 256
# Tighten the core threshold by this margin so that rounding errors cannot create false links.
_CORE_MARGIN = 1e-9


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    lsh: LatticeHash = LatticeHash(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if the approximate search finds the pair and their double-precision
    cosine similarity is at least ``min_cosine``. Exact duplicates are always linked. ``n_links``
    counts a vector's direct links, ``component_id`` is the minimum id in its connected component,
    and ``kept`` marks the vector with that id. ``part_rows`` affects performance only.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked.
    Neither are vectors of different dimensions. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the greatest vector. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be in (0, 1].")
    df = embeddings.select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    df = deduplicate_by_key(df, "id", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    digests = write_scratch(df.select("id", F.when(is_valid, digest).alias("digest")))
    canonical_ids = with_canonical_ids(digests)
    duplicates = Lookup.of(
        canonical_ids.where("copies > 1").select("id", "original", "copies")
    )
    vectors = write_scratch(
        duplicates.join(df.where(is_valid), ["id"], "left")
        .where("original IS NULL OR original = id")
        .select("id", "embedding", F.coalesce("copies", F.lit(1)).alias("copies"))
    )

    members = _cell_members(vectors, lsh, min_cosine)
    cores = _find_cores(members, vectors, min_cosine)
    tile_links = _compare_candidates(members, cores, vectors, min_cosine, part_rows)
    all_links = write_scratch(tile_links.unionByName(cores.rows))
    components = find_connected_components(
        all_links.where("id != clan").select("id", "clan")
    )
    link_counts = all_links.groupBy("id").agg(F.sum("links").alias("links"))
    component_lookup = Lookup.of(
        components.join(link_counts, ["id"], costly=True)
    ).renamed(id="original")

    component_id = F.coalesce("component_id", "original")
    return component_lookup.join(canonical_ids, ["original"], "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _unit_vectors_by_dimension(
    lists: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    values, offsets = flatten_lists(lists)
    for dim in np.unique(np.diff(offsets)):
        indices = np.flatnonzero(np.diff(offsets) == dim)
        matrix = values[offsets[indices, None] + np.arange(dim)].astype(np.float64)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        yield indices, matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 0.5
        )


def _cell_members(vectors: DataFrame, lsh: LatticeHash, min_cosine: float) -> DataFrame:
    """Return ``bucket, id, bytes, leader`` for the LSH buckets with more than one vector."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_starts = (
            (batch, offset)
            for batch in batches
            for offset in range(0, len(batch), _HASH_BATCH_SIZE)
        )
        for chunk in (
            batch.slice(offset, _HASH_BATCH_SIZE) for batch, offset in chunk_starts
        ):
            for indices, unit_vectors in _unit_vectors_by_dimension(chunk["embedding"]):
                cells = lsh.cells(unit_vectors, min_cosine)
                ids = np.repeat(chunk["id"].to_numpy()[indices], cells.shape[1])
                byte_sizes = np.full(cells.size, unit_vectors[0].nbytes)
                yield pa.record_batch(
                    {"bucket": cells.ravel(), "id": ids, "bytes": byte_sizes}
                )

    assignments = write_scratch(
        vectors.mapInArrow(assign_buckets, "bucket bigint, id bigint, bytes bigint")
    )
    bucket_stats = assignments.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = Lookup.of(bucket_stats.where("size > 1"))
    return write_scratch(
        shared_buckets.join(assignments, ["bucket"], uses="size").drop("size")
    )


def _find_cores(members: DataFrame, vectors: DataFrame, min_cosine: float) -> Lookup:
    """Return each core member's ``id``, in-core ``links`` count and minimum core id (``clan``)."""
    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + _CORE_MARGIN

    def sum_by_leader(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
                leaders = batch["leader"].to_numpy()[indices]
                order = np.argsort(leaders)
                group_starts = run_offsets(leaders[order])[:-1]
                # Use fixed-point integers so that the sum does not depend on row order.
                sums = np.add.reduceat(
                    np.rint(unit_vectors[order] * 2**20).astype(np.int64), group_starts
                )
                sums_array = to_list_array(
                    sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1]
                )
                yield pa.record_batch(
                    {"leader": leaders[order[group_starts]], "sums": sums_array}
                )

    def filter_core_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (indices, unit_vectors), (_, centroids) in zip(
                _unit_vectors_by_dimension(batch["embedding"]),
                _unit_vectors_by_dimension(batch["mean"]),
            ):
                core_indices = indices[
                    np.einsum("ij,ij->i", unit_vectors, centroids)
                    >= min_centroid_cosine
                ]
                yield batch.select(["id", "leader", "copies"]).take(core_indices)

    leaders = members.groupBy("id").agg(F.min("leader").alias("leader"))
    with_leaders = write_scratch(vectors.join(leaders, "id"))
    centroids = Lookup.of(
        with_leaders.mapInArrow(sum_by_leader, "leader bigint, sums array<bigint>")
        .select("leader", F.posexplode("sums").alias("axis", "sum"))
        .groupBy("leader", "axis")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("leader")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias("mean"))
    )
    with_centroids = centroids.join(with_leaders, ["leader"])
    core_members = write_scratch(
        with_centroids.mapInArrow(
            filter_core_members, "id long, leader long, copies long"
        )
    )
    core_stats = core_members.groupBy("leader").agg(
        F.min("id").alias("clan"), F.sum("copies").alias("size")
    )
    with_stats = Lookup.of(core_stats).join(core_members, ["leader"], uses="size")
    return Lookup.of(with_stats.selectExpr("id", "size - copies AS links", "clan"))


def _compare_candidates(
    members: DataFrame,
    cores: Lookup,
    vectors: DataFrame,
    min_cosine: float,
    part_rows: int,
) -> DataFrame:
    """Return ``id, links, clan``: each vector's link count and minimum connected id per tile."""
    cluster_id = F.coalesce("clan", "id")
    with_cores = cores.select("id", "clan").join(members, ["id"], "left")
    buckets = select_candidate_buckets(
        write_scratch(with_cores.withColumns({"clan": cluster_id, "camp": cluster_id}))
    )
    memberships = buckets.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))

    def count_links(
        tile: pa.RecordBatch, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ((_, unit_vectors),) = _unit_vectors_by_dimension(tile["embedding"])
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_left = len(pair_mask)
        adjacency = pair_mask & (unit_vectors[:n_left] @ unit_vectors.T >= min_cosine)
        if adjacency.any():
            adjacency &= ~_shares_earlier_bucket(tile, n_left)
        link_counts = copies[:n_left] @ adjacency
        link_counts[:n_left] += adjacency @ copies
        return (
            ids[link_counts > 0],
            link_counts[link_counts > 0],
            _min_connected_ids(ids, adjacency)[link_counts > 0],
        )

    payloads = vectors.join(memberships, "id")
    schema = "id long, links long, clan long"
    return compare_in_tiles(buckets, payloads, count_links, schema, part_rows)


def _shares_earlier_bucket(tile: pa.RecordBatch, first: int) -> np.ndarray:
    """Flag pairs that also share a bucket with a lower key, to avoid counting them twice."""
    buckets, offsets = flatten_lists(tile["buckets"])
    is_earlier = buckets < tile["bucket"][0].as_py()
    _, bucket_indices, bucket_sizes = np.unique(
        buckets[is_earlier], return_inverse=True, return_counts=True
    )
    is_shared = bucket_sizes[bucket_indices] > 1
    incidence = np.zeros((len(tile), np.count_nonzero(bucket_sizes > 1)), np.float32)
    incidence[
        offsets_to_parent_indices(offsets)[is_earlier][is_shared],
        (np.cumsum(bucket_sizes > 1) - 1)[bucket_indices[is_shared]],
    ] = 1
    return incidence[:first] @ incidence.T > 0


def _min_connected_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component within a tile."""
    src, dst = np.nonzero(adjacency)
    min_ids = ids.copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
        np.minimum.at(min_ids, dst, min_ids[src])
    return min_ids
