"""Transitive closure and connected components in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import create_checkpoint_store, measured

EDGES_PER_TASK = 500_000


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``source, target, distance`` for all distinct nodes connected by a directed path.

    Each iteration doubles the search depth. Only paths whose length equals the current depth are
    extended, so a longer path is found once rather than once per node on it. The search also
    terminates on cyclic graphs.
    """
    paths = edges.selectExpr("source", "target", "1 AS distance")
    depth = 1
    store = create_checkpoint_store(edges.sparkSession)
    while True:
        shortest_paths = (
            paths.where("source != target")
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        closure, metrics = measured(
            shortest_paths,
            store,
            size=estimate_size_bytes(shortest_paths),
            longest=F.max("distance"),
        )
        if (metrics["longest"] or 0) < depth:
            return closure
        path_lookup = Lookup(closure.toDF("via", "target", "rest"), metrics["size"])
        frontier = closure.where(f"distance = {depth}").selectExpr(
            "source", "target AS via"
        )
        extended = path_lookup.join(frontier, ["via"]).selectExpr(
            "source", "target", f"{depth} + rest"
        )
        paths, depth = closure.union(extended), 2 * depth


def with_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column with the connected component of each row's ``node_col``.

    ``edges`` must have two columns. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node merges into the neighbour with the lowest hash. This shrinks any graph by a constant
    factor per iteration and allows partial aggregation, even for high-degree nodes. Once at most
    ``edges_per_task`` edges remain, they are merged in a single task.
    """
    mappings: list[Lookup] = []
    edges, store = edges.toDF("a", "b"), create_checkpoint_store(edges.sparkSession)
    while True:
        undirected = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = measured(undirected.distinct(), store, count=F.count("*"))
        if metrics["count"] <= edges_per_task:
            break
        min_neighbour_sql = (
            f"min(struct(xxhash64(other, {len(mappings)}), other)).other AS merged"
        )
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        mappings.append(
            Lookup.of(neighbours.groupBy("node").agg(F.expr(min_neighbour_sql)))
        )
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    schema = edges.toDF("node", "merged").schema
    components = Lookup.of(
        edges.coalesce(1).mapInArrow(_merge_components_locally, schema)
    )
    for mapping in reversed(mappings):
        components = Lookup.of(_relabel(mapping.rows, "merged", components), store)
    return _relabel(
        df.withColumn("component", F.col(node_col)), "component", components
    )


def _relabel(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = (
        mapping.renamed(merged="_merged")
        .renamed(node=column)
        .join(df, [column], "left")
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)


def _merge_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = list(batches)
    if not buffered:
        return
    nodes = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in buffered]
    ).dictionary_encode()
    a, b = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch(
        {"node": nodes.dictionary, "merged": nodes.dictionary.take(root)}
    )
