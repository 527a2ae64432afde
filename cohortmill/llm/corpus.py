"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.graph import with_components
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` per key.

    Only the key column is shuffled unless there are duplicates.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().agg(F.max("count")).first()[0] in (None, 1):
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("row")
    return non_null_df.groupBy(key).agg(max_row).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark may inline it into a lambda function and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_connected_components(edges_df: DataFrame) -> Lookup:
    """Return ``id, component_id`` for every vertex in a two-column edge list.

    ``component_id`` is the minimum vertex id in the connected component.
    """
    edges_df = edges_df.toDF("a", "b")
    vertices_df = edges_df.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labelled_df = write_scratch(with_components(vertices_df, "id", edges_df))
    min_ids = Lookup.of(
        labelled_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return Lookup.of(
        min_ids.join(labelled_df, ["component"]).select("id", "component_id")
    )


def with_canonical_ids(df: DataFrame) -> DataFrame:
    """Add ``original``, the minimum ``id`` among rows with the same non-null ``digest``.

    Also adds ``copies``, the size of that duplicate group. ``df`` must be materialised.
    """
    duplicate_groups_df = (
        df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        Lookup.of(duplicate_groups_df)
        .join(df, ["digest"], "left")
        .withColumns(
            {
                "original": F.coalesce("original", "id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
    )
