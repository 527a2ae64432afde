"""Salted shuffle joins that spread a skewed large side roughly evenly across tasks.

Rows with a hot key are distributed over several salts, and matching rows on the other side are
replicated for each salt. The salt is derived from the row's input partition ID, so it spreads even
identical rows and, unlike a random salt, is deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.session import get_shuffle_partitions

# Hot keys are detected by counting rows per hash bucket, which bounds the size of the aggregation.
_KEY_BUCKETS = 2**16
# Key counts aren't known in advance for a stream, so every key gets this many salts.
_STREAM_SALTS = 32


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    uses: str | DataFrame | None = None,
) -> DataFrame:
    """Return ``facts.join(other, on, how)``, salting hot keys if there are any.

    Hot keys are detected by scanning the join keys of ``facts``. Pass ``uses`` to avoid that scan:
    either the name of a column in ``other`` with each row's number of matching facts, or a cheaper
    DataFrame with the same keys as ``facts``, such as the input to a chain of joins.

    Neither side is broadcast, as Spark's size estimates from compressed files are unreliable.
    """
    # Align the join key types, since equal int and bigint values hash differently.
    casts = {
        key: dtype for key, dtype in set(facts.dtypes) - set(other.dtypes) if key in on
    }
    other = other.withColumns(
        {key: F.col(key).try_cast(dtype) for key, dtype in casts.items()}
    )
    bucket = _hash_bucket(on)
    if isinstance(uses, str):
        keys_df, count_expr = other, F.sum(uses)
    else:
        keys_df = facts if uses is None else uses
        count_expr = F.count("*")
    if facts.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    elif hot_buckets := _find_hot_buckets(keys_df, bucket, count_expr):
        num_salts = _salt_count(bucket, hot_buckets)
    else:
        return facts.join(other.hint("merge"), list(on), how)
    salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def find_hot_keys(
    df: DataFrame, on: Sequence[str], threshold: int
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching every key with more than ``threshold`` rows.

    The predicate may match a few false positives. It is None if no key can exceed the threshold.
    """
    counts = df.groupBy(_hash_bucket(on).alias("number")).count()
    row_count, hot_buckets = counts.selectExpr(
        "coalesce(sum(count), 0)",
        f"collect_list(number) FILTER (WHERE count > {threshold})",
    ).first()
    return row_count, _hash_bucket(on).isin(hot_buckets) if hot_buckets else None


def _hash_bucket(on: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(_KEY_BUCKETS)).cast("int")


def _find_hot_buckets(
    df: DataFrame, bucket: Column, count_expr: Column
) -> dict[int, int]:
    """Map buckets larger than half a shuffle partition to the salt count needed to fit that size."""
    counts = df.groupBy(bucket.alias("number")).agg(count_expr.alias("size"))
    limit = F.sum("size") / (2 * get_shuffle_partitions(df.sparkSession))
    hot_buckets = (
        counts.agg(
            F.collect_list(F.struct("number", "size")).alias("loads"),
            limit.alias("share"),
        )
        .selectExpr("share", "inline(filter(loads, bucket -> bucket.size > share))")
        .selectExpr("number", "ceil(size / share)")
    )
    return dict(hot_buckets.collect())


def _salt_count(bucket: Column, hot_buckets: Mapping[int, int]) -> Column:
    """Return each row's salt count. Uses many small maps, as Spark map lookups are linear scans."""
    slots: list[list[str]] = [[] for _ in hot_buckets]
    for bucket_id, num_salts in hot_buckets.items():
        slots[bucket_id % len(slots)].append(f"{bucket_id}, {num_salts}")
    maps_sql = ", ".join(
        f"CAST(map({', '.join(slot)}) AS map<int, int>)" for slot in slots
    )
    slot_map = F.get(F.expr(f"array({maps_sql})"), bucket % len(slots))
    return F.coalesce(F.try_element_at(slot_map, bucket), F.lit(1))
