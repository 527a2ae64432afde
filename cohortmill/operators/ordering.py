"""Row numbering and running aggregates that avoid moving a whole table or group into one task.

A standard window function sorts each window partition in a single task. These operators instead
range-partition the rows evenly and pass each range only the aggregates of the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import measured

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and the last row number in use."""

    lookup: Lookup
    last: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> NumberedRows:
    """Add consecutive row numbers starting at ``after + 1`` in the given order, nulls first.

    If the order has no ties, the numbers don't depend on how the input is partitioned.
    """
    indexed = df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    partition_sql = f"shiftright({output_col}, {_ROW_INDEX_BITS})"
    indexed, metrics = measured(
        indexed,
        size=estimate_size_bytes(indexed),
        count=F.expr("count(*)"),
        last_partition=F.expr(f"coalesce(max({partition_sql}), 0)"),
    )
    preceding_ids = range(metrics["last_partition"])
    counts = (
        dict(indexed.groupBy(F.expr(partition_sql)).count().collect())
        if preceding_ids
        else {}
    )
    offsets = accumulate((counts.get(i, 0) for i in preceding_ids), initial=after + 1)
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[int({partition_sql})]"
    )
    numbered = indexed.withColumn(
        output_col, F.expr(f"{offset_sql} + {output_col} % {2**_ROW_INDEX_BITS}")
    )
    return NumberedRows(Lookup(numbered, metrics["size"]), after + metrics["count"])


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % 2**_ROW_INDEX_BITS


def packed_sort_key(**bit_widths: int) -> Column:
    """Pack non-negative integer columns into one order-preserving sort key of at most 63 bits.

    A sort with this as its first key rarely needs to compare the remaining keys. A value that
    overflows its bit width only causes ties, which the remaining keys then break.
    """
    packed, used_bits = "0L", 0
    for name, width in reversed(bit_widths.items()):
        combined = f"shiftleft(bigint({name}), {used_bits}) + {packed}"
        used_bits += width
        packed = f"if({name} < {2**width - 1}, {combined}, {2**used_bits - 1}L)"
    return F.expr(packed)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    Group columns and summed values must not be null, and the order should have no ties.
    """
    maxima = maxima or {}
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    partitioned = df.repartitionByRange(*group, *order).withColumns(
        {**sums, **maxima, "_range": F.spark_partition_id()}
    )
    # Range bounds are sampled, so both branches below must read the same materialised rows.
    partitioned, metrics = measured(partitioned, last_range=F.max("_range"))
    range_keys = ["_range", *group]
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = partitioned.withColumns(
        {name: fn(name).over(window) for name, fn in agg_fns.items()}
    )
    if not metrics["last_range"]:
        return running.drop("_range")

    preceding = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(fn(name).over(preceding).alias(name) for name, fn in agg_fns.items())
    )
    carry_df = (
        partitioned.groupBy(*range_keys)
        .agg(*(fn(name).alias(name) for name, fn in agg_fns.items()))
        .select(
            *range_keys,
            F.when(F.count("_range").over(preceding) > 0, carry).alias("_carry"),
        )
        .where("_carry IS NOT NULL")
    )
    sum_cols = {name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in sums}
    max_cols = {name: F.greatest(name, f"_carry.{name}") for name in maxima}
    # Only a range's first group can span earlier ranges, so at most one row per range is broadcast.
    combined = running.join(F.broadcast(carry_df), range_keys, "left").withColumns(
        sum_cols | max_cols
    )
    return combined.select(*running.drop("_range").columns)


def compute_exact_medians(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls.

    Avoids Spark's built-in median, which collects all of a group's values in one task.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group, value_col).count()
    ranked = with_running_aggregates(
        counts, group, [value_col], sums={"through": F.col("count")}
    )
    group_sizes = Lookup.of(df.groupBy(*group).agg(F.count(value_col).alias("size")))
    return (
        group_sizes.join(ranked, group)
        .where("2 * through >= size AND 2 * (through - count) <= size")
        .groupBy(*group)
        .agg(F.avg(value_col).alias("median"))
    )
