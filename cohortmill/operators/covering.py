"""Find the minimum value among the intervals covering each point, without a full range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.operators.salting import salted_join

SKEW_THRESHOLD = 256


def with_min_covering_value(
    points_df: DataFrame,
    position_col: str,
    intervals_df: DataFrame,
    bound_cols: tuple[str, str],
    on: Sequence[str],
    value: Column,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Add ``cover``, the minimum ``value`` of the same-key closed intervals containing each point.

    Each key's intervals are joined to its points as one sorted array. For skewed keys with more
    than ``skew_threshold`` intervals, each interval is instead split into aligned power-of-two
    blocks, and each point looks up the one block of each size that contains it. Both strategies
    give the same result.
    """
    first, last = (F.col(name).cast("bigint") for name in bound_cols)
    ranges_df = intervals_df.select(
        *on, value.alias("value"), first.alias("first"), last.alias("last")
    )
    range_lookup = Lookup.of(
        ranges_df.where("first <= last").dropna(subset=on), write_scratch
    )
    ranges_df = range_lookup.rows
    skewed_keys = Lookup.of(
        ranges_df.groupBy(*on).count().where(f"count > {skew_threshold}").drop("count")
    )
    grouped = skewed_keys.join(ranges_df, on, "left_anti").repartition(*on).groupBy(*on)
    range_arrays_df = grouped.agg(
        F.expr("sort_array(collect_list(struct(value, first, last))) AS _covers")
    )
    cover_sql = f"get(filter(_covers, c -> `{position_col}` BETWEEN c.first AND c.last), 0).value"
    if range_lookup.fits_broadcast:
        covered_df = Lookup.of(range_arrays_df, write_scratch).join(
            points_df, on, "left", costly=True
        )
    else:
        # Shuffle the points to the arrays' partitions to avoid storing and reshuffling the arrays.
        covered_df = salted_join(write_scratch(points_df), range_arrays_df, on, "left")
    covered_df = covered_df.withColumn("cover", F.expr(cover_sql)).drop("_covers")
    if not skewed_keys.size:
        return covered_df

    covered_df = write_scratch(covered_df)
    point_keys = [*on, position_col]
    skewed_points_df = skewed_keys.join(
        covered_df.select(*point_keys).distinct(), on, "left_semi", costly=True
    )
    blocks = Lookup.of(
        _blocks(skewed_keys.join(ranges_df, on, "left_semi"), on), write_scratch
    )
    levels = [row.level for row in blocks.rows.select("level").distinct().collect()]
    probes_df = skewed_points_df.withColumn("level", F.explode(F.lit(levels)))
    probes_df = probes_df.withColumn(
        "block", F.expr(f"shiftright(bigint(`{position_col}`), level)")
    )
    matches_df = blocks.join(probes_df, [*on, "level", "block"], costly=True)
    min_values = Lookup.of(
        matches_df.groupBy(*point_keys).agg(F.min("value").alias("_cover"))
    )
    merged_df = min_values.join(covered_df, point_keys, "left").withColumn(
        "cover", F.coalesce("cover", "_cover")
    )
    return merged_df.drop("_cover")


def _blocks(intervals_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each block's minimum value. An interval needs only its outermost blocks per level."""
    low_bits_mask = "~shiftleft(-1L, level)"
    return (
        intervals_df.withColumn("level", F.expr("explode(sequence(0, 62))"))
        .withColumn(
            "low",
            F.expr(f"shiftright(first, level) + int(first & {low_bits_mask} != 0)"),
        )
        .withColumn(
            "high",
            F.expr(f"shiftright(last, level) - int(~last & {low_bits_mask} != 0)"),
        )
        .where("low <= high")
        .withColumn("block", F.expr("explode(array(low, high))"))
        .groupBy(*on, "level", "block")
        .agg(F.min("value").alias("value"))
    )
