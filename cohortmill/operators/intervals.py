"""Interval overlap joins and counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import with_running_aggregates

SKEW_THRESHOLD = 256
# Enough bits for values up to 2**32, which is the maximum position plus one.
_POSITION_BITS = 33


def overlap_join(
    facts: DataFrame,
    fact_bounds: tuple[str, str],
    regions: DataFrame,
    region_bounds: tuple[str, str],
    on: Sequence[str],
    bin_width: int,
) -> DataFrame:
    """Join facts to regions that match on the ``on`` keys and overlap, with inclusive bounds.

    Both sides are binned, which turns the range join into an equi-join. A pair is kept only in the
    bin where its overlap starts, so no deduplication is needed.
    Positions must not be negative, and no interval may end before it starts.
    """

    def explode_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        bins = f"sequence({start} div {bin_width}, {end} div {bin_width})"
        return df.withColumn("_bin", F.explode(F.expr(bins)))

    overlap_start = f"greatest({fact_bounds[0]}, {region_bounds[0]})"
    overlap_end = f"least({fact_bounds[1]}, {region_bounds[1]})"
    return (
        Lookup.of(explode_bins(regions, *region_bounds))
        .join(explode_bins(facts, *fact_bounds), [*on, "_bin"])
        .where(
            f"{overlap_start} <= {overlap_end} AND _bin = {overlap_start} div {bin_width}"
        )
        .drop("_bin")
    )


@dataclass(frozen=True)
class OverlapCount:
    """Counts the distinct ``owner`` values among the facts that overlap each region.

    ``kinds`` maps each output count column to the SQL predicate that selects its facts. Positions
    range from 0 to ``2**32 - 1``, regions must be distinct, and the ``on`` keys must not be null.
    """

    fact_bounds: tuple[str, str]
    region_bounds: tuple[str, str]
    on: tuple[str, ...]
    owner: str
    kinds: Mapping[str, str]
    bin_width: int

    def of(
        self, facts: DataFrame, regions: DataFrame, skew_threshold: int = SKEW_THRESHOLD
    ) -> DataFrame:
        """Return the regions with their exact overlap counts.

        A fact is joined to at most ``skew_threshold`` regions. Join keys with more regions than
        that are counted with a sweep-line algorithm, which generates no fact-region pairs.
        """
        region_counts = regions.groupBy(*self.on).count()
        hot_keys = Lookup.of(
            region_counts.where(f"count > {skew_threshold}").drop("count")
        )
        if not hot_keys.size:
            return self._by_join(facts, regions)
        joined = self._by_join(facts, hot_keys.join(regions, self.on, "left_anti"))
        skewed = (hot_keys.join(df, self.on, "left_semi") for df in (facts, regions))
        return joined.unionByName(self._by_sweep(*skewed)).select(
            *regions.columns, *self.kinds
        )

    def _by_join(self, facts: DataFrame, regions: DataFrame) -> DataFrame:
        pairs = overlap_join(
            facts,
            self.fact_bounds,
            regions,
            self.region_bounds,
            self.on,
            self.bin_width,
        )
        return (
            pairs.groupBy(*regions.columns, self.owner)
            .agg(
                *(
                    F.expr(f"bool_or({cond}) AS {kind}")
                    for kind, cond in self.kinds.items()
                )
            )
            .unionByName(regions, allowMissingColumns=True)
            .groupBy(*regions.columns)
            .agg(*(F.count_if(kind).alias(kind) for kind in self.kinds))
        )

    def _by_sweep(self, facts: DataFrame, regions: DataFrame) -> DataFrame:
        """Sum, per region, the :meth:`_steps` with ``_reach < start`` and ``_position <= end``.

        Of two different numbers, the smaller has a 0 at the highest bit where they differ. A step
        and a region that satisfy the first condition therefore share exactly one group, keyed by
        that bit and the higher bits. A running sum by position then applies the second condition.
        """

        def explode_bits(df: DataFrame, value_sql: str, bit_value: int) -> DataFrame:
            bits = df.selectExpr(
                "*", f"explode(sequence(0, {_POSITION_BITS - 1})) AS _bit"
            )
            matching = bits.where(f"getbit(bigint({value_sql}), _bit) = {bit_value}")
            return matching.selectExpr(
                "*", f"shiftright(bigint({value_sql}), _bit + 1) AS _above"
            )

        start, end = self.region_bounds
        group_keys = [*self.on, "_bit", "_above"]
        steps = (
            explode_bits(self._steps(facts), "coalesce(_reach + 1, 0)", 0)
            .groupBy(*group_keys, "_position")
            .agg(
                *(
                    F.expr(f"sum(if(_kind = '{k}', _step, 0)) AS {k}")
                    for k in self.kinds
                )
            )
        )
        queries = explode_bits(regions, f"{start} + 1", 1).selectExpr(
            "*", f"{end} AS _position", "true AS _is_region"
        )
        running = with_running_aggregates(
            steps.unionByName(queries, allowMissingColumns=True),
            group_keys,
            order=["_position", "_is_region", start],
            sums={kind: F.coalesce(kind, F.lit(0)) for kind in self.kinds},
        )
        totals = (F.sum(kind).alias(kind) for kind in self.kinds)
        return running.where("_is_region").groupBy(*regions.columns).agg(*totals)

    def _steps(self, facts: DataFrame) -> DataFrame:
        """Emit a +1 and a -1 sweep step for each start position of an owner's facts.

        ``_reach`` is the owner's running maximum end position, excluding the current facts for the
        +1 step and including them for the -1 step. An owner overlaps a region if and only if its
        first fact ending at or after the region's start begins at or before the region's end. Only
        for that fact does exactly one of the two steps have a ``_reach`` before the region's start.
        """
        start, end = self.fact_bounds
        kinds_sql = ", ".join(
            f"if({cond}, '{kind}', NULL)" for kind, cond in self.kinds.items()
        )
        owner_keys = [*self.on, self.owner, "_kind"]
        steps = (
            facts.selectExpr("*", f"explode(array({kinds_sql})) AS _kind")
            .where("_kind IS NOT NULL")
            .groupBy(*owner_keys, F.col(start).alias("_position"))
            .agg(F.max(end).alias("_end"))
            .selectExpr("*", "explode(array(1, -1)) AS _step")
        )
        maxima = {"_reach": F.expr("CASE WHEN _step < 0 THEN _end END")}
        return with_running_aggregates(
            steps, owner_keys, ["_position", F.desc("_step")], {}, maxima
        )
