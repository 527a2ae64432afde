"""Joins between a large, possibly skewed table and a smaller one of unknown size.

Descriptors, patients, samples and events all grow with the data, so none is safe to broadcast
without a size check. A :class:`Lookup` is measured while it is checkpointed. If it fits the
broadcast limit, the large side is never shuffled; otherwise a shuffle join is used, with hot keys
salted across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortmill.operators.bloom import apply_bloom_filter
from cohortmill.operators.concurrency import ResourceQuota
from cohortmill.operators.materialize import Store, checkpoint, measured, write_scratch
from cohortmill.operators.salting import salted_join

BROADCAST_SETTING = "spark.cohortmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Total broadcast budget for concurrent actions, as a multiple of the broadcast limit.
_CONCURRENT_BROADCASTS = 4
_BROADCAST_SIZES: ContextVar[list[int]] = ContextVar("broadcast_sizes")


@dataclass(frozen=True)
class Lookup:
    """A materialised DataFrame and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, store: Store = checkpoint) -> Lookup:
        """Materialise the DataFrame and estimate its size in a single pass."""
        materialised, metrics = measured(df, store, size=estimate_size_bytes(df))
        return cls(materialised, metrics["size"])

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup is within the broadcast limit."""
        return self.size <= _broadcast_limit(self.rows.sparkSession)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter, projection or aggregation, which must not significantly grow the data.

        A broadcastable lookup reuses its size as an upper bound. A larger one is measured again,
        since the result may fit the broadcast limit.
        """
        df = transform(self.rows)
        return Lookup(df, self.size) if self.fits_broadcast else Lookup.of(df)

    def select(self, *columns: Column | str) -> Lookup:
        """Select the given columns. A large lookup is measured again but not rematerialised."""
        df = self.rows.select(*columns)
        size = (
            self.size
            if self.fits_broadcast
            else df.agg(estimate_size_bytes(df)).first()[0]
        )
        return Lookup(df, size)

    def renamed(self, **new_names: str) -> Lookup:
        """Return the lookup with the given columns renamed."""
        return Lookup(self.rows.withColumnsRenamed(new_names), self.size)

    def where(self, condition: Column | str) -> Lookup:
        """Return the lookup filtered by the condition."""
        return self.narrow(lambda df: df.where(condition))

    def union(self, other: Lookup) -> Lookup:
        """Return the union of both lookups, matching columns by name."""
        return Lookup(self.rows.unionByName(other.rows), self.size + other.size)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        costly: bool = False,
        uses: str | DataFrame | None = None,
        selective: bool = False,
    ) -> DataFrame:
        """Return ``facts.join(self.rows, on, how)`` for an inner, left, left_semi or left_anti join.

        A salted join first counts the join keys in ``facts``, unless ``uses`` supplies the counts
        (see :func:`salted_join`). Set ``costly`` to materialise expensive facts, such as an
        aggregate, so they are not computed twice. Set ``selective`` for an inner or semi join that
        matches few facts, so a Bloom filter drops most unmatched rows before the shuffle.
        """
        if self.fits_broadcast:
            _BROADCAST_SIZES.get([]).append(self.size)
            return facts.join(F.broadcast(self.rows), list(on), how)
        if selective:
            facts = self.prefilter(facts, on)
        return salted_join(
            write_scratch(facts) if costly else facts, self.rows, on, how, uses
        )

    def prefilter(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Drop as many unmatched facts as possible without a shuffle."""
        if self.fits_broadcast:
            return self.join(facts, on, "left_semi")
        return apply_bloom_filter(facts, self.rows, on)


class BroadcastBudget:
    """Limits the total size of lookups broadcast by concurrent actions, each with its own copy.

    An action that exceeds the remaining budget waits for others to finish, which is cheaper than
    shuffling its large side.
    """

    def __init__(self, spark: SparkSession):
        self._quota = ResourceQuota(_CONCURRENT_BROADCASTS * _broadcast_limit(spark))

    @contextmanager
    def room_for(self, build_plan: Callable[[], DataFrame]) -> Iterator[DataFrame]:
        """Build the plan and yield it once quota has been acquired for its broadcast lookups."""
        token = _BROADCAST_SIZES.set(sizes := [])
        try:
            df = build_plan()
        finally:
            _BROADCAST_SIZES.reset(token)
        with self._quota.claim(sum(sizes)):
            yield df


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum(16L + {row_size_sql}), 0)")


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16", *(_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"24 + coalesce(16L * size({expr}) + octet_length(string({expr})), 0)"
    return "8"
