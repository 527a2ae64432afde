"""Primary and foreign key audit for a production database, as Parquet enforces no constraints."""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import to_sql_literals
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.publishing.model import TABLES
from cohortmill.publishing.production import Snapshot
from cohortmill.sources.zone import empty_table

# The table each key column references. ``internal_id`` can be either a patient or a sample key.
_TABLE_BY_KEY_COLUMN = {
    "cancer_study_id": "cancer_study",
    "patient_id": "patient",
    "sample_id": "sample",
    "genetic_profile_id": "genetic_profile",
    "mutation_event_id": "mutation_event",
    "clinical_event_id": "clinical_event",
    "generic_entity_id": "generic_entity",
    "gistic_roi_id": "gistic",
}
_INTERNAL_ID_PARENT_TABLES = {
    "clinical_patient": "patient",
    "clinical_sample": "sample",
}
_KEY_USAGES_SCHEMA = (
    "target_table string, column_name string, keyed_table string, key bigint"
)
_COLUMN_GROUP_KEYS = ("target_table", "column_name")

# Each key maps to one bit of a 64-bit word. Null maps to bit 0 of a word that no other key can use.
_NULL_WORD_INDEX = f"{-(2**60)}L"
_WORD_INDEX = f"coalesce(shiftright(key, 6), {_NULL_WORD_INDEX})"
_BIT_MASK = "shiftleft(1L, int(coalesce(key, 0) & 63))"
_POSITIVE_BITS = (
    "CASE WHEN word > 0 THEN bits WHEN word = 0 THEN bits & ~1L ELSE 0L END"
)


def audit(snapshot: Snapshot) -> DataFrame:
    """Return ``checked_rows`` and ``violations`` per key column and rule for non-empty tables.

    Primary keys must be unique (``repeated_key``) and have no gaps below the maximum
    (``skipped_key``), except those left by replaced studies. Foreign keys must reference an
    existing row (``dangling_key``).

    Keys are dense, so they are shuffled as bitmaps of 64 consecutive keys. A study that holds most
    of the rows causes no task skew. Tables are scanned once, and again only to count dangling rows.
    """
    tables = snapshot.model["tables"] if snapshot.model else []
    empty_df = empty_table(snapshot.production.spark, _KEY_USAGES_SCHEMA)
    key_usages = reduce(DataFrame.union, _iter_key_usages(snapshot, tables), empty_df)
    key_usages = key_usages.selectExpr(
        "*", f"{_WORD_INDEX} AS word", f"{_BIT_MASK} AS bit"
    )
    bitmaps = write_scratch(
        key_usages.groupBy(*_COLUMN_GROUP_KEYS, "keyed_table", "word").agg(
            *map(
                F.expr,
                ("count(*) AS count", "bit_or(bit) AS bits", "max(key) AS highest"),
            )
        )
    )

    pk_bitmaps = bitmaps.where("target_table = keyed_table")
    max_key = F.greatest(F.max("highest"), _lookup_by_table(snapshot.last_keys))
    used_key_count = F.expr(f"sum(bit_count({_POSITIVE_BITS}))")
    pk_results = (
        pk_bitmaps.groupBy(*_COLUMN_GROUP_KEYS)
        .agg(
            F.expr("sum(count) AS checked_rows"),
            F.expr("sum(count - bit_count(bits)) AS repeated"),
            (max_key - used_key_count - _lookup_by_table(snapshot.removed_keys)).alias(
                "skipped"
            ),
        )
        .selectExpr(
            *_COLUMN_GROUP_KEYS,
            "checked_rows",
            "stack(2, 'repeated_key', repeated, 'skipped_key', skipped) AS (rule, violations)",
        )
    )
    fk_bitmaps = bitmaps.where("target_table != keyed_table")
    fk_results = (
        fk_bitmaps.selectExpr(*_COLUMN_GROUP_KEYS, "count", "0L AS dangling")
        .union(
            _find_dangling_references(key_usages, fk_bitmaps, pk_bitmaps).selectExpr(
                *_COLUMN_GROUP_KEYS, "0L", "1L"
            )
        )
        .groupBy(*_COLUMN_GROUP_KEYS, F.expr("'dangling_key' AS rule"))
        .agg(
            F.expr("sum(count) AS checked_rows"), F.expr("sum(dangling) AS violations")
        )
    )
    return fk_results.unionByName(pk_results)


def _find_dangling_references(
    uses: DataFrame, fk_bitmaps: DataFrame, pk_bitmaps: DataFrame
) -> DataFrame:
    """Return the key usages present in the foreign key bitmaps but not the primary key bitmaps."""
    non_null_bitmaps = pk_bitmaps.where(f"word != {_NULL_WORD_INDEX}")
    existing_keys = non_null_bitmaps.selectExpr("keyed_table", "word", "bits AS found")
    missing_keys = Lookup.of(
        fk_bitmaps.join(existing_keys.hint("merge"), ["keyed_table", "word"], "left")
        .selectExpr(
            *_COLUMN_GROUP_KEYS, "word", "bits & ~coalesce(found, 0L) AS missing"
        )
        .where("missing != 0")
    )
    if not missing_keys.size:
        return uses.limit(0)
    return missing_keys.join(uses, [*_COLUMN_GROUP_KEYS, "word"], selective=True).where(
        "(missing & bit) != 0"
    )


def _lookup_by_table(values_by_table: Mapping[str, int]) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain(*values_by_table.items()))).cast(
        "map<string, bigint>"
    )
    return F.coalesce(F.try_element_at(lookup_map, "target_table"), F.lit(0))


def _iter_key_usages(snapshot: Snapshot, tables: list[str]) -> Iterator[DataFrame]:
    for table in tables:
        table_by_column = _TABLE_BY_KEY_COLUMN | {
            "internal_id": _INTERNAL_ID_PARENT_TABLES.get(table, table)
        }
        stack_rows = [
            f"'{table}', '{column}', '{table_by_column[column]}', {column}"
            for column in TABLES[table].columns
            if column in table_by_column
        ]
        if stack_rows:
            unpivoted = snapshot[table].selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
            )
            nullable_cols_sql = to_sql_literals("", *TABLES[table].optional)
            key_usages = unpivoted.toDF(
                "target_table", "column_name", "keyed_table", "key"
            )
            yield key_usages.where(
                f"key IS NOT NULL OR column_name NOT IN ({nullable_cols_sql})"
            )
