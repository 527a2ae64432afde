"""Blank ID checks for the staged tables that no publishing rule covers.

For example, a matrix with a trailing tab in its header stages values with a blank sample ID.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset, filter_by_descriptors
from cohortmill.sources.change_sets import only
from cohortmill.staging import routes
from cohortmill.staging.tables import StagingTable

CHECKED_ROUTES = (
    routes.PROTEIN_LEVELS,
    routes.GENESET_SCORES,
    routes.GENERIC_ASSAYS,
    routes.GENE_PANELS,
    routes.DRIVER_ANNOTATIONS,
    routes.RESOURCE_DEFINITIONS,
    *routes.RESOURCE_LINKS,
)
BLANK_IDS_SCHEMA = (
    "stage_meta_id string, staging_table string, column_name string, staged_rows bigint, "
    "blank_rows bigint"
)


def count_blank_ids(
    read_staged_table: Callable[[StagingTable], DataFrame],
    tables: Iterable[StagingTable] = tuple(route.table for route in CHECKED_ROUTES),
) -> DataFrame:
    """Count blank values per descriptor, table and required column, omitting zero counts."""

    def count_table_blanks(table: StagingTable) -> DataFrame:
        blank_counts_sql = ", ".join(
            f"struct('{name}' AS column_name, count_if(coalesce({name}, '') = '') AS blank_rows)"
            for name in (field.name for field in table.fields if field.required)
        )
        return (
            read_staged_table(table)
            .groupBy("stage_meta_id")
            .agg(
                F.expr("count(*) AS staged_rows"),
                F.expr(f"array({blank_counts_sql}) AS blanks"),
            )
            .selectExpr("*", f"'{table.name}' AS staging_table", "inline(blanks)")
            .select(
                "stage_meta_id",
                "staging_table",
                "column_name",
                "staged_rows",
                "blank_rows",
            )
        )

    return reduce(DataFrame.union, map(count_table_blanks, tables)).where(
        "blank_rows > 0"
    )


def find_blank_ids(dataset: Dataset, change_sets: DataFrame) -> DataFrame:
    """Run :func:`count_blank_ids` on the given change sets of a dataset."""
    filtered_dataset = filter_by_descriptors(
        dataset, only(dataset["staged_meta"], change_sets)
    )
    blank_counts = count_blank_ids(
        lambda table: filtered_dataset[f"staged_{table.name}"]
    )
    return blank_counts.join(
        filtered_dataset["staged_meta"].select("stage_meta_id", "change_set_id"),
        "stage_meta_id",
    )
