"""Links from studies, patients and samples to external resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup

DEFINITION_COLUMNS = ("display_name", "open_by_default", "priority")


def with_definitions(links_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Left-join links to the first definition per folder and resource, and add ``is_defined``.

    Both inputs must have ``folder`` and ``resource_id``. Definitions also need ``meta_path`` and
    ``line_no``, which determine their order.
    """
    join_keys = ["folder", "resource_id"]
    first_definitions_df = (
        definitions_df.groupBy(*join_keys)
        .agg(
            F.min(F.struct("meta_path", "line_no", *DEFINITION_COLUMNS)).alias("first")
        )
        .select(
            *join_keys,
            F.lit(True).alias("is_defined"),
            *(f"first.{c}" for c in DEFINITION_COLUMNS),
        )
    )
    return (
        Lookup.of(first_definitions_df)
        .join(links_df, join_keys, "left")
        .fillna({"is_defined": False})
    )
