"""Helpers for normalizing change set arguments and filtering by change set."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

type ChangeSets = str | Sequence[str] | DataFrame


def to_change_set_df(spark: SparkSession, change_sets: ChangeSets) -> DataFrame:
    """Convert an ID, a sequence of IDs or a DataFrame to a ``change_set_id`` DataFrame."""
    if isinstance(change_sets, DataFrame):
        return change_sets.select("change_set_id")
    ids = [change_sets] if isinstance(change_sets, str) else list(change_sets)
    return spark.createDataFrame(
        pa.table({"change_set_id": pa.array(ids, pa.string())})
    )


def only(df: DataFrame, change_sets: ChangeSets | None) -> DataFrame:
    """Filter to the given change sets, or return all rows if ``change_sets`` is None."""
    if change_sets is None:
        return df
    return df.join(
        to_change_set_df(df.sparkSession, change_sets), "change_set_id", "left_semi"
    )
