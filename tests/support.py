"""Helpers for building small inputs and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.dataset import OPTIONAL_SCHEMAS, SCHEMAS
from cohortmill.operators.lookup import BROADCAST_SETTING

# Disable broadcast joins and partition coalescing so small inputs exercise large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset directory under TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(root, name))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid Python workers. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        optional_tables = (
            name
            for name in OPTIONAL_SCHEMAS
            if Path(dataset_dir, f"{name}.parquet").exists()
        )
        for name in (*SCHEMAS, *optional_tables):
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    double_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    actual_rows, expected_rows = (
        to_multiset(zip(*t.select(exact_cols).to_pydict().values()))
        for t in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{exact_cols}\nsurplus: {extra[:3]}\nmissing: {missing[:3]}"
    for name in double_cols:
        for value, expected_value in zip(
            actual[name].to_pylist(), expected[name].to_pylist()
        ):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9
            ), (name, value, expected_value)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
