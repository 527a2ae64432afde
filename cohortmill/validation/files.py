"""Checks on uploaded files for errors that staging would silently convert to nulls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import to_sql_literals
from cohortmill.sources.lines import data_rows
from cohortmill.sources.uploads import Uploads
from cohortmill.staging.intake import Intake
from cohortmill.staging.layouts import NA, MatrixLayout, RecordLayout
from cohortmill.staging.routes import STANDARD_ROUTES, Route

BAD_CELLS_SCHEMA = (
    "meta_path string, line_no bigint, column_no int, staging_table string, column_name string, "
    "cell_text string"
)


def find_blank_required_columns(
    uploads: Uploads, routes: tuple[Route, ...] = STANDARD_ROUTES
) -> DataFrame:
    """Find required columns that are missing from a record file's header or blank in any row."""
    intake = Intake(
        uploads, [route for route in routes if isinstance(route.layout, RecordLayout)]
    )
    when_clauses = " ".join(
        f"""WHEN {route_index} THEN transform(
            array({to_sql_literals(*(field.source for field in route.table.fields if field.required))}),
            name -> named_struct(
                'column_name', string(name),
                'place', int(array_position({route.layout.names_sql()}, string(name))) - 1))"""
        for route_index, route in enumerate(intake.routes)
    )
    files = intake.readable(intake.routes).narrow(
        lambda df: df.where("header IS NOT NULL").selectExpr(
            "* EXCEPT (header)", f"CASE route {when_clauses} END AS required"
        )
    )
    descriptor_cols = ("meta_path", "staging_table")
    key_exprs = (*descriptor_cols, "column_name", "place >= 0 AS in_header")
    cells = (
        data_rows(intake.lines, files)
        .selectExpr(*descriptor_cols, "cells", "inline(required)")
        .selectExpr(
            *key_exprs, f"coalesce(get(cells, place), '') IN ('', '{NA}') AS blank"
        )
    )
    # Include headers so that missing columns are also reported for files with no data rows.
    headers = files.rows.selectExpr(*descriptor_cols, "inline(required)").selectExpr(
        *key_exprs, "NULL"
    )
    return (
        cells.union(headers)
        .groupBy("meta_path", "column_name", "staging_table", "in_header")
        .agg(
            F.count("blank").alias("data_rows"), F.count_if("blank").alias("blank_rows")
        )
        .where("blank_rows > 0 OR NOT in_header")
    )


def find_bad_matrix_cells(
    uploads: Uploads, routes: tuple[Route, ...] = STANDARD_ROUTES
) -> DataFrame:
    """Return the text and position of every unparseable cell in the numeric matrices."""
    numeric_routes = [
        r
        for r in routes
        if isinstance(r.layout, MatrixLayout) and r.table.fields[-1].number
    ]
    intake = Intake(uploads, numeric_routes)

    def find_bad_cells(id_cols: tuple[str, ...]) -> DataFrame:
        matching_routes = [
            route for route in numeric_routes if route.layout.ids == id_cols
        ]
        parse_failure_clauses = " ".join(
            f"WHEN {to_sql_literals(route.table.name)} "
            f"THEN {route.table.fields[-1].number.parse_sql('cell_text')} IS NULL"
            for route in matching_routes
        )
        return (
            MatrixLayout("filled_cells", id_cols, missing=("", NA))
            .observations(
                intake.lines,
                intake.readable(matching_routes),
                ["meta_path", "line_no", "staging_table"],
            )
            .where(f"CASE staging_table {parse_failure_clauses} END")
            .select(
                "meta_path",
                "line_no",
                "column_no",
                "staging_table",
                "column_name",
                "cell_text",
            )
        )

    return reduce(
        DataFrame.union,
        map(find_bad_cells, dict.fromkeys(r.layout.ids for r in numeric_routes)),
    )
