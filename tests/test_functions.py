"""Tests for numeric, path and text column expressions."""

import posixpath

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortmill.functions import numbers
from cohortmill.functions.paths import resolve_sibling_path
from cohortmill.functions.text import (
    ascii_upper,
    to_sql_literals,
    render_map,
    strip_white_space,
)
from tests.support import make_df

INVALID_NUMBERS = [
    "",
    " 2",
    "2 ",
    "2\n",
    "NA",
    "NaN",
    "Infinity",
    "1,5",
    "1f",
    "0x1",
    "٣",
    "1e",
    ".",
    None,
]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (numbers.TINYINT, {"-128": -128, "+007": 7, "128": None, "1.0": None}),
        (numbers.BIGINT, {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e3": None}),
        (
            numbers.UNSIGNED_INT,
            {"-0": 0, "-1": None, "4294967295": 2**32 - 1, "4294967296": None},
        ),
        (numbers.UNSIGNED_BYTE, {"255": 255, "256": None}),
        (
            numbers.FLOAT,
            {"1.": 1.0, ".5": 0.5, "-2E+1": -20.0, "1e-50": 0.0, "-1e39": None},
        ),
        (numbers.DOUBLE, {"1e-50": 1e-50, "1e39": 1e39, "1e999": None}),
    ],
)
def test_numbers_are_parsed_strictly(spark, kind, cases):
    expected = cases | dict.fromkeys(INVALID_NUMBERS)
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", kind.parse("text")).collect()) == expected


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b c", ".", "..", "..."]), min_size=1),
        min_size=20,
    )
)
def test_relative_path_resolution_matches_posix(spark, segment_lists):
    paths_df = make_df(
        spark,
        [("up/study/meta_x", "//".join(segments)) for segments in segment_lists],
        "path string, name string",
    )
    for name, resolved in paths_df.select(
        "name", resolve_sibling_path("path", "name")
    ).collect():
        assert resolved == posixpath.normpath(f"up/study/{name}")


def test_path_resolution_preserves_scheme_and_authority(spark):
    cases = {
        ("s3a://bucket/a/meta_x", "../../../x"): "s3a://bucket/x",
        ("s3a://bucket/a/meta_x", "/b/x"): "s3a://bucket/b/x",
        ("file:/a/b/meta_x", "./c/../x"): "file:/a/b/x",
        ("up/study/meta_x", "/x"): "/x",
    }
    paths_df = make_df(spark, cases, "path string, name string")
    resolved = paths_df.select(
        "path", "name", resolve_sibling_path("path", "name")
    ).collect()
    assert {(path, name): result for path, name, result in resolved} == cases


def test_text_functions_modify_only_ascii_characters(spark):
    result_df = spark.range(1).select(
        strip_white_space(F.lit("\t\x0b a\tb\u00a0 \r")),
        ascii_upper(F.lit("straße é")),
        render_map(F.expr("map('b', '1', 'a0', '2', 'a', '=')"), ";"),
    )
    assert tuple(result_df.first()) == ("a\tb\u00a0", "STRAßE é", "a==;a0=2;b=1")


def test_string_literals_round_trip_through_sql(spark):
    strings = ["it's", "back\\slash", "\\n", "tab\t", '"', "${spark.master}", "%_"]
    assert (
        spark.range(1).selectExpr(f"array({to_sql_literals(*strings)})").first()[0]
        == strings
    )
