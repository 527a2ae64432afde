"""Represent text files as a DataFrame of lines: ``file_path, line_no, line_text``.

Each file has its own header and may have tens of thousands of columns, which rules out the CSV
reader. Instead, one pass extracts the headers, and lines are then split into arrays within their
partitions. Line numbers only define the order within a file; they may start at any value and have
gaps. Parquet rows arrive already split, in an additional ``cells`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmill.functions.text import BYTE_ORDER_MARK
from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import Store, measured, write_scratch
from cohortmill.sources import storage
from cohortmill.sources.zone import empty_table

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
NUM_OPENING_LINES = 5


def _strip_bom(text: str, is_first_line: str) -> str:
    has_bom = f"{is_first_line} AND startswith({text}, '{BYTE_ORDER_MARK}')"
    return f"if({has_bom}, substr({text}, 2), {text})"


def _strip_carriage_return(text: str) -> str:
    return f"if(endswith({text}, chr(13)), left({text}, length({text}) - 1), {text})"


def _is_skipped(text: str) -> str:
    return f"({text} IN ('', chr(13)) OR startswith({text}, '#'))"


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with the header metadata needed to parse it.

    ``opening`` holds the first five lines, unparsed. ``header`` holds the cells of the first
    non-empty, non-comment line, if any. ``first_line_no`` and ``header_line_no`` give their
    positions. Candidate lines are selected by line number first, to avoid sorting the other text.
    """
    # A BOM is only stripped from a file's first line, so we can't yet tell whether a line with one
    # is skipped. Keep the earliest lines for each flag combination to cover both cases.
    flags_df = lines_df.selectExpr(
        "file_path",
        "line_no",
        f"{_is_skipped('line_text')} AS skipped",
        f"{_is_skipped(_strip_bom('line_text', 'true'))} AS skipped_if_first",
    )
    window = Window.partitionBy("file_path", "skipped", "skipped_if_first").orderBy(
        "line_no"
    )
    ranked_df = flags_df.withColumn("place", F.row_number().over(window))
    keys_df = ranked_df.where(f"place <= {NUM_OPENING_LINES}").select(
        "file_path", "line_no"
    )
    keys_df, metrics = measured(
        keys_df, size=estimate_size_bytes(keys_df), last=F.max("line_no")
    )
    candidates_df = lines_df.where(F.col("line_no") <= metrics["last"]).select(
        *keys_df.columns, "line_text"
    )
    leading_lines_df = (
        Lookup(keys_df, metrics["size"])
        .join(candidates_df, keys_df.columns, "left_semi", selective=True)
        .groupBy("file_path")
        .agg(F.expr("sort_array(collect_list(struct(line_no, line_text))) AS lines"))
    )
    text = _strip_bom("line.line_text", "i = 0")
    bom_stripped_df = leading_lines_df.selectExpr(
        "file_path",
        f"transform(lines, (line, i) -> struct(line.line_no, {text} AS text)) AS lines",
    )
    return bom_stripped_df.withColumn(
        "first_row",
        F.expr(f"get(filter(lines, line -> NOT {_is_skipped('line.text')}), 0)"),
    ).selectExpr(
        "file_path",
        "lines[0].line_no AS first_line_no",
        "first_row.line_no AS header_line_no",
        f"split({_strip_carriage_return('first_row.text')}, chr(9)) AS header",
        f"transform(slice(lines.text, 1, {NUM_OPENING_LINES}), t -> {_strip_carriage_return('t')}) AS opening",
    )


def get_content_lines(lines_df: DataFrame, file_lookup: Lookup) -> DataFrame:
    """Join lines to file metadata, adding the cleaned ``content`` and a ``skipped`` flag.

    Each line appears once per matching row in ``file_lookup``, which must include ``file_path``
    and ``first_line_no`` from :func:`extract_file_headers`.
    """
    text = _strip_bom("line_text", "line_no = first_line_no")
    return file_lookup.join(lines_df, ["file_path"]).selectExpr(
        "* EXCEPT (line_text)",
        f"{_strip_carriage_return(text)} AS content",
        f"{_is_skipped(text)} AS skipped",
    )


def data_rows(
    lines_df: DataFrame, file_lookup: Lookup, has_header: bool = True
) -> DataFrame:
    """Split tab-separated data rows into ``cells``, without quote handling or trimming."""
    df = get_content_lines(lines_df, file_lookup).where("NOT skipped")
    if has_header:
        df = df.where("line_no > header_line_no")
    cells = F.split("content", "\t")
    if "cells" in df.columns:
        cells = F.coalesce("cells", cells)
    return df.withColumn("cells", cells).drop("content", "skipped")


def read_lines(
    spark: SparkSession, paths: Sequence[str], store: Store = write_scratch
) -> DataFrame:
    """Read UTF-8 files as numbered lines. Paths must exist and be fully qualified.

    Large files are read in multiple splits, and their lines are numbered without moving them to a
    single partition.
    """
    if not paths:
        return empty_table(spark, LINES_SCHEMA)
    text_df = spark.read.text(list(map(storage.escape_glob, paths)), lineSep="\n")
    # Generated IDs are not stable across scans, so materialize the scan before using them.
    scanned_df = store(
        text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    split_offsets_df = (
        scanned_df.groupBy("uri", "split_start")
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("lines"))
        .select(
            "uri",
            "split_start",
            _uri_to_path("uri").alias("file_path"),
            (running_total - F.col("lines") - F.col("first_serial") + 1).alias("shift"),
        )
    )
    return (
        Lookup.of(split_offsets_df)
        .join(scanned_df, ["uri", "split_start"])
        .selectExpr("file_path", "serial + shift AS line_no", "line_text")
    )


def _uri_to_path(uri: str) -> Column:
    """Convert a percent-encoded URI to the path format returned by :func:`storage.qualify`."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^([^:/]+):///", "$1:/")
