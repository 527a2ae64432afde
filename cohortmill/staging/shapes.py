"""Profile tab-separated files to detect ragged and duplicate rows before staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup
from cohortmill.sources.lines import get_content_lines, extract_file_headers


def compute_file_statistics(lines: DataFrame, paths: Lookup) -> DataFrame:
    """Count the lines and the short, long and duplicate rows of each existing ``file_path``."""
    headers_df = (
        extract_file_headers(paths.prefilter(lines, ["file_path"]))
        .join(paths.rows, "file_path", "left_semi")
        .selectExpr(
            "file_path",
            "first_line_no",
            "header_line_no",
            "bigint(coalesce(array_size(header), 0)) AS header_cells",
        )
    )
    is_data_row = "NOT skipped AND line_no > header_line_no"
    tab_count = "octet_length(content) - octet_length(replace(content, chr(9)))"
    # Rows can be megabytes long, so shuffle their hashes instead of the full content.
    line_counts_df = (
        get_content_lines(lines, Lookup.of(headers_df))
        .groupBy(
            "file_path",
            "header_cells",
            "skipped",
            F.expr(f"CASE WHEN {is_data_row} THEN {tab_count} + 1 END AS cells"),
            F.expr(
                f"CASE WHEN {is_data_row} THEN unhex(sha2(content, 256)) END AS digest"
            ),
        )
        .agg(F.count("*").alias("copies"))
    )
    return line_counts_df.groupBy(F.col("file_path").alias("data_path")).agg(
        F.expr("sum(copies) AS total_lines"),
        F.expr("sum(if(skipped, copies, 0)) AS skipped_lines"),
        F.expr("max(header_cells) AS header_cells"),
        F.expr("sum(if(cells > 0, copies, 0)) AS data_rows"),
        F.expr("sum(if(cells < header_cells, copies, 0)) AS short_rows"),
        F.expr("sum(if(cells > header_cells, copies, 0)) AS long_rows"),
        F.expr("sum(if(cells > 0, copies - 1, 0)) AS repeated_rows"),
    )
