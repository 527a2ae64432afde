"""Descriptors: the ``key: value`` files that describe a study, its data files and case lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.paths import extract_folder, extract_upload
from cohortmill.functions.text import BYTE_ORDER_MARK, strip_white_space

DESCRIPTOR_PREFIX = "meta_"
CASE_LIST_FOLDER = "case_lists"

# Matches the part of a descriptor path after the study folder.
_DESCRIPTOR_PATH_PATTERN = rf"/({DESCRIPTOR_PREFIX}|{CASE_LIST_FOLDER}/)[^/]*\z"


def filter_descriptor_lines(lines_df: DataFrame) -> DataFrame:
    """The lines of the files UPLOAD/FOLDER/meta_* and UPLOAD/FOLDER/case_lists/*."""
    path = F.col("file_path")
    # Redundant with the regex, but these predicates can be pushed down to the Parquet scan.
    prefilter = path.contains(f"/{DESCRIPTOR_PREFIX}") | path.contains(
        f"/{CASE_LIST_FOLDER}/"
    )
    return lines_df.where(
        prefilter & path.rlike(f"^[^/]*/[^/]*{_DESCRIPTOR_PATH_PATTERN}")
    )


def find_descriptors(lines_df: DataFrame) -> DataFrame:
    """Return one row per descriptor path, flagged ``usable`` if any line contains a colon."""
    kind = F.when(F.size(F.split("file_path", "/")) == 3, "meta").otherwise("case_list")
    return (
        filter_descriptor_lines(lines_df)
        .groupBy("file_path")
        .agg(F.count_if(F.col("line_text").contains(":")).alias("pair_lines"))
        .select(
            "file_path",
            extract_upload("file_path").alias("upload"),
            extract_folder("file_path").alias("folder"),
            kind.alias("kind"),
            "pair_lines",
            (F.col("pair_lines") > 0).alias("usable"),
        )
    )


def find_uploads_without_descriptors(
    lines_df: DataFrame, descriptors_df: DataFrame
) -> DataFrame:
    """Return uploads with no usable descriptor in the output of :func:`find_descriptors`."""
    uploads_df = lines_df.select(extract_upload("file_path").alias("upload")).distinct()
    return uploads_df.join(
        descriptors_df.where("usable").select("upload").distinct(),
        "upload",
        "left_anti",
    )


def parse_properties(lines_df: DataFrame) -> DataFrame:
    """Parse descriptor lines into ``meta_path, meta_key, meta_value`` rows.

    Lines are split on the first colon and ignored if they have none. For duplicate keys, the last
    value is kept.
    """
    text = F.col("line_text")
    parts = F.split(text, ":", 2)
    # Partial aggregation deduplicates keys before the shuffle. Lines starting with a byte-order
    # mark (BOM) are grouped separately until we know whether they are the first line of the file.
    raw_properties_df = lines_df.groupBy(
        F.col("file_path").alias("meta_path"),
        F.when(text.contains(":"), parts[0]).alias("spelling"),
        F.when(text.startswith(BYTE_ORDER_MARK), F.col("line_no")).alias(
            "marked_line_no"
        ),
    ).agg(
        F.min("line_no").alias("first_line_no"),
        F.max(F.struct("line_no", F.get(parts, 1).alias("value"))).alias("last"),
    )
    has_file_bom = F.col("marked_line_no") == F.min("first_line_no").over(
        Window.partitionBy("meta_path")
    )
    key = F.when(has_file_bom, F.expr("substr(spelling, 2)")).otherwise(
        F.col("spelling")
    )
    return (
        raw_properties_df.withColumn("meta_key", strip_white_space(key))
        .where("meta_key IS NOT NULL")
        .groupBy("meta_path", "meta_key")
        .agg(strip_white_space(F.max("last").value).alias("meta_value"))
    )


def build_property_maps(lines_df: DataFrame) -> DataFrame:
    """Return ``meta_path`` and a ``properties`` map for each descriptor that has properties."""
    entries = F.sort_array(F.collect_list(F.struct("meta_key", "meta_value")))
    return (
        parse_properties(lines_df)
        .groupBy("meta_path")
        .agg(F.map_from_entries(entries).alias("properties"))
    )
