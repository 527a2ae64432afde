"""Free-form study tags, extracted from the study's tags file and from its descriptor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import strip_white_space
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.sources.lines import get_content_lines
from cohortmill.staging.layouts import Layout
from cohortmill.staging.tables import StagingTable

# Study descriptor keys that are single-valued study fields or file references, not tags.
STUDY_FIELDS = (
    "type_of_cancer",
    "name",
    "description",
    "pmid",
    "citation",
    "reference_genome",
    "tags_file",
)
GROUPS = "groups"


def descriptor_tags(catalog: DataFrame) -> DataFrame:
    """Return a ``study_tags`` row per descriptor key that is not a study field, and per group."""
    tag, value = F.col("tag"), F.col("value")
    groups = F.array_remove(F.transform(F.split(value, ";"), strip_white_space), "")
    values = F.when(tag == GROUPS, F.array_distinct(groups)).otherwise(
        F.array(F.nullif(value, F.lit("")))
    )
    return (
        catalog.where(F.map_contains_key("other", "type_of_cancer"))
        .select("stage_meta_id", F.explode("other").alias("tag", "value"))
        .where(~tag.isin("", *STUDY_FIELDS))
        .select("stage_meta_id", "tag", F.explode(values).alias("tag_value"))
        .selectExpr(
            "*",
            "string(NULL) AS section",
            "bigint(NULL) AS line_no",
            "0 AS bad_numbers",
        )
    )


@dataclass(frozen=True)
class OutlineParser(Layout):
    """Parses indented ``tag: value``, ``- item`` and bare ``value`` entries.

    Comments and blank lines are skipped, and quoting is not supported. An entry with a tag and no
    value is a heading. Its scope ends at the next entry with the same or a smaller indent; list
    items count as indented by one extra space. Each entry becomes a row whose ``section`` is the
    tags of its enclosing headings joined with ``/``.

    Nesting is resolved without a sequential stack. For each heading indent level, a running maximum
    finds the last entry with at most that indent, so even a single large file is parsed in parallel.
    """

    name: str = "outline"

    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        line_keys = ["stage_meta_id", "line_no"]
        entries = checkpoint(
            _parse_entries(
                get_content_lines(lines, files), {*line_keys, *passthrough_cols}
            )
        )
        heading_levels = entries.where("is_heading").selectExpr(
            "stage_meta_id", "indent AS level"
        )
        boundary_entry_sql = """CASE WHEN indent <= level
            THEN struct(line_no, is_heading AND indent = level AS encloses, tag) END"""
        entries_by_level = Lookup.of(heading_levels.distinct()).join(
            entries.drop("tag_value"), ["stage_meta_id"]
        )
        sections = (
            with_running_aggregates(
                entries_by_level,
                ["stage_meta_id", "level"],
                ["line_no"],
                {},
                {"last": F.expr(boundary_entry_sql)},
            )
            .where("indent > level AND last.encloses")
            .groupBy(*line_keys)
            .agg(
                F.expr("array_join(sort_array(collect_list(last)).tag, '/') AS section")
            )
        )
        return entries.join(sections, line_keys, "left").select(
            *passthrough_cols, *table.columns
        )


def _parse_entries(lines: DataFrame, passthrough_cols: set[str]) -> DataFrame:
    text = F.col("text")
    is_item = text.startswith("- ")
    parts = F.split(text, ":", 2)
    is_pair = ~is_item & text.contains(":")
    item_or_pair_value = F.when(is_item, F.expr("substr(text, 3)")).when(
        is_pair, F.get(parts, 1)
    )
    value = item_or_pair_value.otherwise(text)
    leading_spaces = F.length("content") - F.length(F.ltrim("content"))
    return (
        lines.withColumn("text", strip_white_space(F.col("content")))
        .where("text != '' AND NOT startswith(text, '#')")
        .select(
            *sorted(passthrough_cols),
            (leading_spaces + is_item.cast("int")).alias("indent"),
            F.when(is_pair, strip_white_space(parts[0])).alias("tag"),
            F.nullif(strip_white_space(value), F.lit("")).alias("tag_value"),
        )
        .withColumn("is_heading", F.expr("tag IS NOT NULL AND tag_value IS NULL"))
    )


OUTLINE_PARSER = OutlineParser()
