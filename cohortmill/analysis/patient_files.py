"""Export patient values as one wide tab-separated file per study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.publishing.admission import STUDY
from cohortmill.session import get_shuffle_partitions
from cohortmill.staging.layouts import NA


def _sanitize_cell_sql(text_sql: str) -> str:
    return f"translate({text_sql}, chr(9) || chr(10) || chr(13), '   ')"


def build_patient_lines(patient_values: DataFrame) -> DataFrame:
    """Return ``line_no, line_text`` per study: a header, then one line per patient, sorted by id.

    Studies have different columns, so lines are built by concatenation instead of a pivot. No
    aggregation collects more than one line of data, and each line is filled in column order.
    """
    attributes = patient_values.select(STUDY, "attr_id").distinct()
    column_index_sums = {"column": F.expr("int(attr_id IS NOT NULL)")}
    column_indexes = Lookup.of(
        with_running_aggregates(attributes, [STUDY], ["attr_id"], column_index_sums)
    )
    headers = column_indexes.narrow(
        lambda df: df.groupBy(STUDY).agg(
            F.expr("sort_array(collect_list(attr_id)) AS attributes"),
            F.expr("max(column) AS width"),
        )
    )
    distinct_values = patient_values.groupBy(STUDY, "patient_id", "attr_id").agg(
        F.expr("sort_array(collect_set(attr_value)) AS texts")
    )
    cell_sql = (
        f"""struct(column, {_sanitize_cell_sql("array_join(texts, ';')")} AS text)"""
    )
    patient_rows = (
        column_indexes.join(distinct_values, [STUDY, "attr_id"], "left", costly=True)
        .groupBy(STUDY, "patient_id")
        .agg(
            F.expr(
                f"collect_list({cell_sql}) FILTER (WHERE column > 0 AND size(texts) > 0) AS cells"
            )
        )
        .withColumn("cells", F.sort_array("cells"))
    )
    numbered_rows = with_running_aggregates(
        patient_rows, [STUDY], ["patient_id"], {"place": F.lit(1)}
    )

    def build_padding_sql(end_index: str, previous_cell: str) -> str:
        return f"repeat(chr(9) || '{NA}', int({end_index} - coalesce({previous_cell}.column, 0)))"

    leading_padding_sql = build_padding_sql("cell.column - 1", "get(cells, i - 1)")
    padded_cells_sql = f"array_join(transform(cells, (cell, i) -> {leading_padding_sql} || chr(9) || cell.text), '')"
    line_sql = f"{_sanitize_cell_sql('patient_id')} || {padded_cells_sql} || {build_padding_sql('width', 'try_element_at(cells, -1)')}"
    header_sql = f"concat_ws(chr(9), 'PATIENT_ID', transform(attributes, name -> {_sanitize_cell_sql('name')}))"
    return headers.rows.selectExpr(
        STUDY, "1L AS line_no", f"{header_sql} AS line_text"
    ).union(
        headers.select(STUDY, "width")
        .join(numbered_rows, [STUDY])
        .selectExpr(STUDY, "place + 1", line_sql)
    )


def write_patient_files(lines: DataFrame, output_dir: str) -> None:
    """Write each study's lines to ``output_dir/study=NAME``; ``output_dir`` must not exist yet.

    A large study is written by multiple tasks. Concatenate its part files in name order to get the
    full file. Study names that are not path-safe are sanitized and suffixed with a hash of the
    original.
    """
    sanitized_name_sql = f"left(regexp_replace(lower({STUDY}), '[^a-z0-9_]', '_'), 100)"
    partition_value_sql = f"if({STUDY} = {sanitized_name_sql}, {STUDY}, {sanitized_name_sql} || '-' || md5({STUDY}))"
    (
        lines.selectExpr(f"{partition_value_sql} AS study", "line_no", "line_text")
        .repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), "study", "line_no"
        )
        .sortWithinPartitions("study", "line_no")
        .drop("line_no")
        .write.partitionBy("study")
        .text(output_dir)
    )
