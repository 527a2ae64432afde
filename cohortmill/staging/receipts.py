"""Control totals for staged record files, for reconciliation with the sender's totals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.staging import routes
from cohortmill.staging.job import StagingRun

# The (ID column, integer column) pair to summarise for each record file route.
_SUMMARY_COLUMNS = {
    routes.MUTATIONS: ("tumor_sample_barcode", "start_position"),
    routes.STRUCTURAL_VARIANTS: ("sample_id", "site1_position"),
    routes.CNA_SEGMENTS: ("sample_id", "loc_start"),
    routes.GISTIC_PEAKS: ("chromosome", "peak_start"),
    routes.MUTSIG: ("gene", "gene_rank"),
    routes.CNA_DISCRETE_LONG: ("sample_id", "cna_value"),
    routes.TIMELINE: ("patient_id", "start_date"),
}
RECORD_ROUTES = tuple(_SUMMARY_COLUMNS)


def summarise_staged_records(run: StagingRun) -> DataFrame:
    """Return the row count, distinct ID count and maximum value per record file descriptor."""
    staged_dfs = (
        run.rows(route.table).selectExpr(
            "stage_meta_id",
            f"'{route.table.name}' AS staging_table",
            f"{id_col} AS id",
            f"bigint({value_col}) AS number",
        )
        for route, (id_col, value_col) in _SUMMARY_COLUMNS.items()
    )
    totals_df = (
        reduce(DataFrame.union, staged_dfs)
        .groupBy("stage_meta_id", "staging_table")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("number").alias("max_value"),
        )
    )
    paths = run.intake.catalog.select("stage_meta_id", "meta_path")
    return paths.join(totals_df, ["stage_meta_id"], costly=True).select(
        "meta_path", *totals_df.columns[1:]
    )
