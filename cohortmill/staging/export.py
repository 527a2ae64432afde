"""Expose a staging area as a dataset for validation, publishing and analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import OPTIONAL_STAGED_TABLES, Dataset, LazyDataset
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import measured
from cohortmill.sources.change_sets import ChangeSets, only
from cohortmill.staging import tables
from cohortmill.staging.area import StagingArea
from cohortmill.staging.tables import StagingTable

# Source staging tables for each dataset table. The first one determines the schema.
_SOURCE_TABLES = {
    "staged_cancer_types": [tables.CANCER_TYPE],
    "staged_attributes": [tables.PATIENT_ATTRIBUTES, tables.SAMPLE_ATTRIBUTES],
    "staged_patient_values": [tables.PATIENT_VALUES],
    "staged_sample_values": [tables.SAMPLE_VALUES],
    "staged_maf": [tables.MAF],
    "staged_structural_variants": [tables.STRUCTURAL_VARIANT],
    "staged_gene_values": [
        tables.MRNA_EXPRESSION,
        tables.CNA_CONTINUOUS,
        tables.CNA_DISCRETE,
    ],
    **{name: [table] for name, table in OPTIONAL_STAGED_TABLES.items()},
}


def area_dataset(
    area: StagingArea, lookups: Dataset, change_sets: ChangeSets | None = None
) -> Dataset:
    """Return a dataset of the currently finished change sets.

    The ``gene`` and ``reference_genome`` tables come from ``lookups``. If ``change_sets`` is given,
    only the partitions of the runs that staged them are read, so that the cost of a small publish
    doesn't grow with the area.
    """
    # Safe to collect: one value per run partition, and Spark lists those on the driver anyway.
    finished, metrics = measured(
        only(area.finished(), change_sets), runs=F.collect_set("run")
    )
    run_ids = metrics["runs"]
    all_meta = area.read(tables.META_TABLE, tables.META_SCHEMA, run_ids)
    meta = all_meta.join(finished, ["change_set_id", "run"], "left_semi").drop("run")
    # These runs usually contain only the selected change sets, so the semi join can be skipped.
    all_visible = all_meta.join(
        finished, ["change_set_id", "run"], "left_anti"
    ).isEmpty()
    visible_ids = None if all_visible else Lookup.of(meta.select("stage_meta_id"))

    def read_staging_table(table: StagingTable, include_other: bool) -> DataFrame:
        columns = [
            "stage_meta_id",
            *table.columns,
            *(["other"] if include_other else []),
        ]
        return area.read(table.name, table.schema, run_ids).select(*columns)

    def load_table(name: str) -> DataFrame:
        if name == "change_set_log":
            return area.log().join(finished, "change_set_id", "left_semi").drop("run")
        if name == "staged_meta":
            return meta
        if name not in _SOURCE_TABLES:
            return lookups[name]
        first_table, *other_tables = _SOURCE_TABLES[name]
        df = read_staging_table(first_table, first_table.keeps_other)
        for table in other_tables:
            df = df.union(
                read_staging_table(table, first_table.keeps_other)
                .toDF(*df.columns)
                .to(df.schema)
            )
        return (
            visible_ids.join(df, ["stage_meta_id"], "left_semi") if visible_ids else df
        )

    return LazyDataset(load_table)
