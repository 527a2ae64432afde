"""Datasets: the named input tables for validation, publishing and analysis.

Jobs accept any mapping from these table names to DataFrames. :func:`open_dataset` loads one from a
directory of Parquet tables, and :func:`cohortmill.staging.export.area_dataset` from a staging area.
"""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import measured
from cohortmill.sources import storage
from cohortmill.sources.lines import LINES_SCHEMA
from cohortmill.sources.uploads import LineTable
from cohortmill.sources.zone import LOG_SCHEMA, empty_table
from cohortmill.staging import tables

type Dataset = Mapping[str, DataFrame]

# Maps each data table in a dataset to the staging table that defines its schema.
STAGED_TABLES = {
    "staged_cancer_types": tables.CANCER_TYPE,
    "staged_attributes": tables.PATIENT_ATTRIBUTES,
    "staged_patient_values": tables.PATIENT_VALUES,
    "staged_sample_values": tables.SAMPLE_VALUES,
    "staged_maf": tables.MAF,
    "staged_structural_variants": tables.STRUCTURAL_VARIANT,
    "staged_gene_values": tables.MRNA_EXPRESSION,
}
SCHEMAS = {
    "study_files": LINES_SCHEMA,
    "change_set_log": LOG_SCHEMA,
    "staged_meta": tables.META_SCHEMA,
    **{name: table.data_schema for name, table in STAGED_TABLES.items()},
    "gene": "entrez_gene_id bigint, hugo_gene_symbol string",
    "reference_genome": "reference_genome_id bigint, genome_name string",
}
# Optional tables are read as empty when missing from the directory.
OPTIONAL_STAGED_TABLES = {
    f"staged_{table.name}": table
    for table in (
        tables.TIMELINE,
        tables.CNA_SEGMENTS,
        tables.PROTEIN_LEVEL,
        tables.GENERIC_ASSAY,
        tables.GENE_PANEL,
        tables.GENESET,
        tables.GISTIC,
        tables.MUTSIG,
        tables.ALLELE_SEGMENTS,
        tables.DRIVER_ANNOTATIONS,
        tables.RESOURCE_DEFINITION,
        tables.RESOURCE_STUDY,
        tables.RESOURCE_PATIENT,
        tables.RESOURCE_SAMPLE,
    )
}
OPTIONAL_SCHEMAS = {
    "tagged_study_files": LINES_SCHEMA,
    **{name: table.data_schema for name, table in OPTIONAL_STAGED_TABLES.items()},
}


class LazyDataset(Mapping[str, DataFrame]):
    """A dataset that opens each table on first access and reuses that snapshot afterwards."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open_table(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS | OPTIONAL_SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS | OPTIONAL_SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from ``data_dir``. The table may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    schema = (SCHEMAS | OPTIONAL_SCHEMAS)[name]
    if name in OPTIONAL_SCHEMAS and not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(storage.escape_glob(path))


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open the tables in ``data_dir`` lazily. Only the tables a job reads need to exist."""
    return LazyDataset(lambda name: read_table(spark, data_dir, name))


def filter_by_descriptors(dataset: Dataset, descriptors_df: DataFrame) -> Dataset:
    """Filter the dataset to the given ``staged_meta`` rows and the staged rows that reference them.

    Staged files are sorted by descriptor, so a range filter on the ids lets the scan skip most
    unrelated data.
    """
    join_key, ids_df = F.col("stage_meta_id"), descriptors_df.select("stage_meta_id")
    ids_df, metrics = measured(
        ids_df,
        size=estimate_size_bytes(ids_df),
        low=F.min(join_key),
        high=F.max(join_key),
    )

    def open_table(name: str) -> DataFrame:
        if name == "staged_meta":
            return descriptors_df
        if not name.startswith("staged_"):
            return dataset[name]
        pruned_df = dataset[name].where(
            join_key.between(metrics["low"], metrics["high"])
        )
        return Lookup(ids_df, metrics["size"]).join(
            pruned_df, ids_df.columns, "left_semi", selective=True
        )

    return LazyDataset(open_table)


def read_uploaded_files(
    spark: SparkSession, data_dir: str, table: str = "study_files"
) -> LineTable:
    """Read the pending uploads from a table of file lines in ``data_dir``."""
    return LineTable(read_table(spark, data_dir, table))
