"""Build production rows for copy-number segments, recurrent peaks and gene rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.publishing.keys import KeyedEntityRegistry


def segments(roster: KeyedEntityRegistry) -> DataFrame:
    """Return one row per segment and known sample with a matching id. No profile is required."""
    staged = roster.dataset["staged_cna_segments"]
    keyed = roster.with_sample_key(staged, roster.lineage(roster.descriptors))
    return keyed.withColumn("sample_id", F.col("sample_key"))


def peaks(roster: KeyedEntityRegistry) -> DataFrame:
    """Return the recurrently amplified and deleted regions."""
    return roster.peaks.rows


def peak_genes(roster: KeyedEntityRegistry) -> DataFrame:
    """Explode each peak's distinct symbols and left join them to all matching genes."""
    symbols_expr = "array_except(transform(split(genes_in_region, ','), name -> trim(name)), array(''))"
    exploded = roster.peaks.rows.selectExpr(
        "*", f"explode({symbols_expr}) AS hugo_symbol"
    )
    return roster.genes.resolve_symbols(exploded)


def ranked_genes(roster: KeyedEntityRegistry) -> DataFrame:
    """Left join each MutSig ranking row to all genes that match its symbol."""
    column_renames = {"gene": "hugo_symbol", "p": "p_value", "q": "q_value"}
    staged = roster.dataset["staged_mutsig"].withColumnsRenamed(column_renames)
    admitted = roster.lineage(roster.descriptors).join(staged, ["stage_meta_id"])
    return roster.genes.resolve_symbols(admitted)
