"""Match mutation rows to genes by Entrez ID or HUGO symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.lookup import Lookup


class GeneIndex:
    """Lookups on the gene table by ID and by symbol.

    Joining on "ID or symbol" would require a nested loop join. Two equi-joins produce the same
    matches, including both genes when a row's ID and symbol disagree.
    """

    def __init__(self, genes: DataFrame):
        self.genes = Lookup.of(genes)
        self._by_id = self.genes.select(
            "entrez_gene_id", F.expr("entrez_gene_id AS gene_by_id")
        )
        self._by_symbol = self.genes.narrow(
            lambda df: df.groupBy(F.expr("hugo_gene_symbol AS hugo_symbol")).agg(
                F.expr("sort_array(collect_set(entrez_gene_id)) AS genes_by_symbol")
            )
        )

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add ``gene_by_id``, ``genes_by_symbol`` and their union, the array ``matched_genes``."""
        id_joined_df = self._by_id.join(df, ["entrez_gene_id"], "left")
        matched_genes_sql = """CASE
            WHEN gene_by_id IS NULL THEN coalesce(genes_by_symbol, array())
            ELSE array_union(array(gene_by_id), coalesce(genes_by_symbol, array()))
        END"""
        joined_df = self._by_symbol.join(id_joined_df, ["hugo_symbol"], "left", uses=df)
        return joined_df.selectExpr("*", f"{matched_genes_sql} AS matched_genes")

    def resolve(self, df: DataFrame) -> DataFrame:
        """Explode to one row per matched gene. Unmatched rows get a null ``entrez_gene_id``."""
        return self.with_matches(df).selectExpr(
            "* EXCEPT (entrez_gene_id, gene_by_id, genes_by_symbol, matched_genes)",
            "explode_outer(matched_genes) AS entrez_gene_id",
        )

    def resolve_symbols(self, df: DataFrame) -> DataFrame:
        """Explode to one row per ``hugo_symbol`` match, with a null ``entrez_gene_id`` if none."""
        return self._by_symbol.join(df, ["hugo_symbol"], "left").selectExpr(
            "* EXCEPT (genes_by_symbol)",
            "explode_outer(genes_by_symbol) AS entrez_gene_id",
        )

    def explain_matches(self, df: DataFrame) -> DataFrame:
        """Report the matched genes and match type for each distinct symbol and ID pair."""
        gene_refs_df = df.groupBy("hugo_symbol", "entrez_gene_id").agg(
            F.expr("count(*) AS maf_rows")
        )
        matched_by_sql = """CASE
            WHEN matched_gene_id IS NULL THEN 'none'
            WHEN matched_gene_id IS DISTINCT FROM gene_by_id THEN 'symbol'
            WHEN array_contains(genes_by_symbol, matched_gene_id) THEN 'both'
            ELSE 'id'
        END"""
        return (
            self.with_matches(gene_refs_df)
            .selectExpr("*", "explode_outer(matched_genes) AS matched_gene_id")
            .selectExpr(
                "hugo_symbol",
                "entrez_gene_id",
                "matched_gene_id",
                f"{matched_by_sql} AS matched_by",
                "bigint(size(matched_genes)) AS matches",
                "maf_rows",
            )
        )
