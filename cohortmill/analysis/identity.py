"""Entity resolution for gene ids that share symbols and sample ids that refer to the same tumour."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.operators.graph import with_components
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.operators.similarity import SimilarSets
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations

SAME_TUMOUR_JACCARD = Fraction(3, 5)
MIN_VARIANTS = 5


def group_connected_genes(dataset: Dataset) -> DataFrame:
    """Find connected components of gene ids that share symbols in the gene table or staged rows."""
    columns = ["entrez_gene_id", "hugo_symbol"]
    id_symbol_pairs = checkpoint(
        dataset["staged_maf"]
        .select(*columns)
        .union(dataset["staged_gene_values"].select(*columns))
        .union(dataset["gene"].select("entrez_gene_id", "hugo_gene_symbol"))
        .where("entrez_gene_id > 0 AND hugo_symbol != ''")
        .distinct()
    )
    # Linking each id to its symbol's minimum id gives the same components as linking every pair.
    min_ids = Lookup.of(
        id_symbol_pairs.groupBy("hugo_symbol").agg(F.min("entrez_gene_id").alias("hub"))
    )
    edges = min_ids.join(id_symbol_pairs, ["hugo_symbol"]).select(
        "entrez_gene_id", "hub"
    )
    labelled_pairs = with_components(id_symbol_pairs, "entrez_gene_id", edges)
    groups = labelled_pairs.groupBy("component").agg(
        F.min("entrez_gene_id").alias("group_id"),
        F.count_distinct("entrez_gene_id").alias("group_ids"),
        F.count_distinct("hugo_symbol").alias("group_symbols"),
    )
    gene_ids = labelled_pairs.select("component", "entrez_gene_id").distinct()
    return Lookup.of(groups).join(gene_ids, ["component"]).drop("component")


def variant_sets(registry: EntityRegistry) -> SimilarSets:
    """Build per-sample variant sets for similarity search from live mutations with a position."""
    mutations = get_staged_mutations(registry.dataset).where(
        "sample_id != '' AND start_position IS NOT NULL"
    )
    sample_variants = registry.live(mutations).selectExpr(
        f"struct({STUDY} AS study, sample_id) AS owner",
        "struct(chromosome, start_position, reference_allele, tumor_seq_allele2) AS element",
    )
    return SimilarSets(sample_variants, SAME_TUMOUR_JACCARD, MIN_VARIANTS)


def same_tumour_pairs(samples: SimilarSets) -> DataFrame:
    """Return all sample pairs whose variant sets meet the Jaccard similarity threshold."""
    return samples.pairs().selectExpr(
        "owner_a.study AS study_a",
        "owner_a.sample_id AS sample_a",
        "owner_b.study AS study_b",
        "owner_b.sample_id AS sample_b",
        "shared AS shared_variants",
        "jaccard",
    )


def same_tumour_groups(samples: SimilarSets) -> DataFrame:
    """Map each sample in a duplicate group to the canonical sample, the one with most variants."""
    members = samples.groups()
    duplicate_groups = (
        members.groupBy("component")
        .agg(
            F.expr("min(struct(-size, owner)).owner AS kept"),
            F.expr("count(*) AS group_size"),
        )
        .where("group_size > 1")
    )
    return (
        Lookup.of(duplicate_groups)
        .join(members, ["component"])
        .selectExpr(
            f"owner.study AS {STUDY}",
            "owner.sample_id",
            "kept.study AS kept_study",
            "kept.sample_id AS kept_sample_id",
            "group_size",
        )
    )
