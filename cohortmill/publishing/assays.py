"""Build production rows from protein, generic-assay, gene-panel and gene-set matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import DOUBLE
from cohortmill.functions.text import non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.keys import KeyedEntityRegistry
from cohortmill.publishing.roster import PROFILES, join_known_entities, join_subjects
from cohortmill.staging.layouts import NA

# Predicates for the two gene-set matrix datatypes, and the join key between their cells.
SCORES = "datatype = 'GSVA-SCORE'"
P_VALUES = "datatype = 'P-VALUE'"
GENESET_CELL_KEY = ("turn", STUDY, "geneset_id", "sample_id")


def protein_levels(roster: KeyedEntityRegistry) -> DataFrame:
    """Return each known sample's values, one row per antibody gene (null if none resolves).

    A reference such as ``GENEA GENEB|p53`` is parsed once, not once per sample.
    """
    ref_col = "composite_element_ref"
    staged = roster.dataset["staged_protein_level"].where(non_empty(ref_col))
    symbols_expr = (
        f"explode(split(substring_index({ref_col}, '|', 1), ' ')) AS hugo_symbol"
    )
    symbols = staged.select(ref_col).distinct().selectExpr(ref_col, symbols_expr)
    genes_expr = "collect_set(entrez_gene_id) FILTER (WHERE hugo_symbol != '') AS genes"
    antibodies = Lookup.of(
        roster.genes.resolve_symbols(symbols)
        .groupBy(ref_col)
        .agg(
            F.expr(genes_expr),
            F.expr(f"nullif(get(split({ref_col}, '[|]', 2), 1), '') AS antibody"),
        )
    )
    keyed = roster.with_sample_key(
        staged, roster.lineage(roster.profiled_descriptors, PROFILES.key)
    )
    return antibodies.join(keyed, [ref_col], uses=staged).withColumns(
        {"sample_id": F.col("sample_key"), "entrez_gene_id": F.explode_outer("genes")}
    )


def assay_entities(roster: KeyedEntityRegistry) -> DataFrame:
    """Return the entities measured in each assay file, such as drugs or signatures."""
    return roster.assay_entities.rows.withColumnRenamed("entity_stable_id", "stable_id")


def assay_values(roster: KeyedEntityRegistry) -> DataFrame:
    """Return assay values for known samples, or for known patients in patient-level profiles.

    All other matrix columns are entity metadata. A limit such as ``>8`` keeps its sign and number.
    """
    staged = roster.dataset["staged_generic_assay"]

    def get_lineage(condition: str) -> Lookup:
        return roster.lineage(
            roster.profiled_descriptors.where(condition), PROFILES.key, "datatype"
        )

    sample_values = staged.withColumnRenamed("attr_id", "sample_id")
    patient_values = staged.withColumnRenamed("attr_id", "patient_id")
    keyed = roster.with_sample_key(
        sample_values, get_lineage("NOT of_patients")
    ).unionByName(
        join_subjects(
            patient_values, get_lineage("of_patients"), roster.patients, ("patient_id",)
        ),
        allowMissingColumns=True,
    )
    join_keys = ["stage_meta_id", "entity_stable_id"]
    sign = F.expr(
        "CASE WHEN left(attr_value, 1) IN ('<', '>') THEN left(attr_value, 1) END"
    )
    numeric_value = DOUBLE.parse("if(sign IS NULL, attr_value, substr(attr_value, 2))")
    return (
        roster.assay_entities.select(*join_keys, "generic_entity_id")
        .join(keyed, join_keys, uses=staged)
        .withColumn("sign", sign)
        .withColumn(
            "numeric_value", F.when(F.col("datatype") == "LIMIT-VALUE", numeric_value)
        )
        .selectExpr(
            "* EXCEPT (patient_id, sample_id)",
            "patient_key AS patient_id",
            "sample_key AS sample_id",
            "nullif(attr_value, '') AS assay_value",
            "CASE WHEN numeric_value IS NOT NULL THEN sign END AS limit_sign",
        )
    )


def panel_links(roster: KeyedEntityRegistry) -> DataFrame:
    """Return each sample-to-profile link from the latest change set that contains it.

    ``panels`` counts its distinct panels in that change set, and ``panel_id`` is the smallest.
    """
    staged = roster.dataset["staged_gene_panel"].withColumnRenamed(
        "profile_id", "stable_id"
    )
    keyed = roster.with_sample_key(staged, roster.lineage(roster.descriptors))
    profiles = roster.profiles.select(*PROFILES.identity, "since", PROFILES.key)
    link_keys = ("sample_key", PROFILES.key, "cancer_study_id")
    panel_id = F.expr(f"CASE WHEN panel_id NOT IN ('', '{NA}') THEN panel_id END")
    return (
        join_known_entities(keyed, profiles, PROFILES.identity)
        .groupBy(*link_keys, "turn", "change_set_id")
        .agg(
            F.min(panel_id).alias("panel_id"),
            F.count_distinct(panel_id).alias("panels"),
        )
        .groupBy(*link_keys)
        .agg(F.expr("max(struct(turn, change_set_id, panel_id, panels)) AS last"))
        .selectExpr(
            "*",
            "last.*",
            "sample_key AS sample_id",
            f"{roster.base.version}L AS revision",
        )
    )


def geneset_scores(roster: KeyedEntityRegistry) -> DataFrame:
    """Join each score to the minimum p-value for the same change set, gene set and sample."""
    staged = roster.dataset["staged_geneset"].where(
        non_empty("geneset_id", "sample_id")
    )
    p_values = roster.live(staged, roster.profiled_descriptors.where(P_VALUES))
    min_p_values = p_values.groupBy(*GENESET_CELL_KEY).agg(
        F.min("geneset_value").alias("p_value")
    )
    lineage = roster.lineage(roster.profiled_descriptors.where(SCORES), PROFILES.key)
    return (
        Lookup.of(min_p_values, write_scratch)
        .join(roster.with_sample_key(staged, lineage), GENESET_CELL_KEY, "left")
        .withColumns(
            {"sample_id": F.col("sample_key"), "score": F.col("geneset_value")}
        )
    )
