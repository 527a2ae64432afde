"""Cancer type hierarchy reports. Real uploads contain multiple parents per type and even cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import non_empty
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.graph import transitive_closure
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.publishing.rows import cancer_types


def declared_types(registry: EntityRegistry) -> DataFrame:
    """Return each study with the ``declared_type`` from the change set that introduces it."""
    types = registry.dataset["staged_meta"].selectExpr(
        "stage_meta_id", "other['type_of_cancer'] AS declared_type"
    )
    return registry.live(types, registry.descriptors.where("declares")).select(
        STUDY, "declared_type"
    )


def _links(registry: EntityRegistry) -> DataFrame:
    edges = cancer_types(registry).where(non_empty("type_of_cancer_id", "parent"))
    return edges.selectExpr(
        "type_of_cancer_id AS source", "parent AS target"
    ).distinct()


def get_ancestors(registry: EntityRegistry) -> DataFrame:
    """Return each type's ancestors at any depth, flagging pairs that are part of a cycle."""
    paths = transitive_closure(_links(registry))
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS returns"
    )
    return paths.join(reverse_paths, ["source", "target"], "left").selectExpr(
        "source AS type_of_cancer",
        "target AS ancestor",
        "distance",
        "returns IS NOT NULL AS in_cycle",
    )


def rollup_by_cancer_type(registry: EntityRegistry) -> DataFrame:
    """Count studies and patients under their declared type and once under each of its ancestors."""

    def compute_direct_counts() -> Lookup:
        return Lookup.of(
            declared_types(registry)
            .where(non_empty("declared_type"))
            .join(registry.patients.rows.groupBy(STUDY).count(), STUDY, "left")
            .groupBy(F.expr("declared_type AS source"))
            .agg(
                F.expr("count(*) AS studies"),
                F.expr("coalesce(sum(count), 0) AS patients"),
            )
        )

    def compute_ancestor_paths() -> DataFrame:
        # Most types are leaves. Prune those that no study declares, as they cannot affect the counts.
        edges = checkpoint(_links(registry))
        required_types = edges.select("target").union(
            declared_types(registry).select("declared_type")
        )
        return transitive_closure(
            edges.join(required_types.toDF("source").distinct(), "source")
        )

    type_counts, paths = run_concurrently(
        registry.queue.rows.sparkSession,
        [compute_direct_counts, compute_ancestor_paths],
    )
    direct_counts = type_counts.rows.selectExpr(
        "source AS type_of_cancer", "studies", "studies AS direct_studies", "patients"
    )
    ancestor_counts = type_counts.join(paths, ["source"]).selectExpr(
        "target", "studies", "0", "patients"
    )
    sum_exprs = (F.sum(name).alias(name) for name in direct_counts.columns[1:])
    return (
        direct_counts.union(ancestor_counts).groupBy("type_of_cancer").agg(*sum_exprs)
    )
