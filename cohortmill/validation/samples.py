"""Validate the sample ids in molecular files and case lists against their study's samples."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.text import ascii_upper
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.case_lists import get_case_list_samples
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.sources.zone import Zone, new_run_id

# Maps each molecular table to its sample id column.
MOLECULAR_TABLES = {
    "staged_maf": "tumor_sample_barcode",
    "staged_structural_variants": "sample_id",
    "staged_gene_values": "sample_id",
}
_IS_KNOWN = "coalesce(since <= turn, false)"


def _sample_mentions(dataset: Dataset) -> DataFrame:
    reference_dfs = (
        dataset[table].selectExpr(
            f"'{table}' AS table_name",
            "stage_meta_id",
            f"coalesce({column}, '') AS sample_id",
        )
        for table, column in MOLECULAR_TABLES.items()
    )
    return reduce(DataFrame.union, reference_dfs)


def find_orphan_samples(registry: EntityRegistry) -> DataFrame:
    """Return the sample ids whose live molecular rows would be dropped, with the likely reason.

    ``blank``: the id is missing. ``late``: the sample is added by a later change set.
    ``no_patient``: the sample is listed, but its patient is not. ``misspelt``: a known sample id
    differs only in case or leading/trailing spaces. ``unlisted``: none of the above.
    """
    references = _sample_mentions(registry.dataset)
    counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("orphan_rows")
    )
    candidates = registry.with_sample_turn(counts)

    listed_samples = registry.live(
        registry.dataset["staged_sample_values"].select("stage_meta_id", "sample_id")
    )
    listed_samples = listed_samples.selectExpr(
        STUDY, "sample_id", "true AS is_listed"
    ).distinct()
    normalized_id = ascii_upper(F.trim("sample_id")).alias("spelling")
    normalized_samples = registry.sample_ids.rows.groupBy(STUDY, normalized_id).agg(
        F.min("since").alias("spelt_since")
    )
    reason_sql = """CASE
        WHEN sample_id = '' THEN 'blank'
        WHEN since IS NOT NULL THEN 'late'
        WHEN is_listed THEN 'no_patient'
        WHEN spelt_since <= turn THEN 'misspelt'
        ELSE 'unlisted'
    END"""
    return (
        candidates.where(f"NOT {_IS_KNOWN}")
        .select("*", normalized_id)
        .join(listed_samples, [STUDY, "sample_id"], "left")
        .join(normalized_samples, [STUDY, "spelling"], "left")
        .selectExpr(
            *references.columns, STUDY, f"{reason_sql} AS reason", "orphan_rows"
        )
    )


def quarantine_orphans(registry: EntityRegistry, quarantine: Zone) -> DataFrame:
    """Copy full orphan rows and their reason to quarantine; return :func:`find_orphan_samples`."""
    orphans = Lookup.of(find_orphan_samples(registry))
    run_id = new_run_id()

    def write_orphan_rows(table: str, column: str) -> None:
        reasons = orphans.narrow(
            lambda df: df.where(f"table_name = '{table}'").selectExpr(
                "stage_meta_id", "sample_id AS orphan_id", "reason"
            )
        )
        staged_rows = registry.dataset[table].selectExpr(
            "*", f"coalesce({column}, '') AS orphan_id"
        )
        orphan_rows = reasons.join(staged_rows, ["stage_meta_id", "orphan_id"])
        quarantine.append(table, orphan_rows.drop("orphan_id"), run_id)

    run_concurrently(
        quarantine.spark,
        [partial(write_orphan_rows, *entry) for entry in MOLECULAR_TABLES.items()],
    )
    return orphans.rows


def compute_sample_coverage(registry: EntityRegistry) -> DataFrame:
    """Compute the fraction of a study's known samples covered by each live molecular file."""
    references = (
        _sample_mentions(registry.dataset)
        .select("stage_meta_id", "sample_id")
        .distinct()
    )
    descriptors = registry.descriptors.select(
        "stage_meta_id", STUDY, "stable_id", "turn"
    )
    live_references = descriptors.join(references, ["stage_meta_id"], costly=True)
    file_counts = (
        registry.sample_ids.join(
            live_references, [STUDY, "sample_id"], "left", costly=True
        )
        .groupBy(*descriptors.rows.columns)
        .agg(
            F.expr("count_if(sample_id != '') AS file_samples"),
            F.expr(f"count_if({_IS_KNOWN}) AS shared_samples"),
            F.expr("0L AS arrivals"),
        )
    )
    new_sample_counts = registry.sample_ids.rows.groupBy(
        STUDY, F.expr("since AS turn")
    ).agg(F.count("*").alias("arrivals"))
    # Running total of samples in queue order. New-sample rows have a null stage_meta_id, so they
    # sort before the files at the same queue position.
    running_totals = with_running_aggregates(
        file_counts.unionByName(new_sample_counts, allowMissingColumns=True),
        group=[STUDY],
        order=["turn", "stage_meta_id"],
        sums={"study_samples": F.col("arrivals")},
    )
    return running_totals.where("stage_meta_id IS NOT NULL").selectExpr(
        "stage_meta_id",
        STUDY,
        "stable_id",
        "file_samples",
        "study_samples",
        "shared_samples",
        "try_divide(shared_samples, study_samples) AS coverage",
    )


def get_case_list_members(registry: EntityRegistry) -> DataFrame:
    """Return the distinct members of each live case list, flagging those that are known samples."""
    members = get_case_list_samples(registry)
    return registry.sample_ids.join(
        members, [STUDY, "sample_id"], "left", costly=True
    ).selectExpr(
        "stage_meta_id",
        "sample_id",
        STUDY,
        "stable_id",
        "list_position",
        "mentions",
        f"{_IS_KNOWN} AS is_known",
    )
