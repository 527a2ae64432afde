"""Case lists: named sets of samples defined by a study, such as its sequenced samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry


def get_case_list_samples(registry: EntityRegistry) -> DataFrame:
    """Return each distinct ``sample_id`` in each active case list, including unknown samples.

    ``list_position`` is the position of its first occurrence; ``mentions`` is its occurrence count.
    """
    entries_expr = "array_remove(transform(split(other['case_list_ids'], chr(9)), e -> trim(e)), '')"
    members = (
        registry.dataset["staged_meta"]
        .selectExpr(
            "stage_meta_id",
            "other['case_list_name'] AS name",
            f"{entries_expr} AS entries",
        )
        .selectExpr(
            "stage_meta_id", "name", "posexplode(entries) AS (place, sample_id)"
        )
        .groupBy("stage_meta_id", "name", "sample_id")
        .agg(F.expr("min(place) + 1L AS list_position"), F.expr("count(*) AS mentions"))
    )
    descriptors = registry.descriptors.select(
        "stage_meta_id", "change_set_id", STUDY, "stable_id", "turn"
    )
    return descriptors.join(members, ["stage_meta_id"], costly=True)
