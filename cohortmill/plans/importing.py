"""Import steps for a staging area: stage, validate and publish.

``lookups`` is a dataset with the ``gene`` and ``reference_genome`` tables. Each step can run
independently, skips completed work, and reads only the staging runs that it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortmill.dataset import Dataset
from cohortmill.functions.text import non_empty
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.job import PublishRun, publish
from cohortmill.publishing.model import CORE_MODEL, DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.sources.change_sets import ChangeSets, to_change_set_df
from cohortmill.sources.uploads import Uploads
from cohortmill.staging.area import StagingArea
from cohortmill.staging.export import area_dataset
from cohortmill.staging.job import stage
from cohortmill.staging.routes import STANDARD_ROUTES, Route
from cohortmill.validation.job import ALL_RULES, get_unchecked_change_sets, validate


def validate_area(
    area: StagingArea, lookups: Dataset, change_sets: ChangeSets | None = None
) -> int:
    """Validate change sets, by default those not validated yet, and store the findings in the area.

    They are validated in the context of all other change sets for the same studies.
    """
    if change_sets is None:
        change_sets = get_unchecked_change_sets(area.finished(), area, ALL_RULES)
    selected = checkpoint(to_change_set_df(area.spark, change_sets))
    descriptors = (
        area.descriptors().where(non_empty(STUDY)).select("change_set_id", STUDY)
    )
    studies = (
        descriptors.join(selected, "change_set_id", "left_semi")
        .select(STUDY)
        .distinct()
    )
    related = descriptors.join(studies, STUDY, "left_semi").select("change_set_id")
    return validate(
        area_dataset(area, lookups, related.union(selected)), area, selected
    )


def publish_area(
    area: StagingArea,
    lookups: Dataset,
    production: ProductionDatabase,
    change_sets: ChangeSets | None = None,
    model: DataModel = CORE_MODEL,
) -> PublishRun:
    """Publish staged change sets, by default all that are not yet in production."""
    requested = to_change_set_df(
        area.spark, area.finished() if change_sets is None else change_sets
    )
    pending = requested.join(
        production.snapshot().published(), "change_set_id", "left_anti"
    )
    return publish(area_dataset(area, lookups, pending), production, pending, model)


def import_uploads(
    uploads: Uploads,
    lookups: Dataset,
    area: StagingArea,
    production: ProductionDatabase,
    routes: Sequence[Route] = STANDARD_ROUTES,
    model: DataModel = CORE_MODEL,
) -> PublishRun:
    """Stage, validate and publish uploads. Safe to rerun after a failure in any step.

    Uploads that are staged together share a finish timestamp, so they are published in name
    order. Validation findings do not block publishing.
    """
    stage(area, uploads, routes)
    validate_area(area, lookups)
    return publish_area(area, lookups, production, model=model)


def get_status_history(area: StagingArea, production: ProductionDatabase) -> DataFrame:
    """Return the status history of all change sets from the staging and production logs."""
    return area.log().drop("run").union(production.log())
