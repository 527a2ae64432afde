"""Validate and publish change sets as their FINISHED_STAGING rows reach the status log.

That row is written after all of a change set's data, so it acts as a completion marker and no
watermark is needed. The stream writes those rows exactly once to an ``arrivals`` table; batch jobs
then process the change sets that are still pending. Both stages can be safely interrupted.
Running one ordered job per batch, rather than one stream per table, keeps keys gap-free and ensures
that a mutation is never visible before its sample.
"""

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortmill.dataset import Dataset
from cohortmill.publishing.job import PublishRun, publish
from cohortmill.publishing.model import CORE_MODEL, DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.sources.storage import escape_glob
from cohortmill.sources.zone import LOG_SCHEMA, Status, Zone, filter_by_status
from cohortmill.streaming.files import run_available_now
from cohortmill.validation.job import (
    MOLECULAR_SCREEN,
    get_unchecked_change_sets,
    validate,
)

# Opens the current staged tables, covering at least the given change sets.
type OpenStaged = Callable[[DataFrame], Dataset]


def ingest_finished_change_sets(log_stream: DataFrame, folder: str) -> DataFrame:
    """Process the available log rows and return all FINISHED_STAGING rows ingested so far."""
    finished = filter_by_status(log_stream, Status.FINISHED_STAGING)
    writer = finished.writeStream.format("parquet").option("path", f"{folder}/arrivals")
    run_available_now(writer, f"{folder}/stream")
    return log_stream.sparkSession.read.schema(LOG_SCHEMA).parquet(
        escape_glob(f"{folder}/arrivals")
    )


def publish_new_change_sets(
    log_stream: DataFrame,
    open_staged: OpenStaged,
    production: ProductionDatabase,
    model: DataModel = CORE_MODEL,
) -> PublishRun:
    """Publish the change sets that have finished staging since the last call.

    A rejected study is recorded in the ``admission`` table and does not block the others.
    """
    finished = ingest_finished_change_sets(
        log_stream, production.path("publishing_follower")
    )
    pending = finished.join(
        production.snapshot().published(), "change_set_id", "left_anti"
    )
    dataset = ChainMap({"change_set_log": finished}, open_staged(pending))
    return publish(dataset, production, finished, model)


def screen_new_change_sets(
    log_stream: DataFrame, open_staged: OpenStaged, report_zone: Zone
) -> int:
    """Screen the molecular rows of change sets that have finished staging since the last call."""
    finished = ingest_finished_change_sets(
        log_stream, report_zone.path("screening_follower")
    )
    pending = get_unchecked_change_sets(finished, report_zone, MOLECULAR_SCREEN)
    dataset = ChainMap({"change_set_log": finished}, open_staged(pending))
    return validate(dataset, report_zone, check=MOLECULAR_SCREEN)
