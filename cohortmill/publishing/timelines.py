"""Build production rows for patient timelines."""

from pyspark.sql import DataFrame

from cohortmill.publishing.keys import KeyedEntityRegistry


def clinical_events(roster: KeyedEntityRegistry) -> DataFrame:
    """Return one event per timeline row of a known patient, including duplicates."""
    return roster.clinical_events.rows


def event_attributes(roster: KeyedEntityRegistry) -> DataFrame:
    """Return one row per non-empty event attribute, excluding the patient, dates and event type."""
    return roster.clinical_events.rows.selectExpr(
        "*", "inline(attributes) AS (attr_id, attr_value)"
    )
