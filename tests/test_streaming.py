"""Tests for streaming jobs across batches: late data, duplicates, restarts and failures."""

from datetime import UTC, datetime, timedelta

import pytest

from cohortmill.dataset import SCHEMAS, read_table
from cohortmill.publishing.model import DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.sources.zone import LOG_TABLE, LOG_SCHEMA, Zone, new_run_id
from cohortmill.streaming.files import TableReplayer, read_status_log_stream
from cohortmill.streaming.followers import (
    publish_new_change_sets,
    ingest_finished_change_sets,
)
from cohortmill.streaming.monitors import (
    StatusMonitor,
    StepDurationMonitor,
    ThroughputMonitor,
)
from tests.support import to_multiset, data_dir, make_df

MIDNIGHT = datetime(2024, 1, 2, tzinfo=UTC)


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path))


@pytest.fixture(scope="module")
def dataset(spark):
    rows_by_table = {
        "staged_meta": [
            {"stage_meta_id": name, "change_set_id": name, "other": {}} for name in "ab"
        ],
        "staged_cancer_types": [("a", "lung"), ("b", "skin")],
        "staged_maf": [("a",), ("a",)],
    }
    return {
        name: make_df(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }


def log(zone: Zone, *entries: tuple[str, str, int]) -> None:
    """Append (change set ID, status, minutes after MIDNIGHT) entries to the status log."""
    rows = [
        (name, status, MIDNIGHT + timedelta(minutes=minutes))
        for name, status, minutes in entries
    ]
    zone.append(LOG_TABLE, make_df(zone.spark, rows, LOG_SCHEMA), new_run_id())


def test_late_event_does_not_overwrite_newer_status(zone):
    def refresh_statuses():
        monitor = StatusMonitor(read_status_log_stream(zone), zone)
        monitor.catch_up()
        return to_multiset(
            monitor.report(), "change_set_id", "status", "publish_attempts"
        )

    assert not refresh_statuses()
    log(zone, ("a", "STARTED_PUBLISHING", 9), ("a", "UNHEARD_OF", 99))
    assert refresh_statuses() == to_multiset([("a", "STARTED_PUBLISHING", 1)])
    log(
        zone,
        ("a", "FINISHED_STAGING", 9),
        ("a", "STARTED_PUBLISHING", 9),
        ("a", "STARTED_PUBLISHING", 5),
    )
    assert (
        refresh_statuses()
        == refresh_statuses()
        == to_multiset([("a", "STARTED_PUBLISHING", 2)])
    )


def test_late_start_event_changes_matched_finish_event(zone):
    def refresh_step_durations():
        monitor = StepDurationMonitor(read_status_log_stream(zone), zone)
        monitor.catch_up()
        return to_multiset(
            monitor.report(), "change_set_id", "duration_seconds", "is_overdue"
        )

    log(
        zone,
        ("a", "FINISHED_STAGING", 10),
        ("a", "STARTED_STAGING", 20),
        ("a", "FINISHED_STAGING", 51),
    )
    log(zone, ("b", "STARTED_STAGING", 21))
    assert refresh_step_durations() == to_multiset(
        [("a", 1860, True), ("b", None, False)]
    )
    log(zone, ("a", "STARTED_STAGING", 0), ("c", "UNHEARD_OF", 52))
    assert refresh_step_durations() == to_multiset(
        [("a", 600, False), ("b", None, True)]
    )


def test_late_finish_event_moves_change_set_to_its_event_date(zone, dataset):
    def refresh_daily_throughput():
        monitor = ThroughputMonitor(read_status_log_stream(zone), zone)
        monitor.catch_up()
        return to_multiset(
            monitor.report(dataset).selectExpr(
                "day(day_start)", "change_sets", "maf_rows"
            )
        )

    log(zone, ("a", "FINISHED_STAGING", 1), ("b", "FINISHED_STAGING", 0))
    assert refresh_daily_throughput() == to_multiset([(2, 2, 2)])
    log(zone, ("a", "FINISHED_STAGING", -1))
    assert refresh_daily_throughput() == to_multiset([(1, 1, 2), (2, 1, 0)])


def test_failed_batch_is_published_on_next_run(spark, zone, dataset):
    def raise_storage_error(pending):
        raise OSError("storage is down")

    production = ProductionDatabase.scratch(spark)
    model = DataModel.of("type_of_cancer")
    log(zone, ("a", "FINISHED_STAGING", 1), ("b", "STARTED_STAGING", 2))
    with pytest.raises(OSError):
        publish_new_change_sets(
            read_status_log_stream(zone), raise_storage_error, production, model
        )

    def publish_and_read_types():
        publish_new_change_sets(
            read_status_log_stream(zone), lambda pending: dataset, production, model
        )
        return to_multiset(production.snapshot()["type_of_cancer"], "type_of_cancer_id")

    assert publish_and_read_types() == to_multiset([("lung",)])
    log(zone, ("a", "FINISHED_STAGING", 9000), ("b", "FINISHED_STAGING", 0))
    assert (
        publish_and_read_types()
        == publish_and_read_types()
        == to_multiset([("lung",), ("skin",)])
    )


def test_ordered_replay_delivers_rows_exactly_once_in_order(spark, zone):
    log_df = read_table(spark, data_dir("sf0.01"), LOG_TABLE)
    finish_events = sorted(
        log_df.where("status = 'FINISHED_STAGING'").collect(),
        key=lambda row: row.logged_at,
    )
    replayer = TableReplayer(log_df, in_order_of="logged_at")
    ingested = [
        to_multiset(ingest_finished_change_sets(replayer.stream, zone.root))
        for _ in replayer
    ]
    assert (
        0
        < ingested[0].total()
        < ingested[1].total()
        < ingested[2].total()
        == len(finish_events)
    )
    assert all(rows == to_multiset(finish_events[: rows.total()]) for rows in ingested)
