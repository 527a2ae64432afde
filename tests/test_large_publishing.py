"""Tests for publishing shuffles when patient, sample and event lookups are too big to broadcast."""

import threading

import pytest

from cohortmill.dataset import open_dataset
from cohortmill.expected_sql import expected_sql
from cohortmill.operators import covering
from cohortmill.operators.lookup import BROADCAST_SETTING, Lookup
from cohortmill.operators.sizing import TASK_BYTES_SETTING
from cohortmill.plans import queries as plans
from cohortmill.publishing import queries
from cohortmill.publishing.events import IDENTITY_BY_ALLELE, IDENTITY_BY_SITE
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.publishing.roster import (
    SubjectCounts,
    EntityRegistry,
    prune_descriptors,
    get_staged_mutations,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    get_physical_plan,
    run_sql,
    settings,
    get_shuffled_columns,
)

UNKNOWN_SAMPLE_COLUMNS = ["stage_meta_id", "sample_id"]
LONG_ID_COLUMNS = {"stage_meta_id", "change_set_id", "cancer_study_identifier"}


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Simulate large lookups and record the columns of each shuffle, keyed by target table."""
    shuffles_by_table = {}
    original_append = ProductionDatabase.append
    explain_lock = threading.Lock()

    def fake_fits_broadcast(lookup: Lookup) -> bool:
        if lookup.rows.columns == UNKNOWN_SAMPLE_COLUMNS:
            return True
        return not {"patient_id", "sample_id", "mutation_event_id"} & {
            *lookup.rows.columns
        }

    def spy_append(production, table, df, *args, **metrics):
        with explain_lock:
            shuffles_by_table.setdefault(table, []).extend(get_shuffled_columns(df))
        return original_append(production, table, df, *args, **metrics)

    monkeypatch.setattr(Lookup, "fits_broadcast", property(fake_fits_broadcast))
    monkeypatch.setattr(ProductionDatabase, "append", spy_append)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffles_by_table


def run_and_check_query(query, spark, dataset_dir):
    result_df = query(spark, dataset_dir)
    assert_same_table(result_df.toArrow(), run_sql(expected_sql(query), dataset_dir))
    return result_df


def get_columns_shuffled_with(column: str, shuffles: list[set[str]]) -> set[str]:
    return set.union(*(columns for columns in shuffles if column in columns))


def test_gene_values_join_samples_without_shuffling_long_ids(
    spark, unruly_dataset, shuffles
):
    run_and_check_query(queries.publish_gene_values, spark, unruly_dataset)
    assert not LONG_ID_COLUMNS & get_columns_shuffled_with(
        "sample_id", shuffles["gene_value"]
    )


def test_mutations_resolve_against_entity_registry_without_shuffle(
    spark, unruly_dataset, shuffles
):
    run_and_check_query(queries.publish_change_sets, spark, unruly_dataset)
    dataset = open_dataset(spark, unruly_dataset)
    assert not get_shuffled_columns(
        EntityRegistry(dataset).placed(get_staged_mutations(dataset))
    )


def test_initial_and_replacement_mutations_join_events_without_shuffling_long_ids(
    spark, unruly_dataset, shuffles
):
    run_and_check_query(plans.replace_reloaded_studies, spark, unruly_dataset)
    assert not {*LONG_ID_COLUMNS, "event_hash"} & get_columns_shuffled_with(
        "center", shuffles["mutation"]
    )


def test_copy_numbers_materialize_only_required_columns(
    spark, unruly_dataset, monkeypatch, request
):
    expected = to_multiset(queries.publish_allele_copy_numbers(spark, unruly_dataset))
    request.getfixturevalue("shuffles")
    written_columns = set()
    original_write = covering.write_scratch
    monkeypatch.setattr(
        covering,
        "write_scratch",
        lambda df: written_columns.update(df.columns) or original_write(df),
    )
    assert (
        to_multiset(queries.publish_allele_copy_numbers(spark, unruly_dataset))
        == expected
    )
    assert (
        "start_position" in written_columns
        and not {"center", "event", "_covers"} & written_columns
    )


def test_long_ids_are_joined_to_published_mutations_after_shuffles(
    spark, unruly_dataset, shuffles
):
    mutations_df = run_and_check_query(queries.publish_mutations, spark, unruly_dataset)
    assert not {*LONG_ID_COLUMNS, "profile_stable_id"} & get_columns_shuffled_with(
        "center", get_shuffled_columns(mutations_df)
    )


def test_join_above_broadcast_threshold_collects_only_hot_keys(spark, monkeypatch):
    facts_df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 1, id) AS id"
    )
    collected_rows = []
    original_collect = type(facts_df).collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(facts_df), "collect", spy_collect)
    with settings(spark, {BROADCAST_SETTING: "100"}):
        joined_df = Lookup.of(spark.range(6000)).join(facts_df, ["id"])
    assert (
        len(collected_rows) == 1
        and "Broadcast" not in get_physical_plan(joined_df)
        and joined_df.count() == 6000
    )


def test_large_descriptor_lookup_is_pruned_to_referenced_keys(spark):
    descriptors = Lookup.of(
        spark.range(50_000).selectExpr("string(id) AS stage_meta_id")
    )
    facts_df = spark.range(9).selectExpr("string(id % 3 - 1) AS stage_meta_id")
    assert to_multiset(prune_descriptors(descriptors, facts_df).rows) == to_multiset(
        [("0",), ("1",)]
    )


def test_audit_passes_when_surrogate_keys_replace_long_ids(
    spark, unruly_dataset, shuffles
):
    assert (
        run_and_check_query(plans.audit_production, spark, unruly_dataset)
        .where("violations > 0")
        .isEmpty()
    )
    for table in ("clinical_patient", "clinical_sample"):
        assert not LONG_ID_COLUMNS & get_columns_shuffled_with(
            "attr_value", shuffles[table]
        )
    assert "change_set_id" not in get_columns_shuffled_with(
        "sample_type", shuffles["sample"]
    )


def load_numbered_mutations(spark, dataset_dir):
    return get_staged_mutations(open_dataset(spark, dataset_dir)).selectExpr(
        "*", "1L AS turn"
    )


def test_events_are_deduplicated_and_sorted_in_one_shuffle(spark, unruly_dataset):
    events_df = IDENTITY_BY_SITE.distinct_events(
        load_numbered_mutations(spark, unruly_dataset)
    )
    assert len(get_shuffled_columns(events_df.orderBy("turn", "event"))) == 1


@pytest.mark.parametrize(
    "identity",
    [IDENTITY_BY_SITE, IDENTITY_BY_ALLELE],
    ids=lambda identity: identity.name,
)
def test_mutations_at_skewed_site_are_preaggregated(spark, unruly_dataset, identity):
    mutations_df = load_numbered_mutations(spark, unruly_dataset)
    mutations_df = mutations_df.union(
        mutations_df.limit(1).crossJoin(spark.range(500)).drop("id")
    ).localCheckpoint()
    expected = to_multiset(identity.distinct_events(mutations_df))
    with settings(spark, {TASK_BYTES_SETTING: "100000"}):
        events_df = identity.distinct_events(mutations_df)
    assert (
        len(get_shuffled_columns(events_df)) == 2 and to_multiset(events_df) == expected
    )
    assert events_df.groupBy().sum("maf_rows").first()[0] == mutations_df.count()


@pytest.mark.parametrize("copies", [1, 2])
def test_subject_counts_exclude_long_ids(spark, shuffles, copies):
    study_expr = "'study' AS cancer_study_identifier"
    facts_df = spark.range(12).selectExpr(
        "id", "string(id % 3) stage_meta_id", "id % 2 sample_id"
    )
    lineage_df = spark.range(2 * copies).selectExpr(
        "string(id % 2) AS stage_meta_id", study_expr, "1 turn"
    )
    samples_df = spark.range(2).selectExpr(
        study_expr, "id AS sample_id", "id + 1 AS since"
    )
    subject_counts = SubjectCounts(facts_df, ("sample_id",))
    lookups = (Lookup.of(lineage_df), Lookup.of(samples_df))
    for joined_df in (subject_counts.join(*lookups), subject_counts.of_known(*lookups)):
        assert {*joined_df.columns} == {*facts_df.columns, *lineage_df.columns}
        assert to_multiset(joined_df, "id", "stage_meta_id") == to_multiset(
            [(0, "0"), (4, "1"), (6, "0"), (10, "1")] * copies
        )
    assert not LONG_ID_COLUMNS & {*subject_counts.counts.columns}
