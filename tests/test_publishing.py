"""Test the publishing job's guarantees and derived tables."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cohortmill.dataset import OPTIONAL_SCHEMAS, SCHEMAS, open_dataset
from cohortmill.operators.lookup import Lookup
from cohortmill.publishing import queries, views
from cohortmill.publishing.allele_copies import with_allele_copies, with_allele_segment
from cohortmill.publishing.current_values import CurrentValuesTable
from cohortmill.publishing.events import mutation_keyword
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.job import PublishRun, publish
from cohortmill.publishing.model import DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations
from cohortmill.sources.change_sets import to_change_set_df, only
from cohortmill.sources.commits import ConcurrentCommitError
from cohortmill.validation.rules import find_violations, screen_molecular_rows
from tests import demo
from tests.support import to_multiset, data_dir, make_df, get_physical_plan

PATIENT_MODEL = DataModel.of("patient", "admission")
ALL_PATIENTS = to_multiset(
    [("a", "x", 1, "P1"), ("b", "y", 2, "P1"), ("c", "x", 3, "P2")]
)


@pytest.fixture(scope="module")
def dataset(spark):
    """Change sets a and b declare studies x and y; c adds to x and redeclares y; e is unfinished."""
    declaration = {"type_of_cancer": "lung"}
    descriptors = [
        ("a", "x", declaration, [("P1", "1")]),
        ("a", "y", {}, [("early", "0")]),
        ("b", "y", declaration, [("P1", "2"), ("P1", None)]),
        ("c", "x", {}, [("P1", None), ("P2", "3")]),
        ("c", "y", declaration, [("reloaded", "0")]),
        ("d", "z", declaration, []),
        ("d", "z", declaration, []),
        ("e", "x", {}, [("unfinished", "0")]),
    ]
    rows_by_table = {
        "change_set_log": [
            (name, "FINISHED_STAGING", datetime(2024, 1, day, tzinfo=UTC))
            for day, name in enumerate("abcda", 1)
        ],
        "staged_meta": [
            (str(meta_id), study, "", "", "", properties, change_set)
            for meta_id, (change_set, study, properties, _) in enumerate(descriptors)
        ],
        "staged_patient_values": [
            (str(meta_id), patient, "AGE", age)
            for meta_id, (*_, values) in enumerate(descriptors)
            for patient, age in values
        ],
    }
    return demo.lookups(spark) | {
        name: make_df(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }


@pytest.fixture
def production(spark, tmp_path):
    return ProductionDatabase(spark, str(tmp_path / "production"))


def patients(production):
    return to_multiset(views.with_study_identifier(production.snapshot(), "patient"))


def test_rejections_are_reported_without_blocking_valid_studies(dataset, production):
    run = publish(dataset, production, model=PATIENT_MODEL)
    rejections = [
        ("a", "y", "unknown_study"),
        ("c", "y", "already_published"),
        ("d", "z", "declared_twice"),
    ]
    assert to_multiset(run.refusals()) == to_multiset(
        [*rejections, ("e", None, "unfinished")]
    )
    assert to_multiset(production.refusals().drop("run")) == to_multiset(run.refusals())
    assert to_multiset(rejections) <= to_multiset(production.snapshot()["admission"])
    assert patients(production) == ALL_PATIENTS


def test_incremental_publish_assigns_same_keys_and_is_idempotent(
    dataset, production, tmp_path
):
    for change_sets in ("a", ["b", "a"], None):
        publish(dataset, production, change_sets, PATIENT_MODEL)
    assert patients(production) == ALL_PATIENTS
    files_before = set(tmp_path.rglob("*"))
    publish(dataset, production, "c", PATIENT_MODEL)
    assert set(tmp_path.rglob("*")) == files_before

    run = publish(dataset, production, ["c", "unheard of"], PATIENT_MODEL)
    assert to_multiset(run.refusals()) == to_multiset(
        [("unheard of", None, "unfinished")]
    )
    changed_dirs = {
        path.relative_to(tmp_path).parts[:2]
        for path in set(tmp_path.rglob("*")) ^ files_before
    }
    assert changed_dirs == {("production", "refusals")}


def test_incomplete_run_is_not_visible_and_consumes_no_keys(dataset, production):
    publish(dataset, production, "a", PATIENT_MODEL)
    incomplete_run = PublishRun(dataset, production, model=PATIENT_MODEL)
    incomplete_run.start()
    incomplete_run.write(["cancer_study", "patient"])
    with pytest.raises(RuntimeError, match="admission"):
        incomplete_run.finish()
    assert len(patients(production)) == 1

    publish(dataset, production, model=PATIENT_MODEL)
    assert patients(production) == ALL_PATIENTS
    assert to_multiset(production.log(), "status") == {
        ("STARTED_PUBLISHING",): 7,
        ("FINISHED_PUBLISHING",): 4,
    }


def test_conflicting_commit_fails_and_publishes_nothing(dataset, production):
    stale_run = PublishRun(dataset, production, "b", PATIENT_MODEL)
    publish(dataset, production, "a", PATIENT_MODEL)
    with pytest.raises(ConcurrentCommitError):
        stale_run.complete()
    assert to_multiset(
        production.snapshot().published(), "change_set_id"
    ) == to_multiset([("a",)])
    assert len(patients(production)) == 1


def test_publishing_to_clone_leaves_source_unchanged(dataset, production, tmp_path):
    publish(dataset, production, "a", PATIENT_MODEL)
    files_before = set((tmp_path / "production").rglob("*"))
    clone = production.clone(str(tmp_path / "clone"))
    publish(dataset, clone, model=PATIENT_MODEL)
    assert patients(clone) == ALL_PATIENTS
    assert set((tmp_path / "production").rglob("*")) == files_before
    with pytest.raises(ConcurrentCommitError):
        production.clone(clone.root)
    with pytest.raises(ValueError, match="was published with"):
        publish(dataset, clone, model=DataModel.of("sample"))


def test_compaction_preserves_rows_and_key_sequence(dataset, production):
    for change_set in "ab":
        publish(dataset, production, change_set, PATIENT_MODEL)
    snapshot_before = production.snapshot()
    log_before = to_multiset(production.log())
    production.compact()
    assert (
        len(production.snapshot().runs) == 1
        and to_multiset(production.log()) == log_before
    )
    assert to_multiset(production.snapshot()["cancer_study"]) == to_multiset(
        snapshot_before["cancer_study"]
    )
    publish(dataset, production, model=PATIENT_MODEL)
    assert patients(production) == ALL_PATIENTS


def test_upserts_are_order_independent_and_idempotent(spark, dataset, tmp_path):
    registry = EntityRegistry(dataset)
    current_values = CurrentValuesTable(spark, str(tmp_path))
    for change_sets in ("c", "d", "b", None):
        current_values.upsert(registry, change_sets)
    files_before = set(tmp_path.rglob("*"))
    current_values.upsert(registry, ["a", "c"])
    assert set(tmp_path.rglob("*")) == files_before
    assert to_multiset(current_values.table().drop("attr_id")) == to_multiset(
        [("x", "P1", None, "c", 2), ("x", "P2", "3", "c", 1), ("y", "P1", "2", "b", 1)]
    )


def test_mutation_lookups_prune_columns_and_use_hash_joins(spark):
    dataset = open_dataset(spark, data_dir("sf0.001"))
    mutations_df = EntityRegistry(dataset).placed(get_staged_mutations(dataset))
    plan = get_physical_plan(
        GeneIndex(dataset["gene"]).resolve(mutations_df).select("entrez_gene_id")
    )
    assert not any(
        text in plan
        for text in ("NestedLoop", "Cartesian", "SortMergeJoin", "bam_file")
    )


def test_mutation_lookup_uses_one_shuffle_join_without_broadcasts(spark, at_scale):
    dataset = open_dataset(spark, data_dir("sf0.001"))
    plan = get_physical_plan(
        EntityRegistry(dataset).placed(get_staged_mutations(dataset))
    )
    assert plan.count(") SortMergeJoin") == 1


def test_keywords_group_mutations_by_effect(spark):
    cases = {
        ("Missense_Mutation", "p.V600E", None): "G V600 missense",
        ("Missense_Mutation", "p.V600K", 7): "G V600 missense",
        ("Missense_Mutation", None, 7): "G 7 missense",
        ("Missense_Mutation", "?", None): "G missense",
        ("Frame_Shift_Del", "p.E23fs", None): "G truncating",
        ("Splice_Site", None, None): "G truncating",
        ("In_Frame_Del", "p.E746_A750del", None): "G 746 deletion",
        ("3'UTR", None, None): "G 3'UTR",
        ("", "p.A1V", None): "G unclassified",
    }
    events_df = make_df(
        spark,
        cases,
        "mutation_type string, amino_acid_change string, protein_pos_start int",
    )
    keywords_df = events_df.selectExpr("*", "'G' AS hugo_gene_symbol").select(
        *events_df.columns, mutation_keyword()
    )
    assert {row[:3]: row[3] for row in keywords_df.collect()} == cases


def test_allele_copies_prefer_reported_numbers_and_flag_assumed_ones(spark):
    reported_total = {"ascn_total_copy_number": "4", "ascn_minor_copy_number": "1"}
    reported_alt = {"ascn_expected_alt_copies": "4"}
    missing_total, zero_total = (
        {"ascn_total_copy_number": total} for total in ("-1", "0")
    )
    diploid = ("assumed_diploid", "assumed", 2, None)
    nulls = (None, None, None)
    cases = [
        ((1, 25, 75, {}), (*diploid, 1, 1.0, True)),
        ((1, 10, 90, missing_total), (*diploid, 1, 0.4, False)),
        ((1, 99, 1, {}), (*diploid, 2, 1.0, True)),
        (
            (1, 50, 50, reported_total, 6, 3),
            ("estimated", "reported", 4, 1, 3, 1.0, True),
        ),
        ((1, 50, 50, {}, 6, 3), ("estimated", "segment", 6, 3, 4, 1.0, True)),
        (
            (1, 50, 50, reported_total | reported_alt),
            ("reported", "reported", 4, 1, 4, 0.75, False),
        ),
        ((2, 50, 50, reported_alt), ("reported", *nulls, 4, None, None)),
        ((1, 5, 5, zero_total), ("estimated", "reported", 0, None, 0, None, None)),
        ((1, -1, 5, {}), ("unknown", *nulls, *nulls)),
        ((1, 0, 0, {}), ("unknown", *nulls, *nulls)),
        ((2, 25, 75, {}), ("unknown", *nulls, *nulls)),
        ((2, 25, 75, {}, 3, 0), ("unknown", "segment", 3, 0, *nulls)),
    ]
    schema = "number int, sample_key int, t_alt_count int, t_ref_count int, "
    schema += "other map<string,string>, segment_total int, segment_minor int"
    calls_df = make_df(
        spark, [(number, *call) for number, (call, _) in enumerate(cases)], schema
    )
    copies_df = with_allele_copies(
        calls_df, make_df(spark, [(1, 0.5)], "sample_key int, purity double")
    )
    total_columns = ["method", "total_source", "total_copy_number", "minor_copy_number"]
    mutant_columns = ["expected_alt_copies", "cancer_cell_fraction", "clonal"]
    actual = (
        copies_df.orderBy("number").select(*total_columns, *mutant_columns).collect()
    )
    assert list(map(tuple, actual)) == [expected for _, expected in cases]


def test_mutation_call_uses_shortest_valid_covering_segment(spark):
    segments = [
        (1, 99, 2, 1),
        (10, 20, 4, None),
        (10, 20, 4, 2),
        (10, 20, 5, 0),
        (15, 15, 3, 2),
    ]
    rows = [
        ("m", "S1", "1", *segment)
        for segment in [*segments, (50, 40, 1, 0), (45, 45, -1, 0)]
    ]
    segments_df = make_df(spark, rows, OPTIONAL_SCHEMAS["staged_allele_segments"])
    expected = {("1", 15): (4, 2), ("1", 45): (2, 1), ("1", 99): (2, 1)}
    expected |= dict.fromkeys([("1", 100), ("chr1", 15), ("1", None)], (None, None))
    schema = (
        "stage_meta_id string, sample_id string, chromosome string, start_position long"
    )
    calls_df = with_allele_segment(
        make_df(spark, [("m", "S1", *locus) for locus in expected], schema), segments_df
    )
    assert {row[2:4]: row[4:] for row in calls_df.collect()} == expected


def test_rejections_are_stored_when_nothing_is_pending(dataset, production):
    publish(dataset, production, "e", PATIENT_MODEL)
    assert to_multiset(
        production.refusals(), "change_set_id", "outcome"
    ) == to_multiset([("e", "unfinished")])
    assert production.snapshot().version == 0


def test_upsert_writes_incrementally_and_compaction_preserves_rows(spark, dataset):
    current_values = CurrentValuesTable.scratch(spark)
    registry = EntityRegistry(dataset)
    assert [current_values.upsert(registry, change_set) for change_set in "acbb"] == [
        1,
        2,
        1,
        0,
    ]
    before = to_multiset(current_values.table())
    current_values.compact()
    assert (
        current_values.upsert(registry, "a") == 0
        and to_multiset(current_values.table()) == before
    )
    assert "Aggregate" not in get_physical_plan(current_values.table())


def test_validation_aggregates_only_selected_change_sets(spark):
    dataset = dict(open_dataset(spark, data_dir("sf0.001")))
    meta_df = dataset["staged_meta"].join(
        dataset["staged_maf"], "stage_meta_id", "left_semi"
    )
    change_sets_df = to_change_set_df(spark, meta_df.first().change_set_id)
    selected_ids = [
        row.stage_meta_id
        for row in only(dataset["staged_meta"], change_sets_df).collect()
    ]
    # Fail the job if this column is evaluated for a descriptor outside the selected change set.
    guard_column = F.when(F.col("stage_meta_id").isin(selected_ids), 0).otherwise(
        F.raise_error("not chosen")
    )
    dataset["staged_gene_values"] = dataset["staged_gene_values"].withColumn(
        "gene_value", guard_column
    )
    dataset["staged_maf"] = dataset["staged_maf"].withColumn(
        "entrez_gene_id", guard_column
    )
    assert screen_molecular_rows(dataset, change_sets_df).first().checked_rows > 0
    find_violations(dataset, change_sets_df).collect()


def test_mutations_are_scanned_at_most_three_times_when_only_genes_are_broadcast(
    spark, monkeypatch
):
    dataset = dict(open_dataset(spark, data_dir("sf0.001")))
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def is_gene_lookup(lookup: Lookup) -> bool:
        return bool(
            {"hugo_gene_symbol", "gene_by_id", "genes_by_symbol"}
            & {*lookup.rows.columns}
        )

    staged_df = dataset["staged_maf"]
    dataset["staged_maf"] = staged_df.mapInArrow(count_rows, staged_df.schema)
    monkeypatch.setattr(Lookup, "fits_broadcast", property(is_gene_lookup))
    publish(dataset, ProductionDatabase.scratch(spark), model=DataModel.of("mutation"))
    assert 0 < rows_scanned.value <= 3 * staged_df.count()


def test_derived_tables_have_one_row_per_event_and_mutation(spark, unruly_dataset):
    event_columns = ["mutation_event_id", "chr"]
    call_columns = ["mutation_event_id", "sample_id", "genetic_profile_id"]
    keywords_df = queries.derive_mutation_keywords(spark, unruly_dataset)
    assert to_multiset(keywords_df, *event_columns) == to_multiset(
        queries.publish_mutation_events(spark, unruly_dataset), *event_columns
    )
    assert keywords_df.where("(keyword IS NULL) != (entrez_gene_id IS NULL)").isEmpty()
    copies_df = queries.publish_allele_copy_numbers(spark, unruly_dataset)
    assert to_multiset(copies_df, *call_columns) == to_multiset(
        queries.publish_mutations(spark, unruly_dataset), *call_columns
    )
    assert copies_df.where(
        "expected_alt_copies > total_copy_number OR cancer_cell_fraction > 1"
    ).isEmpty()
