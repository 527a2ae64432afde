"""End-to-end tests for importing the demo study from source files into production."""

import pytest

from cohortmill.plans.importing import (
    get_status_history,
    import_uploads,
    publish_area,
    validate_area,
)
from cohortmill.publishing import views
from cohortmill.publishing.events import IDENTITY_BY_ALLELE
from cohortmill.publishing.model import TABLES, DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.staging import routes
from cohortmill.staging.area import StagingArea
from cohortmill.staging.job import stage
from cohortmill.validation.integrity import audit
from cohortmill.validation.job import read_latest_findings
from tests import demo
from tests.support import to_multiset

FULL_MODEL = DataModel.of(*TABLES)


@pytest.fixture(scope="module")
def area(spark):
    return StagingArea.scratch(spark)


@pytest.fixture(scope="module")
def production(spark, area):
    malformed_files = demo.study_files("broken") | {"cna.txt": ["no header"]}
    uploads = demo.make_uploads(spark, first=demo.study_files(), failed=malformed_files)
    production = ProductionDatabase.scratch(spark)
    import_uploads(uploads, demo.lookups(spark), area, production, model=FULL_MODEL)
    return production


@pytest.fixture(scope="module")
def tables(production):
    return production.snapshot()


def test_publishes_study_and_profiles(tables):
    study = tables["cancer_study"].first()
    assert (
        study.cancer_study_id,
        study.public,
        study.status,
        study.reference_genome_id,
    ) == (1, 0, 1, 1)
    assert (study.description, study.pmid) == ("Pilot: it's three patients", None)
    assert study.import_date is not None
    assert to_multiset(
        tables["genetic_profile"], "genetic_profile_id", "stable_id"
    ) == to_multiset([(1, "cna"), (2, "mutations")])


def test_patient_without_attribute_values_is_dropped_with_their_sample(tables):
    assert to_multiset(tables["patient"], "internal_id", "stable_id") == to_multiset(
        [(1, "P1"), (2, "P2")]
    )
    assert to_multiset(
        tables["sample"], "internal_id", "stable_id", "sample_type", "patient_id"
    ) == to_multiset([(1, "S1", "Primary", 1), (2, "S2", None, 2)])
    assert to_multiset(
        tables["clinical_sample"], "internal_id", "attr_value"
    ) == to_multiset([(1, "Primary"), (1, "0.8"), (2, "0.5")])


def test_events_merge_alleles_and_split_ambiguous_genes(tables):
    assert to_multiset(
        tables["mutation_event"],
        "mutation_event_id",
        "entrez_gene_id",
        "chr",
        "codon_change",
    ) == to_multiset(
        [
            (1, None, "4", None),
            (2, 101, "1", "c.2C>T"),
            (3, 102, "2", None),
            (4, 102, "3", None),
            (5, 103, "3", None),
        ]
    )
    assert to_multiset(
        tables["mutation"], "mutation_event_id", "sample_id"
    ) == to_multiset([(1, 1), (2, 1), (2, 2), (3, 1), (4, 2), (5, 2)])
    assert views.find_orphaned_mutations(tables).isEmpty()


def test_matrices_and_case_lists_reference_sample_surrogate_keys(tables):
    columns = ["genetic_profile_id", "sample_id", "entrez_gene_id", "gene_value"]
    assert to_multiset(tables["gene_value"], *columns) == to_multiset(
        [(1, 1, 101, -2), (1, 1, 102, 0), (1, 2, 102, None)]
    )
    assert to_multiset(
        tables["case_list_member"], "list_position", "sample_id"
    ) == to_multiset([(1, 1), (2, 2)])


def test_audit_detects_duplicate_skipped_and_dangling_keys(spark, tables):
    assert audit(tables).where("violations != 0").isEmpty()
    corrupt_db = ProductionDatabase.scratch(spark)
    model = DataModel.of("sample")
    assert audit(corrupt_db.snapshot()).isEmpty()

    # Set both patients' primary keys to 4, leaving their samples with dangling foreign keys.
    patients_df = tables["patient"].replace([1, 2], 4, "internal_id")
    for table in model.tables:
        corrupt_db.append(
            table, patients_df if table == "patient" else tables[table], "edit"
        )
    corrupt_db.snapshot().with_run("edit", model, {}).commit()
    assert to_multiset(
        audit(corrupt_db.snapshot()).where("violations != 0")
    ) == to_multiset(
        [
            ("patient", "internal_id", "repeated_key", 2, 1),
            ("patient", "internal_id", "skipped_key", 2, 3),
            ("sample", "patient_id", "dangling_key", 2, 2),
        ]
    )


def test_derives_mutation_keywords(tables):
    assert dict(tables["mutation_keyword"].drop("change_set_id").collect()) == {
        1: None,
        2: "GENEA A1 missense",
        3: "GENEB 2 silent",
        4: "GENEB truncating",
        5: "GENEC truncating",
    }


def test_allele_identity_keeps_substitutions_distinct(spark, area, production):
    by_allele_db = ProductionDatabase.scratch(spark)
    publish_area(
        area,
        demo.lookups(spark),
        by_allele_db,
        "first",
        DataModel.of("mutation", events=IDENTITY_BY_ALLELE),
    )
    assert (
        len(to_multiset(by_allele_db.snapshot()["mutation"], "mutation_event_id")) == 6
    )


def test_all_six_statuses_are_logged_in_order(area, production, tables):
    history = get_status_history(area, production).orderBy("logged_at").collect()
    steps = ("STAGING", "VALIDATION", "PUBLISHING")
    expected = [
        f"{state}_{step}" for step in steps for state in ("STARTED", "FINISHED")
    ]
    assert [row.status for row in history if row.change_set_id == "first"] == expected
    assert [row.status for row in history if row.change_set_id == "failed"] == expected[
        :1
    ]
    assert set(
        to_multiset(
            views.count_rows_per_change_set(tables, list(TABLES)), "change_set_id"
        )
    ) == {("first",)}


def test_validation_reports_rows_that_publishing_drops_or_duplicates(area, production):
    findings_df = read_latest_findings(area).where("change_set_id = 'first'")
    assert to_multiset(findings_df, "table_name", "rule", "violations") == to_multiset(
        [
            ("staged_sample_values", "unknown_patient", 1),
            ("staged_maf", "unknown_sample", 1),
            ("staged_maf", "unknown_gene", 1),
            ("staged_maf", "ambiguous_gene", 1),
            ("staged_gene_values", "cna_range", 1),
        ]
    )


def test_incremental_upload_reuses_published_samples_and_purities(
    spark, area, production
):
    files = {
        name: demo.study_files()[name] for name in ("meta_mutations.txt", "maf.txt")
    }
    stage(area, demo.make_uploads(spark, later=files), [routes.MUTATIONS])
    assert validate_area(area, demo.lookups(spark)) == 1
    assert validate_area(area, demo.lookups(spark), "later") == 1
    findings_df = read_latest_findings(area).where(
        "change_set_id = 'later' AND rule NOT LIKE '%gene'"
    )
    assert to_multiset(findings_df, "rule", "violations") == to_multiset(
        [("unknown_sample", 1)]
    )

    cloned_db = production.clone(ProductionDatabase.scratch(spark).root)
    publish_area(area, demo.lookups(spark), cloned_db, model=FULL_MODEL)
    copy_numbers_df = cloned_db.snapshot()["allele_specific_copy_number"].where(
        "change_set_id = 'later'"
    )
    assert to_multiset(
        copy_numbers_df,
        "mutation_event_id",
        "sample_id",
        "purity",
        "expected_alt_copies",
    ) == to_multiset(
        [
            (6, 1, 0.8, 0),
            (7, 1, 0.8, 1),
            (7, 2, 0.5, None),
            (8, 1, 0.8, 2),
            (9, 2, 0.5, 1),
            (10, 2, 0.5, 1),
        ]
    )
