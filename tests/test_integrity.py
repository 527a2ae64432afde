"""Tests for the key integrity audit, using manually constructed tables."""

from cohortmill.publishing.model import TABLES, DataModel
from cohortmill.publishing.production import ProductionDatabase, Snapshot
from cohortmill.validation import integrity
from tests.support import to_multiset, make_df


def make_snapshot(
    spark, patient_keys: list[int | None], foreign_keys: list[int | None]
) -> Snapshot:
    """Build a one-study snapshot with the given patient keys and a clinical row per foreign key."""
    production = ProductionDatabase.scratch(spark)
    model = DataModel.of("clinical_patient")
    keys_by_table = {
        "cancer_study": [None],
        "patient": patient_keys,
        "clinical_patient": foreign_keys,
    }
    for table in model.tables:
        rows = [
            {"internal_id": key, "cancer_study_id": 1} for key in keys_by_table[table]
        ]
        production.append(table, make_df(spark, rows, TABLES[table].schema), "edit")
    return production.snapshot().with_run("edit", model, {})


def test_audit_materializes_far_fewer_rows_than_keys(spark, monkeypatch):
    row_counts = []
    original_write = integrity.write_scratch
    monkeypatch.setattr(
        integrity,
        "write_scratch",
        lambda df: row_counts.append(df.count()) or original_write(df),
    )
    keys = list(range(1, 6401))
    assert (
        integrity.audit(make_snapshot(spark, keys, keys))
        .where("violations != 0")
        .isEmpty()
    )
    assert 0 < sum(row_counts) < len(keys) / 20


def test_violations_are_counted_per_row_for_edge_case_keys(spark, any_scale):
    patient_keys = [
        None,
        None,
        -(2**63),
        -65,
        -1,
        0,
        1,
        1,
        1,
        62,
        63,
        63,
        64,
        127,
        129,
        2**40,
    ]
    dangling_keys = [
        None,
        None,
        -(2**63) + 1,
        -64,
        -2,
        2,
        2,
        2,
        65,
        128,
        191,
        4096,
        2**63 - 1,
    ]
    foreign_keys = [key for key in patient_keys if key is not None] * 2 + dangling_keys
    report_df = integrity.audit(make_snapshot(spark, patient_keys, foreign_keys))
    assert to_multiset(report_df.where("violations != 0")) == to_multiset(
        [
            ("patient", "internal_id", "repeated_key", len(patient_keys), 4),
            ("patient", "internal_id", "skipped_key", len(patient_keys), 2**40 - 7),
            (
                "clinical_patient",
                "internal_id",
                "dangling_key",
                len(foreign_keys),
                len(dangling_keys),
            ),
        ]
    )
