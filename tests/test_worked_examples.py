"""Tests for report queries against hand-computed results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from cohortmill.catalog import QUERIES
from tests.demo import descriptor, tsv
from tests.unruly import write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def cells(meta_id: str, attribute: str, **patient_values: str | None) -> list[dict]:
    records = (
        (meta_id, patient, attribute, value)
        for patient, value in patient_values.items()
    )
    return rows("stage_meta_id patient_id attr_id attr_value", *records)


def calls(
    meta_id: str, symbol: str, hgvsp: str, samples: str, kind="Missense"
) -> list[dict]:
    columns = "stage_meta_id hugo_symbol hgvsp_short variant_classification tumor_sample_barcode"
    return rows(
        columns, *((meta_id, symbol, hgvsp, kind, sample) for sample in samples.split())
    )


def values(meta_id: str, symbol: str, **sample_values: float) -> list[dict]:
    columns = "stage_meta_id hugo_symbol sample_id gene_value"
    return rows(columns, *((meta_id, symbol, *cell) for cell in sample_values.items()))


DEAD = "1:DECEASED"
ALIVE = "0:LIVING"
NAMED = {"profile_name": "x"}
FILES = {
    "meta_line": descriptor("CLINICAL/TIMELINE", "line"),
    "line": tsv(
        "PATIENT_ID|START_DATE|STOP_DATE|EVENT_TYPE|SAMPLE_ID|AGENT",
        *["P1|0|10|TREATMENT||a"] * 2,
        "P1|15|3|TREATMENT||a",
        "P1|5|20|TREATMENT||b",
        "#comment",
        "P1|20||SPECIMEN|S1",
        "P2|20||SPECIMEN|S2||",
        "NA|20||SPECIMEN|S3|",
    ),
    "meta_seg": descriptor("COPY_NUMBER_ALTERATION/SEG", "seg"),
    "seg": tsv(
        "ID|chrom|loc.start|loc.end|seg.mean",
        "S1|1|1|10|-0.9",
        "S1|2|11|40|0.1",
        "S1|1|9|2|3",
    ),
    "meta_cna": descriptor("COPY_NUMBER_ALTERATION/DISCRETE", "cna"),
    "cna": tsv("Hugo_Symbol|Entrez_Gene_Id|S1|S2", "A|x|1.0|NA", "B|2|| 2"),
    "meta_ranks": descriptor("MUTSIG/Q-VALUE", "ranks"),
    "ranks": ["gene"],
}
# Change set "one" adds study x, "two" adds study y, "three" reloads x, and "four" never finishes.
TABLES = {
    "study_files": [
        {"file_path": f"u/f/{name}", "line_no": line_no, "line_text": text}
        for name, lines in FILES.items()
        for line_no, text in enumerate(lines, 1)
    ],
    "change_set_log": rows(
        "change_set_id status logged_at",
        *(
            (name, "FINISHED_STAGING", datetime(2024, 1, day, tzinfo=UTC))
            for day, name in enumerate(["one", "two", "three"], 1)
        ),
    ),
    "staged_meta": rows(
        "stage_meta_id change_set_id cancer_study_identifier genetic_alteration_type datatype "
        "stable_id other",
        ("x", "one", "x", "", "", "", {"type_of_cancer": "luad"}),
        ("maf", "one", "x", "MUTATION_EXTENDED", "MAF", "calls", NAMED),
        ("cna", "one", "x", "COPY_NUMBER_ALTERATION", "DISCRETE", "cna", NAMED),
        ("rna", "one", "x", "MRNA_EXPRESSION", "CONTINUOUS", "rna", NAMED),
        (
            "y",
            "two",
            "y",
            "MUTATION_EXTENDED",
            "MAF",
            "calls",
            {"type_of_cancer": "lung"},
        ),
        ("again", "three", "x", "", "", "", {"type_of_cancer": "skin"}),
        ("never", "four", "x", "MUTATION_EXTENDED", "MAF", "calls", NAMED),
    ),
    "staged_cancer_types": rows(
        "stage_meta_id type_of_cancer parent_type_of_cancer",
        *(
            ("x", *edge.split())
            for edge in ("luad lung", "lung all", "all lung", "unused all")
        ),
        ("never", "all", "beyond"),
    ),
    "staged_attributes": rows(
        "stage_meta_id attr_id attr_type", ("y", "AGE", "number")
    ),
    "staged_patient_values": [
        *cells("x", "OS_MONTHS", P1="1", P2="2", P3="2.0", P4="3", P5="4", P6="5"),
        *cells(
            "x", "OS_STATUS", P1=DEAD, P2=DEAD, P3=ALIVE, P4=DEAD, P5=ALIVE, P6=DEAD
        ),
        *cells("again", "OS_MONTHS", P1="9", P2="2", P3="2.0", P4="3", P5="4", P7="5"),
        *cells(
            "again", "OS_STATUS", P1=DEAD, P2=DEAD, P3=ALIVE, P4=DEAD, P5=ALIVE, P6=DEAD
        ),
        *cells("y", "AGE", P1="50", P2=None) * 2,
        *cells("y", "AGE", P1="old"),
    ],
    "staged_sample_values": rows(
        "stage_meta_id patient_id sample_id attr_id attr_value",
        *(("x", f"P{i}", f"S{i}", "SITE", "a") for i in range(1, 7)),
        *(("y", patient, "S1", "SITE", "a") for patient in ("P1", "P2")),
    ),
    "staged_maf": [
        *calls("maf", "A", "p.G12D", "S1 S1 S2 S9"),
        *calls("maf", "A", "p.G12C", "S3"),
        *calls("maf", "B", "p.K5E", "S3 S4"),
        *calls("maf", "B", "p.K5K", "S5 S6", kind="Silent"),
        *calls("y", "A", "p.G12C", "S1"),
        *calls("never", "B", "p.K5E", "S1"),
    ],
    "staged_structural_variants": rows(
        "stage_meta_id sample_id site2_hugo_symbol", ("y", "S1", "A")
    ),
    "staged_gene_values": [
        *values("cna", "A", S1=2, S2=1, S9=2),
        *values("cna", "B", S6=-2),
        *values("rna", "A", S1=0, S2=2, S3=3, S4=float("nan")),
        *values("rna", "A", S1=2),
        *values("rna", "B", S1=7, S2=7),
    ],
    "gene": rows("entrez_gene_id hugo_gene_symbol", (1, "A"), (2, "B")),
}

MUTATED = (True, False, False, False)
NOWHERE = (None, None, None, None)
EXPECTED = {
    "survival_curves": [
        ("x", 1, 6, 1, 0, 5 / 6),
        ("x", 2, 5, 1, 1, 2 / 3),
        ("x", 3, 3, 1, 0, 4 / 9),
        ("x", 4, 2, 0, 1, 4 / 9),
        ("x", 5, 1, 1, 0, 0),
    ],
    # Mutated patients make up 3/6 and 2/5 of the risk set at the first two deaths, and none after.
    "survival_by_mutation": [
        ("x", "A", 3, 3, 2, 0.5 + 0.4, 0.25 + 0.24, 1.1**2 / 0.49)
    ],
    "clinical_value_counts": [
        *(
            ("x", "OS_MONTHS", months, 1, 6, 1 / 6)
            for months in ("1", "2", "2.0", "3", "4", "5")
        ),
        ("x", "OS_STATUS", ALIVE, 2, 6, 1 / 3),
        ("x", "OS_STATUS", DEAD, 4, 6, 2 / 3),
        ("y", "AGE", "50", 1, 2, 0.5),
        ("y", "AGE", "old", 1, 2, 0.5),
    ],
    "gene_mutation_frequency": [
        ("x", 1, "A", 3, 6, 0.5, 2),
        ("x", 2, "B", 4, 6, 2 / 3, 1),
    ],
    "mutation_hotspots": [("A", 12, 4, 2, "p.G12C", 2)],
    "gene_alteration_matrix": [
        ("x", "S1", "A", True, True, False, False),
        *(
            ("x", *cell, *MUTATED)
            for cell in [("S2", "A"), ("S3", "A"), ("S3", "B"), ("S4", "B")]
        ),
        ("x", "S6", "B", False, False, True, False),
        ("y", "S1", "A", True, False, False, True),
    ],
    "gene_cooccurrence": [("x", "A", "B", 1, 2, 1, 0, 1.5 * 0.5 / (2.5 * 1.5))],
    "specimen_treatments": [
        ("u/f", "P1", "S1", 20, 2, 1, 5),
        ("u/f", "P2", "S2", 20, 0, 0, None),
    ],
    "fraction_genome_altered": [("u/f/meta_seg", "S1", 40, 10, 0.25)],
    "expression_zscores": [
        *(("rna", "A", *cell) for cell in [("S1", -1), ("S2", 0), ("S3", 1)]),
        *(("rna", "B", sample, None) for sample in ("S1", "S2")),
    ],
    "cancer_type_rollup": [("all", 2, 0, 8), ("luad", 1, 1, 6), ("lung", 2, 1, 8)],
    "diff_study_reloads": [
        ("three", "x", "P1", "OS_MONTHS", "changed", "1", "9"),
        ("three", "x", "P6", "OS_MONTHS", "removed", "5", None),
        ("three", "x", "P7", "OS_MONTHS", "added", None, "5"),
    ],
    "number_shared_events": [
        (1, *NOWHERE, "Missense", 1, "one", 2),
        (2, *NOWHERE, "Missense", 2, "one", 1),
        (2, *NOWHERE, "Silent", 3, "one", 1),
    ],
    "find_clinical_conflicts": [
        ("y", "patient_value", "P1", "AGE", 2, "50", "old"),
        ("y", "sample_patient", "S1", "PATIENT_ID", 2, "P1", "P2"),
    ],
    "validate_clinical_types": [
        *(
            ("patient", meta_id, attribute, None, 6, 0, 0, None)
            for meta_id in ("again", "x")
            for attribute in ("OS_MONTHS", "OS_STATUS")
        ),
        ("patient", "y", "AGE", "NUMBER", 5, 2, 1, "old"),
        ("sample", "x", "SITE", None, 6, 0, 0, None),
        ("sample", "y", "SITE", None, 2, 0, 0, None),
    ],
    "validate_required_columns": [
        ("u/f/meta_line", "patient_id", "timeline", True, 7, 1),
        ("u/f/meta_ranks", "rank", "mutsig", False, 0, 0),
    ],
    "quarantine_matrix_cells": [
        ("u/f/meta_cna", 2, 3, "cna_discrete", "S1", "1.0"),
        ("u/f/meta_cna", 3, 4, "cna_discrete", "S2", " 2"),
    ],
    "profile_sample_coverage": [
        ("cna", "x", "cna", 4, 6, 3, 0.5),
        ("maf", "x", "calls", 7, 6, 6, 1),
        ("rna", "x", "rna", 4, 6, 4, 2 / 3),
        ("y", "y", "calls", 1, 1, 1, 1),
    ],
    "scan_data_files": [
        ("u/f/cna", 3, 0, 4, 2, 0, 0, 0),
        ("u/f/line", 9, 1, 6, 7, 1, 1, 1),
        ("u/f/ranks", 1, 0, 1, 0, 0, 0, 0),
        ("u/f/seg", 4, 0, 5, 3, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(name: str) -> list[tuple]:
        result_df = QUERIES[name](spark, folder)
        return list(map(tuple, result_df.orderBy(*result_df.columns).collect()))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    assert results[name].result() == list(map(pytest.approx, EXPECTED[name]))
