"""Tests for the staging job: stored output, upload rejection and failure recovery."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.dataset import read_uploaded_files
from cohortmill.operators.concurrency import run_concurrently
from cohortmill.sources import lines
from cohortmill.sources.descriptors import (
    find_descriptors,
    find_uploads_without_descriptors,
)
from cohortmill.sources.uploads import LineTable
from cohortmill.staging import routes, tables
from cohortmill.staging.area import StagingArea
from cohortmill.staging.export import area_dataset
from cohortmill.staging.intake import Intake
from cohortmill.staging.job import StagingRun, Strictness, stage
from cohortmill.staging.layouts import RECORD
from cohortmill.staging.routes import Route
from cohortmill.staging.tables import StagingTable, text_fields
from tests import demo
from tests.demo import descriptor, tsv
from tests.support import to_multiset, data_dir, get_physical_plan

CANCER_TYPES_UPLOAD = {
    "meta_t": descriptor("CANCER_TYPE/CANCER_TYPE", "t"),
    "t": ["lung", "skin"],
}


@pytest.fixture(scope="module")
def area(spark, tmp_path_factory):
    """Stage the demo study, three invalid copies of it and a metadata-only upload."""
    valid_files = demo.study_files()
    area = StagingArea(spark, str(tmp_path_factory.mktemp("area")))
    uploads = demo.make_uploads(
        spark,
        good=valid_files,
        absent={
            name: lines for name, lines in valid_files.items() if name != "cna.txt"
        },
        faulty=valid_files | {"patients.txt": valid_files["patients.txt"][:4]},
        unsupported=valid_files
        | {"meta_x": descriptor("MUTATION_EXTENDED/maf", "maf.txt")},
        bare={"meta_study.txt": valid_files["meta_study.txt"]},
    )
    assert to_multiset(
        stage(area, uploads).where("accepted"), "change_set_id"
    ) == to_multiset([("good",), ("bare",)])
    return area


def test_stores_typed_rows(area):
    def read_staged_rows(table):
        return to_multiset(area.table(table), *table.columns)

    assert read_staged_rows(tables.CANCER_TYPE) == to_multiset(
        [
            ("lung", "Lung Cancer", "Gray", "LUNG", "tissue"),
            ("skin", "Skin Cancer", "Black", None, None),
        ]
    )
    assert read_staged_rows(tables.PATIENT_ATTRIBUTES) == to_multiset(
        [
            ("AGE", "Age", "Age at diagnosis", "NUMBER", 1),
            ("SEX", "Sex", "Reported sex", "STRING", 2),
        ]
    )
    assert read_staged_rows(tables.PATIENT_VALUES) == to_multiset(
        [("P1", "AGE", "61"), ("P1", "SEX", "Female"), ("P2", "SEX", None)]
    )
    assert read_staged_rows(tables.CNA_DISCRETE) == to_multiset(
        [
            ("GENEA", 101, "S1", -2),
            ("GENEB", None, "S1", 0),
            ("GENEB", None, "S2", None),
        ]
    )
    extra_fields = [row.other for row in area.table(tables.MAF).collect() if row.other]
    assert extra_fields == [{"oncotator_codon_change": "c.2C>T"}]


def test_creates_every_table_with_rows_in_sort_order(area):
    root = Path(area.root.removeprefix("file:"))
    assert {route.table.name for route in routes.STANDARD_ROUTES} <= {
        p.name for p in root.iterdir()
    }
    parts = [pq.read_table(part) for part in root.glob("maf/*/*.parquet")]
    barcodes = [part["tumor_sample_barcode"].to_pylist() for part in parts]
    assert sum(map(len, barcodes)) == 6 and barcodes == [
        sorted(part) for part in barcodes
    ]


def test_sorts_matrices_by_sample_and_gene_with_duplicate_and_blank_keys(
    spark, any_scale
):
    header = "S9|Entrez_Gene_Id|é|S10|Hugo_Symbol||S9|A"
    genes = [
        ("B", "10"),
        ("B", "9"),
        ("", "3"),
        ("B", "x"),
        ("A", ""),
        ("B", "9"),
        ("NA", "-1"),
    ]
    files = {
        "m": tsv(
            header, *(f"1|{gene_id}|2|3|{symbol}|4|5" for symbol, gene_id in genes)
        )
    }
    files |= {
        f"meta_{n}": descriptor("MRNA_EXPRESSION/CONTINUOUS", "m") for n in range(40)
    }
    area = StagingArea.scratch(spark)
    table = tables.MRNA_EXPRESSION
    stage(
        area,
        LineTable(demo.make_uploads(spark, one=files).table.coalesce(1)),
        [routes.EXPRESSION],
    )

    folder = Path(area.path(table.name).removeprefix("file:"))
    parts = [
        pq.read_table(file, columns=list(table.order))
        for file in folder.rglob("*.parquet")
    ]
    assert sum(map(len, parts)) == 40 * len(genes) * 6
    for part in parts:
        keys = [
            [(value is not None, value) for value in row.values()]
            for row in part.to_pylist()
        ]
        assert keys == sorted(keys)


def test_failed_uploads_store_only_rejection_reason(area):
    assert to_multiset(area.descriptors(), "change_set_id") == {
        ("good",): 7,
        ("bare",): 1,
    }
    assert area.read(tables.MAF.name, tables.MAF.schema).count() == 6
    assert to_multiset(
        area.problems(), "change_set_id", "problem", "detail", "cells"
    ) == {
        ("absent", "absent", None, None): 1,
        (
            "faulty",
            "faulty",
            "one of the first five lines is lacking or empty",
            None,
        ): 2,
        ("unsupported", "unsupported", "no route for MUTATION_EXTENDED/maf", None): 1,
        ("good", "bad_numbers", None, 1): 1,
    }


def test_logs_start_for_all_uploads_and_finish_only_for_accepted(area):
    statuses = [row.status for row in area.log().orderBy("logged_at").collect()]
    assert statuses == ["STARTED_STAGING"] * 5 + ["FINISHED_STAGING"] * 2


def test_interrupted_run_is_not_visible_and_restart_is_idempotent(spark):
    area = StagingArea.scratch(spark)
    uploads = demo.make_uploads(spark, one=CANCER_TYPES_UPLOAD)
    interrupted_run = StagingRun(area, uploads, [routes.CANCER_TYPES, routes.TIMELINE])
    interrupted_run.start()
    interrupted_run.store_descriptors()
    interrupted_run.load([routes.CANCER_TYPES])
    with pytest.raises(RuntimeError, match="not loaded"):
        interrupted_run.finish()
    assert interrupted_run.rows(tables.CANCER_TYPE).count() == 2
    assert area.table(tables.CANCER_TYPE).isEmpty() and area.descriptors().isEmpty()

    assert stage(area, uploads, [routes.CANCER_TYPES]).count() == 1
    assert stage(area, uploads, [routes.CANCER_TYPES]).count() == 0
    assert area.table(tables.CANCER_TYPE).count() == 2
    assert to_multiset(area.log(), "status") == {
        ("STARTED_STAGING",): 2,
        ("FINISHED_STAGING",): 1,
    }


@pytest.mark.parametrize(
    ("strictness", "accepted"),
    [
        (Strictness.LENIENT, {"clean", "bad_cell", "bad_file"}),
        (Strictness.WHOLE_FILES, {"clean", "bad_cell"}),
        (Strictness.WHOLE_CELLS, {"clean"}),
    ],
)
def test_strictness_controls_which_change_sets_are_accepted(
    spark, strictness, accepted
):
    valid_files = {
        "meta_m": descriptor("MUTATION_EXTENDED/MAF", "m"),
        "m": ["t_alt_count", "5"],
    }
    uploads = demo.make_uploads(
        spark,
        clean=valid_files,
        bad_cell=valid_files | {"m": ["t_alt_count", "five"]},
        bad_file=valid_files | {"meta_x": descriptor("MUTATION_EXTENDED/MAF", "gone")},
    )
    area = StagingArea.scratch(spark)
    results = stage(area, uploads, [routes.MUTATIONS], strictness).collect()
    assert (
        len(results) == 3
        and {row.change_set_id for row in results if row.accepted} == accepted
    )
    assert area_dataset(area, {})["staged_maf"].count() == len(accepted)


def test_concurrent_runs_count_each_change_set_once(spark):
    area = StagingArea.scratch(spark)
    lines_df = demo.make_uploads(
        spark,
        one=CANCER_TYPES_UPLOAD,
        two=CANCER_TYPES_UPLOAD,
        three=CANCER_TYPES_UPLOAD,
    ).table
    id_batches = (["one", "two"], ["two", "three"])
    runs = [
        StagingRun(area, LineTable(lines_df, ids), [routes.CANCER_TYPES])
        for ids in id_batches
    ]
    run_concurrently(spark, [run.complete for run in runs])
    counts_df = area.row_counts([tables.CANCER_TYPE]).where(
        "staging_table = 'cancer_type'"
    )
    assert to_multiset(counts_df, "change_set_id", "row_count") == to_multiset(
        [("one", 2), ("two", 2), ("three", 2)]
    )


def test_small_job_lists_only_files_from_its_own_runs(spark):
    area = StagingArea.scratch(spark)
    cancer_type_routes = [routes.CANCER_TYPES]
    stage(
        area, demo.make_uploads(spark, earlier=CANCER_TYPES_UPLOAD), cancer_type_routes
    )
    run = StagingRun(
        area, demo.make_uploads(spark, later=CANCER_TYPES_UPLOAD), cancer_type_routes
    )
    run.complete()
    dataset = area_dataset(area, {}, "later")
    for df in (run.rows(tables.CANCER_TYPE), dataset["staged_cancer_types"]):
        assert df.count() == 2 and all(run.id in file for file in df.inputFiles())
    assert dataset["staged_maf"].isEmpty()


def test_finds_uploads_without_valid_descriptor(spark):
    folders = {
        "fine": CANCER_TYPES_UPLOAD,
        "mute": {"meta_x": ["no pair"]},
        "bare": {"old/meta_x": ["a: b"]},
    }
    lines_df = demo.make_uploads(spark, **folders).table
    no_descriptor_df = find_uploads_without_descriptors(
        lines_df, find_descriptors(lines_df)
    )
    assert to_multiset(no_descriptor_df) == to_multiset([("mute",), ("bare",)])


def test_custom_route_adds_support_for_its_data_type(spark):
    notes = StagingTable("notes", text_fields("order", "text"), keeps_other=True)
    files = {
        "meta_n": descriptor("NOTES/TSV", "n"),
        "n": tsv("Text|By.Whom|ORDER", "fine|me|1"),
    }
    area = StagingArea.scratch(spark)
    uploads = demo.make_uploads(spark, one=files | CANCER_TYPES_UPLOAD)
    run_staging = partial(stage, area, uploads)
    assert not run_staging([routes.CANCER_TYPES]).first().accepted
    assert (
        run_staging([routes.CANCER_TYPES, Route(notes, RECORD, ("NOTES/TSV",))])
        .first()
        .accepted
    )
    assert area.table(notes).first()[1:4] == ("1", "fine", {"by_whom": "me"})


def test_reads_tags_from_tags_file_and_descriptor(spark):
    study = [
        "type_of_cancer: lung",
        "name: x",
        "groups: A; B;",
        "funder: none",
        "tags_file: tags",
    ]
    uploads = demo.make_uploads(
        spark, one={"meta_study": study, "tags": ["# note", "site: a: b", "pilot"]}
    )
    area = StagingArea.scratch(spark)
    stage(area, uploads, [routes.STUDY_TAGS])
    assert to_multiset(
        area.table(tables.STUDY_TAGS), "tag", "tag_value"
    ) == to_multiset(
        [
            ("groups", "A"),
            ("groups", "B"),
            ("funder", "none"),
            ("site", "a: b"),
            (None, "pilot"),
        ]
    )


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["-2", "0", "1", "9", "x", "", "NA"]), max_size=6)
    )
)
def test_wide_and_long_formats_stage_same_rows(spark, matrix):
    samples = ["S1", "S2", "S2", "S3"]
    rows = [[f"G{i}", *cells] for i, cells in enumerate([["2", "NA"], *matrix])]
    observations = [
        f"{gene}|{sample}|{cell}"
        for gene, *cells in rows
        for sample, cell in zip(samples, cells + [""] * len(samples))
        if cell != "NA"
    ]
    files = {
        "meta_wide": descriptor("COPY_NUMBER_ALTERATION/DISCRETE", "wide"),
        "wide": ["\t".join(row) for row in [["Hugo_Symbol", *samples], *rows]],
        "meta_long": descriptor("COPY_NUMBER_ALTERATION/DISCRETE_LONG", "long"),
        "long": tsv("Hugo_Symbol|Sample_Id|Value", *observations),
    }
    intake = Intake(
        demo.make_uploads(spark, one=files),
        [routes.CNA_DISCRETE, routes.CNA_DISCRETE_LONG],
    )
    wide, long = (
        to_multiset(intake.read(route, []).drop("other")) for route in intake.routes
    )
    assert wide == long and wide.total() == len(observations)


def test_unpivots_matrix_with_30k_columns(spark):
    numbers = [str(i) for i in range(30_000)]
    matrix = [
        "\t".join([*numbers, gene_cell])
        for gene_cell in ("Hugo_Symbol", "GENEA", "GENEB")
    ]
    uploads = demo.make_uploads(
        spark, one={"meta_x": descriptor("MRNA_EXPRESSION/Z-SCORE", "x"), "x": matrix}
    )
    unpivoted_df = Intake(uploads, [routes.EXPRESSION]).read(routes.EXPRESSION, [])
    assert to_multiset(
        unpivoted_df.selectExpr("hugo_symbol", "int(sample_id) = gene_value")
    ) == {
        ("GENEA", True): 30_000,
        ("GENEB", True): 30_000,
    }


@pytest.mark.parametrize(
    "route", [routes.EXPRESSION, routes.MUTATIONS], ids=["matrix", "record"]
)
def test_splits_lines_once_without_shuffle_or_python_udf(spark, route):
    plan = get_physical_plan(
        Intake(read_uploaded_files(spark, data_dir("sf0.001")), [route]).read(route, [])
    )
    assert plan.count("split(if") == 1
    assert "hashpartitioning" not in plan and "Python" not in plan


def make_expression_upload(*rows: str) -> dict[str, list[str]]:
    header = "|".join(["Hugo_Symbol|Entrez_Gene_Id", *(f"S{i}" for i in range(50))])
    return {
        "meta_e": descriptor("MRNA_EXPRESSION/CONTINUOUS", "e"),
        "e": tsv(header, *rows),
    }


def test_counts_invalid_gene_id_once_per_line(spark):
    uploads = demo.make_uploads(
        spark,
        filled=make_expression_upload("G|x" + "|1" * 50),
        missing=make_expression_upload("G|x" + "|NA" * 50),
        both=make_expression_upload("G|x|1|y", "G|1.5"),
        sound=make_expression_upload("G|NA|1", "G||1", "G"),
    )
    area = StagingArea.scratch(spark)
    results_df = stage(area, uploads, [routes.EXPRESSION], Strictness.WHOLE_CELLS)
    assert to_multiset(results_df.where("accepted"), "change_set_id") == to_multiset(
        [("sound",)]
    )
    expected_counts = to_multiset([("filled", 1), ("missing", 1), ("both", 3)])
    assert to_multiset(area.problems(), "change_set_id", "cells") == expected_counts


def test_parses_gene_ids_before_unpivot(spark):
    intake = Intake(
        demo.make_uploads(spark, u=make_expression_upload("G|1|2")), [routes.EXPRESSION]
    )
    before, after = get_physical_plan(intake.read(routes.EXPRESSION, [])).split(
        "posexplode"
    )
    cast_pattern = re.compile(r"try_cast\(.* as bigint\)")
    assert cast_pattern.search(before) and not cast_pattern.search(after)


def test_extracts_headers_without_sorting_line_text(spark, monkeypatch):
    plans, original_measured = [], lines.measured

    def capture_plan(df, **metrics):
        plans.append(get_physical_plan(df))
        return original_measured(df, **metrics)

    monkeypatch.setattr(lines, "measured", capture_plan)
    plans.append(
        get_physical_plan(
            lines.extract_file_headers(
                read_uploaded_files(spark, data_dir("sf0.001")).table
            )
        )
    )
    sort_inputs = re.findall(r"\) Sort\nInput (.*)", "".join(plans))
    assert sort_inputs and not any("line_text" in columns for columns in sort_inputs)


def test_nested_tags_keep_their_section_path(spark):
    tag_lines = [
        "site: lung",
        "funding:",
        "  # note",
        "  grants:",
        "  - a: 1",
        "  year: 2020",
        "loose",
    ]
    files = {
        "meta_study": ["type_of_cancer: x", "tags_file: t", "pilot: yes"],
        "t": tag_lines,
    }
    area = StagingArea.scratch(spark)
    stage(area, demo.make_uploads(spark, u=files), [routes.STUDY_TAGS])
    assert to_multiset(
        area.table(tables.STUDY_TAGS), "section", "tag", "tag_value"
    ) == to_multiset(
        [
            (None, "pilot", "yes"),
            (None, "site", "lung"),
            (None, "funding", None),
            ("funding", "grants", None),
            ("funding/grants", None, "a: 1"),
            ("funding", "year", "2020"),
            (None, None, "loose"),
        ]
    )
