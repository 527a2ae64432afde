"""Tests for reading study folders from storage."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmill.functions.text import BYTE_ORDER_MARK
from cohortmill.operators.sizing import TASK_BYTES_SETTING
from cohortmill.sources import small_files, storage, uploads
from cohortmill.sources.lines import read_lines
from cohortmill.sources.uploads import NoDescriptorError, StudyFolders
from cohortmill.staging import routes, tables
from cohortmill.staging.area import StagingArea
from cohortmill.staging.intake import Intake
from cohortmill.staging.job import stage_folders
from tests.demo import descriptor, tsv, write_files
from tests.support import to_multiset, settings


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long": [f"line {i}" for i in range(3000)],
        "a b+c%20/é.txt": ["", "lone\rreturn", "x" * 5000, "crlf\r"],
        "key=value/short": ["only"],
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        folder = write_files(tmp_path, files)
        lines_df = read_lines(spark, [f"file:{folder}/{name}" for name in files])
    assert to_multiset(lines_df) == to_multiset(
        (f"file:{tmp_path}/{name}", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    )


def test_folders_include_case_lists_and_globs_match_only_descriptors(spark, tmp_path):
    names = [
        "meta_a",
        "meta_b",
        "Meta_c",
        "data",
        "case_lists/all",
        "case_lists/old/x",
        "old/meta_d",
    ]
    folder = write_files(
        tmp_path / "study",
        dict.fromkeys(names, ["key: value"]) | {"meta_e": ["no pair"]},
    )
    paths = {
        "folder": [folder, f"{folder}/", f"{folder}/meta_a"],
        "glob": [f"{folder}/*", f"{folder}/meta_?", f"{folder}/case_lists/*"],
        "file": [f"{folder}/old/meta_d", f"{folder}/missing"],
    }
    descriptors = StudyFolders(spark, paths).descriptors().collect()
    assert to_multiset(
        (row.change_set_id, row.meta_path.split("/study/")[1]) for row in descriptors
    ) == to_multiset(
        [("folder", name) for name in ("meta_a", "meta_b", "case_lists/all")]
        + [("glob", "meta_a"), ("glob", "meta_b"), ("file", "old/meta_d")]
    )


@pytest.mark.parametrize("path", ["", "missing*"])
def test_raises_when_no_descriptor_is_found(spark, tmp_path, path):
    write_files(tmp_path, {"meta_notes": ["no pair"], "data": ["key: value"]})
    with pytest.raises(NoDescriptorError):
        stage_folders(StagingArea.scratch(spark), [f"{tmp_path}/{path}"])


def test_resolves_data_file_paths_relative_to_descriptor(spark, tmp_path):
    data_type = "COPY_NUMBER_ALTERATION/SEG"
    files = {
        "study [1]/meta_near": descriptor(data_type, "./tables/a b's+%.seg"),
        "study [1]/tables/a b's+%.seg": tsv(
            f"{BYTE_ORDER_MARK}#note\r", "ID|loc.end\r", "S1|3000000000\r"
        ),
        "study [1]/meta_far": descriptor(data_type, "../shared/packed.seg.gz"),
        "shared/unrelated": ["never read"],
        "broken/meta_gone": descriptor(data_type, "../nowhere/gone"),
    }
    write_files(tmp_path, files)
    (tmp_path / "shared/packed.seg.gz").write_bytes(
        gzip.compress(b"loc.end\tID\n5\tS2")
    )
    area = StagingArea(spark, f"{tmp_path}/area [1]")
    paths = {name: [f"{tmp_path}/{name}"] for name in ("study [1]", "broken", "shared")}
    checkpoint_dir = Path(storage.get_checkpoint_folder(spark).removeprefix("file:"))
    existing_tables = set(checkpoint_dir.glob("table*"))
    run = stage_folders(area, paths, [routes.CNA_SEGMENTS])
    assert set(checkpoint_dir.glob("table*")) == existing_tables
    assert to_multiset(
        area.table(tables.CNA_SEGMENTS), "sample_id", "loc_end"
    ) == to_multiset([("S1", 3 * 10**9), ("S2", 5)])
    assert to_multiset(run.problems(), "change_set_id", "problem") == to_multiset(
        [("broken", "absent"), ("shared", "no_descriptor")]
    )


def test_reads_paths_with_dot_or_underscore_prefix(spark, tmp_path):
    names = ["_a b.seg", ".b.seg", "_c=1.seg", "_tables/d.seg", "_tables/.old/_e.seg"]
    files = {
        "case_lists/_all.txt": ["stable_id: all"],
        "case_lists/.few": ["stable_id: few"],
    }
    for i, name in enumerate([*names, "_f.seg.gz"]):
        files[f"meta_{i}"] = descriptor("COPY_NUMBER_ALTERATION/SEG", name)
        files[name] = tsv(f"{BYTE_ORDER_MARK}ID|loc.end\r", f"lone\rreturn é|{i}\r")
    valid_dir = write_files(tmp_path / "_study", files)
    (tmp_path / "_study/_f.seg.gz").write_bytes(gzip.compress(b"loc.end\tID\n5\tS2"))
    invalid_dir = write_files(tmp_path / "broken", {"meta_0": files["meta_0"]})

    area = StagingArea.scratch(spark)
    run = stage_folders(
        area, {"good": [valid_dir], "broken": [invalid_dir]}, [routes.CNA_SEGMENTS]
    )
    assert to_multiset(
        area.table(tables.CNA_SEGMENTS), "sample_id", "loc_end"
    ) == to_multiset([*(("lone\rreturn é", i) for i in range(len(names))), ("S2", 5)])
    case_lists_df = area.descriptors().where("stable_id != ''")
    assert to_multiset(case_lists_df, "stable_id") == to_multiset([("all",), ("few",)])
    assert to_multiset(run.problems(), "change_set_id", "problem") == to_multiset(
        [("broken", "absent")]
    )


def test_invalid_upload_does_not_fail_other_uploads(spark, tmp_path):
    segments = tsv("ID|loc.end", "S1|7")
    data_type = "COPY_NUMBER_ALTERATION/SEG"
    file_by_upload = {
        "sound": "plain.seg",
        "colon": "t 10:30.txt",
        "rooted": "/gone.txt",
        "root": "/",
        "folder": "inner",
        "cut": "cut.seg.gz",
        "fake": "fake.parquet",
        "lost": "lost.parquet",
    }
    for upload, name in file_by_upload.items():
        files = dict.fromkeys(
            ["plain.seg", "t 10:30.txt", "inner/x", "fake.parquet"], segments
        )
        write_files(
            tmp_path / upload, files | {"meta_a:b": descriptor(data_type, name)}
        )
    # Truncate the gzip file to simulate corruption.
    compressed = gzip.compress("\n".join([*segments, *map(str, range(9000))]).encode())
    (tmp_path / "cut/cut.seg.gz").write_bytes(compressed[:-500])

    area = StagingArea.scratch(spark)
    run = stage_folders(
        area, {u: [f"{tmp_path}/{u}"] for u in file_by_upload}, [routes.CNA_SEGMENTS]
    )
    assert to_multiset(area.finished(), "change_set_id") == to_multiset(
        [("sound",), ("colon",)]
    )
    assert to_multiset(area.table(tables.CNA_SEGMENTS), "sample_id", "loc_end") == {
        ("S1", 7): 2
    }
    missing = [(upload, "absent") for upload in ("rooted", "root", "folder", "lost")]
    corrupt = [("cut", "faulty"), ("fake", "faulty")]
    assert to_multiset(run.problems(), "change_set_id", "problem") == to_multiset(
        missing + corrupt
    )


def test_reads_only_referenced_files_and_groups_them_by_route(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "FILES_PER_READ", 1)
    files = {
        "study/meta_types": descriptor("CANCER_TYPE/CANCER_TYPE", "../types.txt"),
        "study/meta_a": descriptor("COPY_NUMBER_ALTERATION/SEG", "a.seg"),
        "study/meta_b": descriptor("COPY_NUMBER_ALTERATION/SEG", "b.seg"),
    }
    referenced = ["types.txt", "study/a.seg", "study/b.seg"]
    write_files(
        tmp_path,
        files | dict.fromkeys([*referenced, "other/types.txt", "other/a.seg"], ["x"]),
    )
    folders = StudyFolders(spark, {"upload": [f"{tmp_path}/study"]})
    intake = Intake(folders, [routes.CANCER_TYPES, routes.CNA_SEGMENTS])
    expected_paths = [(f"file:{tmp_path}/{name}",) for name in referenced]
    assert to_multiset(intake.lines, "file_path") == to_multiset(expected_paths)
    assert to_multiset(intake.contents.by_route[1], "file_path") == to_multiset(
        expected_paths[1:]
    )


def test_parquet_parts_are_staged_like_text(spark, tmp_path):
    data_type = "CLINICAL/TIMELINE"
    text = tsv(
        "PATIENT_ID|START_DATE|AGENT|NOTE",
        "P1|5|a|",
        "P2||NA|",
        "P3|soon||b",
        "P4|-7||",
    )
    files = {
        "meta_text": descriptor(data_type, "t"),
        "meta_parts": descriptor(data_type, "t.parquet"),
    }
    write_files(tmp_path, files | {"t": text, "t.parquet/_SUCCESS": []})
    parts = [
        {"PATIENT_ID": ["P1", "P2"], "START_DATE": [5, None], "AGENT": ["a", "NA"]},
        {"Note": ["b", ""], "start.date": ["soon", "-7"], "patient_id": ["P3", "P4"]},
        {"Note": ["#tab\tand\nline"]},
    ]
    for i, columns in enumerate(parts):
        pq.write_table(pa.table(columns), tmp_path / f"t.parquet/{i}", row_group_size=1)

    area = StagingArea.scratch(spark)
    run = stage_folders(area, [str(tmp_path)], [routes.TIMELINE])
    staged_df = area.table(tables.TIMELINE).selectExpr(
        "patient_id", "start_date", "string(other)"
    )
    common_rows = [
        ("P1", 5, "{agent -> a}"),
        ("P2", None, "{}"),
        ("P3", None, "{note -> b}"),
    ]
    parquet_only = [(None, None, "{note -> #tab\tand\nline}")]
    assert to_multiset(staged_df) == to_multiset(
        2 * [*common_rows, ("P4", -7, "{}")] + parquet_only
    )
    assert to_multiset(run.problems(), "problem", "cells") == {("bad_numbers", 1): 2}


def test_only_large_files_are_looked_up_on_driver(spark, tmp_path, monkeypatch):
    data_type, padding = (
        "COPY_NUMBER_ALTERATION/SEG",
        "#" * small_files.MAX_SMALL_FILE_BYTES,
    )
    for i in range(6):
        lines = [*tsv("ID|loc.end"), *([] if i else [padding]), *tsv(f"S|{i}")]
        files = {
            "meta_a": descriptor(data_type, "a.seg"),
            "case_lists/.all.crc": ["stable_id: no"],
        }
        write_files(tmp_path / str(i), files | {"a.seg": lines})
    lookups, locate = [], storage._locate
    monkeypatch.setattr(
        storage, "_locate", lambda s, path: lookups.append(path) or locate(s, path)
    )

    area = StagingArea.scratch(spark)
    stage_folders(area, [f"{tmp_path}/{i}" for i in range(6)], [routes.CNA_SEGMENTS])
    assert to_multiset(area.table(tables.CNA_SEGMENTS), "loc_end") == to_multiset(
        (n,) for n in range(6)
    )
    assert area.descriptors().count() == 6
    assert [path for path in lookups if str(tmp_path) in path] == [
        f"file:{tmp_path}/0/a.seg"
    ]


def test_stages_folders_from_hadoop_only_filesystem(spark, tmp_path):
    files = {
        "meta_a": descriptor("COPY_NUMBER_ALTERATION/SEG", "a"),
        "a": tsv("ID|loc.end", "S|7"),
    }
    write_files(tmp_path / "study", files)
    mount_key = "fs.viewfs.mounttable.uploads.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{tmp_path}")
    area = StagingArea.scratch(spark)
    stage_folders(area, ["viewfs://uploads/in/study"], [routes.CNA_SEGMENTS])
    assert to_multiset(area.table(tables.CNA_SEGMENTS), "sample_id", "loc_end") == {
        ("S", 7): 1
    }


def test_sorts_large_parquet_file_across_multiple_tasks(spark, tmp_path):
    num_rows = 40_000
    write_files(
        tmp_path, {"meta_a": descriptor("COPY_NUMBER_ALTERATION/SEG", "a.parquet")}
    )
    segments = pa.table({"ID": ["S"] * num_rows, "loc.end": range(num_rows)})
    pq.write_table(segments, tmp_path / "a.parquet")
    area = StagingArea.scratch(spark)
    with settings(spark, {TASK_BYTES_SETTING: str(2**19)}):
        run = stage_folders(area, [str(tmp_path)], [routes.CNA_SEGMENTS])
    staged_df = run.rows(tables.CNA_SEGMENTS)
    assert to_multiset(staged_df, "loc_end") == to_multiset(
        (i,) for i in range(num_rows)
    )
    assert (
        max(to_multiset(staged_df.selectExpr("input_file_name()")).values())
        < num_rows / 2
    )
