"""Test job side outputs: exported files and quarantined rows."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortmill.analysis.patient_files import write_patient_files
from cohortmill.dataset import SCHEMAS, open_dataset
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.sources import storage
from cohortmill.sources.zone import Zone
from cohortmill.validation.samples import MOLECULAR_TABLES, quarantine_orphans
from tests.support import to_multiset, make_df


def test_each_study_is_exported_in_order_to_its_own_folder(spark, tmp_path):
    line_counts = {"large": 2000, "Large": 3, "../é/" * 80: 2}
    lines_by_study = {
        study: [f"{study}\t{line_no}" for line_no in range(count)]
        for study, count in line_counts.items()
    }
    rows = [
        (study, line_no, text)
        for study in lines_by_study
        for line_no, text in enumerate(lines_by_study[study])
    ]
    schema = "cancer_study_identifier string, line_no long, line_text string"
    write_patient_files(
        make_df(spark, rows, schema).repartition(5), str(tmp_path / "out")
    )

    def read_lines(folder: Path) -> list[str]:
        return "".join(
            part.read_text("utf-8") for part in sorted(folder.glob("part-*"))
        ).splitlines()

    assert sorted(map(read_lines, tmp_path.glob("out/study=*"))) == sorted(
        lines_by_study.values()
    )
    assert len(list(tmp_path.glob("out/study=large/part-*"))) > 1


def test_orphan_rows_are_quarantined_with_all_columns(spark, unruly_dataset):
    dataset = open_dataset(spark, unruly_dataset)
    quarantine = Zone.scratch(spark)
    summary_df = quarantine_orphans(EntityRegistry(dataset), quarantine)
    for table, column in MOLECULAR_TABLES.items():
        quarantined_df = quarantine.read(
            table, f"{SCHEMAS[table]}, reason string"
        ).drop("run")
        counts_df = summary_df.where(f"table_name = '{table}'").drop(
            "table_name", "cancer_study_identifier"
        )
        assert to_multiset(
            quarantined_df.groupBy("stage_meta_id", column, "reason").count()
        ) == to_multiset(counts_df)
        quarantined_rows, staged_rows = (
            to_multiset(df.selectExpr("to_json(struct(*))"))
            for df in (quarantined_df.drop("reason"), dataset[table])
        )
        assert quarantined_rows and quarantined_rows <= staged_rows


def get_default_checkpoint_folder(master: str, warehouse: str) -> str:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        master=master,
    )
    conf = {storage.WAREHOUSE_SETTING: warehouse}
    return storage.get_checkpoint_folder(
        SimpleNamespace(sparkContext=context, conf=conf)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_with_local_warehouse_requires_checkpoint_setting(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        get_default_checkpoint_folder(master, "file:/home/warehouse")


@pytest.mark.parametrize(
    "master, warehouse", [("yarn", "hdfs://a/b"), ("local[2]", "file:/b")]
)
def test_checkpoint_folder_defaults_to_shared_warehouse(master, warehouse):
    assert (
        get_default_checkpoint_folder(master, warehouse) == f"{warehouse}/checkpoints"
    )
