"""End-to-end CLI tests, from study directories to a production database."""

import pytest

from cohortmill.cli import main
from cohortmill.publishing import queries, views
from cohortmill.publishing.production import ProductionDatabase
from tests import demo
from tests.support import to_multiset, data_dir


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns (exit code, stdout)."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(command.replace("@", f"{tmp_path}/").split())
        return exit_code, capsys.readouterr().out

    for name, lookup_df in demo.lookups(spark).items():
        lookup_df.write.parquet(f"{tmp_path}/lookups/{name}.parquet")
    return run_command


def test_stage_validate_publish_clone_and_follow(spark, tmp_path, run):
    for study in ("demo", "twin"):
        demo.write_files(tmp_path / study, demo.study_files(study))
    source_args = "--area @area --lookups @lookups"

    exit_code, output = run("stage @demo --area @area --change-set first --companions")
    assert exit_code == 0 and "first is staged" in output and "bad_numbers" in output
    assert "unknown_patient" in run(f"validate first {source_args}")[1]
    exit_code, output = run(f"publish first typo {source_args} --production @db")
    assert exit_code == 1 and "Published 1 " in output and "unfinished" in output

    assert run("clone @trial --production @db")[0] == 0
    assert run("stage @twin --area @area")[0] == 0
    assert run(f"follow {source_args} --production @trial") == (
        0,
        "Published 1 change set(s).\n",
    )
    assert run("compact --production @trial")[0] == 0
    assert run("audit --production @trial") == (0, "Made 23 check(s).\n")
    assert (
        run("status --area @area --production @trial")[1].count("FINISHED_PUBLISHING")
        == 2
    )

    def read_patients(db_name):
        patients_df = views.with_study_identifier(
            ProductionDatabase(spark, f"{tmp_path}/{db_name}").snapshot(), "patient"
        )
        return to_multiset(patients_df, "cancer_study_identifier", "internal_id")

    assert read_patients("db") == to_multiset([("demo", 1), ("demo", 2)])
    assert read_patients("trial") == read_patients("db") + to_multiset(
        [("twin", 3), ("twin", 4)]
    )


def test_staging_reports_failure_reason(tmp_path, run):
    demo.write_files(
        tmp_path / "study", {"meta_x": demo.descriptor("CLINICAL/TIMELINE", "gone")}
    )
    exit_code, output = run("stage @study --area @area")
    assert exit_code == 1 and "absent" in output and "failed" in output
    assert run("stage @nowhere --area @area")[0] == 1


def test_runs_and_lists_builtin_queries(spark, tmp_path, run, capsys):
    command = f"query latest_change_sets --data {data_dir('sf0.001')}"
    assert "finished_at" in run(command)[1]
    assert run(f"{command} --out @result") == (0, "")
    expected_df = queries.latest_change_sets(spark, data_dir("sf0.001"))
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        expected_df
    )
    with pytest.raises(SystemExit):
        run("query --help")
    assert queries.latest_change_sets.__doc__ in capsys.readouterr().out
