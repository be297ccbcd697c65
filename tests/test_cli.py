"""Tests for the command-line interface. All data is synthetic."""

import pytest

from loadbay.cli import main, get_builtin_jobs
from loadbay.plans.run_log import RunLog
from tests.support import collect_column, make_df, values


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that checks the exit code and returns stdout followed by stderr."""

    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_load_csv_with_status_folder_skips_completed_load(run, tmp_path):
    (tmp_path / "jobs.csv").write_text("1,Clerk")
    load_args = (
        "load-csv",
        tmp_path,
        "--table",
        "jobs=id,job",
        "--tables-folder",
        tmp_path,
    )
    assert "job: read 1, wrote 1" in run(
        *load_args, "--status-folder", tmp_path / "status"
    )
    assert "nothing left" in run(*load_args, "--status-folder", tmp_path / "status")


def test_load_csv_reports_missing_inputs_and_target(run, tmp_path):
    error_output = run("load-csv", tmp_path, "--tables-folder", tmp_path, exit_code=1)
    assert all(
        f"{name}.csv" in error_output
        for name in ("hired_employees", "jobs", "departments")
    )
    assert "neither a SQL database nor a folder" in run(
        "load-csv", tmp_path, exit_code=1
    )


def test_watch_csv_allows_toggling_repair_between_runs(run, tmp_path, new_table):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    folder_args = ("--tables-folder", tmp_path, "--checkpoint", tmp_path / "checkpoint")
    watch_args = (
        "watch-csv",
        landing_dir,
        "names",
        "--record",
        "id int not null, name string",
        *folder_args,
    )
    (landing_dir / "a.csv").write_text("1.0;a\nx;a")
    run(*watch_args, "--repair")
    (landing_dir / "b.csv").write_text("2,b\n3;b")
    run(*watch_args)
    assert sorted(values(new_table("common.names").read())) == [(1, "a"), (2, "b")]
    rejected_df = new_table("common.names_rejected").read()
    assert sorted(collect_column(rejected_df.select("line"))) == ["3;b", "x;a"]


def test_retry_quarantine_between_watch_runs_does_not_duplicate_rows(
    run, tmp_path, new_table
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table_args = (
        "names",
        "--record",
        "id int not null, name string",
        "--tables-folder",
        tmp_path,
    )
    watch_args = (
        "watch-csv",
        landing_dir,
        *table_args,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    (landing_dir / "a.csv").write_text("1,a\n2.0;b\nx,c")
    run(*watch_args)
    assert "read 2, wrote 1, quarantined 1" in run("retry-quarantine", *table_args)
    (landing_dir / "b.csv").write_text("3;d")
    run(*watch_args)
    assert "read 2, wrote 1, quarantined 1" in run("retry-quarantine", *table_args)
    assert "read 1, wrote 0, quarantined 1" in run("retry-quarantine", *table_args)
    assert sorted(values(new_table("common.names").read())) == [
        (1, "a"),
        (2, "b"),
        (3, "d"),
    ]
    assert collect_column(new_table("common.names_rejected").read().select("line")) == [
        "x,c"
    ]


def test_watch_csv_rejects_unsupported_column_type(run, tmp_path):
    folder_args = ("--tables-folder", tmp_path, "--checkpoint", tmp_path / "checkpoint")
    error_output = run(
        "watch-csv",
        tmp_path,
        "t",
        "--record",
        "ids array<int>",
        *folder_args,
        exit_code=1,
    )
    assert "cannot be read as array<int>" in error_output


def test_prepare_and_load_cleans_and_conforms_extract_to_target(
    spark, run, tmp_path, new_table
):
    new_table("common.staff").overwrite(
        make_df(spark, "grade int, name string", [(1, "old")])
    )
    extract_path = str(tmp_path / "extract")
    make_df(spark, "name string, grade string", [("nu\tll", " 12.7")]).write.parquet(
        extract_path
    )
    options = ("--tables-folder", tmp_path, "--database-kind", "netezza")
    run("prepare-and-load", extract_path, "staff", *options)
    assert values(new_table("common.staff").read()) == [(12, "null ")]


def test_merge_is_logged_and_can_be_rolled_back_from_backup(
    spark, run, tmp_path, new_table
):
    new_table("common.staff").overwrite(make_df(spark, "id int, at int", [(1, 1)]))
    extract_path = str(tmp_path / "extract")
    folder_args = ("--tables-folder", tmp_path)
    make_df(spark, "id int, at int", [(1, 2), (None, 2)]).write.parquet(extract_path)
    backup_path = run(
        "back-up", tmp_path / "backups", "monday", "staff", *folder_args
    ).strip()
    options = (
        "--key",
        "id",
        "--order",
        "at",
        "--label",
        "monday",
        "--log-folder",
        tmp_path,
    )
    assert "wrote 1, quarantined 1" in run(
        "merge-extract", extract_path, "staff", *options, *folder_args
    )
    assert values(new_table("common.staff").read()) == [(1, 2)]
    assert collect_column(RunLog(spark, tmp_path).read().select("label")) == ["monday"]
    assert "lacks the table jobs" in run(
        "restore", backup_path, "staff", "jobs", *folder_args, exit_code=1
    )
    run("restore", backup_path, "staff", *folder_args)
    assert values(new_table("common.staff").read()) == [(1, 1)]


def test_top_words_prints_most_frequent_first(run, tmp_path):
    (tmp_path / "book.txt").write_text("zebra yak zebra\napple zebra yak\n")
    output = run("top-words", tmp_path / "*.txt", "--count", 2)
    assert output.index("zebra") < output.index("yak") and "apple" not in output


def test_builtin_jobs_are_listed_and_do_not_overwrite_output(
    spark, run, odd_dir, tmp_path
):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        get_builtin_jobs()
    )
    assert "999" in run("run", "oldest_age", odd_dir)
    job_args = ("run", "oldest_age", odd_dir, "--output", tmp_path / "age")
    run(*job_args)
    assert "already exists" in run(*job_args, exit_code=1)
    assert collect_column(spark.read.parquet(str(tmp_path / "age"))) == [999]
