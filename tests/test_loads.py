"""Tests for recovery, retries and idempotency in batch loads and merges. All data is synthetic."""

import os
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest

from loadbay.operators.schema_gate import SchemaMismatchError
from loadbay.plans.csv_load import (
    LoadStatus,
    load_complete_records,
    load_resumably,
    load_with_inferred_types,
)
from loadbay.plans.incremental_load import LEDGER_SCHEMA, append_new_files
from loadbay.plans.merge import (
    extract_changes,
    merge_extract,
    merge_lines,
    merge_lookup,
)
from loadbay.plans.validated_load import load_validated
from loadbay.queries.datasets import ARRIVAL_ORDER, HIRE_RECORD, read_table, stored_copy
from loadbay.queries.loads import load_metrics
from loadbay.queries.staff import staff_prepare_and_load, staff_upsert
from tests.odd_tables import CUTOFF, JULY, SEPTEMBER
from tests.support import (
    Stop,
    bag,
    collect_column,
    list_data_files,
    failing_once,
    make_df,
    parse_schema,
    stop,
    values,
)

LAYOUTS = {"first": ["id", "name"], "second": ["id", "name"], "third": ["id"]}
LANDED_LINES_SCHEMA = "file_name string, landed_at timestamp, line string"


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    for name in LAYOUTS:
        (input_dir / f"{name}.csv").write_bytes(b"007,a\r\n\r\n8")
    return input_dir


@pytest.fixture
def targets(spark, new_table):
    tables = {name: new_table(name) for name in LAYOUTS}
    for table in tables.values():
        table.overwrite(make_df(spark, "id string", ["old"]))
    return tables


def ids(tables):
    return [
        sorted(collect_column(table.read().select("id"))) for table in tables.values()
    ]


def test_load_overwrites_tables_using_inferred_types(spark, inputs, targets, capsys):
    load_with_inferred_types(spark, inputs, LAYOUTS, targets)
    assert ids(targets) == [[7, 8]] * 3
    assert capsys.readouterr().out.count("id: integer") == 3


@pytest.mark.parametrize("load", [load_with_inferred_types, load_complete_records])
def test_nothing_is_written_unless_all_inputs_exist(spark, inputs, targets, load):
    (inputs / "third.csv").unlink()
    with pytest.raises(FileNotFoundError, match="third.csv"):
        load(spark, inputs, LAYOUTS, targets)
    assert ids(targets) == [["old"]] * 3


def test_failed_load_resumes_from_first_unfinished_table(
    spark, inputs, targets, monkeypatch
):
    make_status = partial(LoadStatus, spark, inputs.parent / "status")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(targets["second"], "publish", stop)
        load_resumably(spark, inputs, LAYOUTS, targets, make_status())
    assert ids(targets) == [[7, 8], ["old"], ["old"]]

    (inputs / "first.csv").unlink()
    load_resumably(spark, inputs, LAYOUTS, targets, make_status())
    assert load_resumably(spark, inputs, LAYOUTS, targets, make_status()) == []
    assert ids(targets) == [[7, 8]] * 3
    assert make_status().finished() == {"first": 1, "second": 2, "third": 2}
    assert [len(table.commits()) for table in targets.values()] == [2, 2, 2]


def test_load_metrics_timestamps_fall_within_run(spark, odd_dir):
    start_time = datetime.now(timezone.utc)
    for *_, started_at, ended_at in values(load_metrics(spark, odd_dir)):
        assert start_time <= started_at <= ended_at <= datetime.now(timezone.utc)


def test_task_retries_and_reruns_do_not_duplicate_rows_or_counts(spark, new_table):
    lines_df = make_df(
        spark, "line_id int, line string", [(1, "1"), (2, "1"), (3, " "), (4, "x")]
    )
    schema = parse_schema("id int not null")
    for input_df in (failing_once(lines_df), lines_df):
        report = load_validated(
            input_df, schema, new_table("target"), new_table("quarantine")
        )
        assert (report.records_read, report.records_written) == (3, 2)
        assert sorted(values(new_table("target").read())) == [(1, 1), (2, 1)]
        assert values(new_table("quarantine").read()) == [(4, "x", "bad_id")]


@pytest.mark.parametrize("texts", [[], ["1"], ["x"], ["1", "x"]], ids=str)
def test_validated_load_scans_input_once_and_overwrites_both_tables(
    spark, new_table, texts
):
    lines_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    schema = parse_schema("id int")
    target = new_table("target")
    load_validated(
        make_df(spark, "line string", ["9", "old"]), schema, target, new_table("bad")
    )
    lines_df = make_df(spark, "line string", texts).mapInArrow(
        count_rows, "line string"
    )
    load_validated(lines_df, schema, target, new_table("bad"))
    assert lines_read.value == len(texts)
    assert new_table("target").read().columns == ["id"]
    assert collect_column(new_table("target").read()) == [1] * texts.count("1")
    assert values(new_table("bad").read()) == [("x", "bad_id")] * texts.count("x")
    [first_load_dir] = target.superseded_folders()
    assert Path(first_load_dir).parent == Path(target.path)


def test_written_staff_rows_share_job_timestamp_and_unchanged_rows_are_preserved(
    spark, odd_dir
):
    start_time = datetime.now(timezone.utc)
    merged_df = staff_upsert(spark, odd_dir)
    for written_df in (
        staff_prepare_and_load(spark, odd_dir),
        merged_df.filter("merge_action != 'kept'"),
    ):
        [job_ts] = set(collect_column(written_df.select("job_ts")))
        assert start_time <= job_ts <= datetime.now(timezone.utc)
    unchanged_df = merged_df.filter("merge_action = 'kept'").drop("merge_action")
    assert bag(unchanged_df) < bag(read_table(spark, odd_dir, "staff_target"))


@pytest.mark.parametrize("stopping", ["target", "ledger"])
def test_incremental_load_is_exactly_once_after_target_or_ledger_failure(
    spark, new_table, monkeypatch, stopping
):
    lines_df = make_df(
        spark,
        LANDED_LINES_SCHEMA,
        [("a", JULY, "1"), ("a", SEPTEMBER, "x"), ("b", CUTOFF, "1")],
    )

    def run_load(run_id, landed_before=None, failing_table=None):
        tables = {
            "target": new_table("target"),
            "ledger": new_table("ledger", LEDGER_SCHEMA),
        }
        if failing_table:
            monkeypatch.setattr(tables[failing_table], "publish", stop)
        return append_new_files(
            lines_df, parse_schema("id int"), *tables.values(), run_id, landed_before
        )

    with pytest.raises(Stop):
        run_load(1, CUTOFF, failing_table=stopping)
    assert [run_load(2), run_load(3)] == [2 if stopping == "target" else 1, 0]
    assert sorted(values(new_table("target").read())) == [("a", 1), ("b", 1)]
    expected_run_id = 2 if stopping == "target" else 1
    assert sorted(values(new_table("ledger").read())) == [
        ("a", expected_run_id, 2),
        ("b", 2, 1),
    ]


def test_incremental_load_skips_fully_loaded_data_files(spark, new_table, tmp_path):
    lines_dir = tmp_path / "lines"

    def append_and_load(rows, landed_before=None):
        make_df(spark, LANDED_LINES_SCHEMA, rows).coalesce(1).write.parquet(
            str(lines_dir), mode="append"
        )
        lines_df = spark.read.schema(LANDED_LINES_SCHEMA).parquet(str(lines_dir))
        schema = parse_schema("id int")
        ledger = new_table("ledger", LEDGER_SCHEMA)
        return append_new_files(
            lines_df, schema, new_table("target"), ledger, 1, landed_before
        )

    assert append_and_load([("a", SEPTEMBER, "1")]) == 1
    # Deliberately corrupt the loaded file so that reading it again would fail the run.
    [loaded_file] = list_data_files(lines_dir)
    original_times = loaded_file.stat().st_atime_ns, loaded_file.stat().st_mtime_ns
    loaded_file.write_bytes(bytes(loaded_file.stat().st_size))
    os.utime(loaded_file, ns=original_times)
    assert (
        append_and_load([("late", JULY, "2"), ("waiting", SEPTEMBER, "3")], CUTOFF) == 1
    )
    assert [append_and_load([]), append_and_load([])] == [1, 0]
    assert sorted(values(new_table("target").read())) == [
        ("a", 1),
        ("late", 2),
        ("waiting", 3),
    ]


def test_merge_lines_is_idempotent_per_label(spark, odd_dir, new_table):
    lines_df = read_table(spark, odd_dir, "hire_lines")
    quarantine = new_table("quarantine")
    table = stored_copy(spark, odd_dir, "hired_employees")
    merge = partial(
        merge_lines, lines_df, HIRE_RECORD, table, quarantine, "id", ARRIVAL_ORDER
    )
    merged_rows = bag(merge("first").drop("merge_action"))
    rejected_rows = bag(quarantine.read())
    assert bag(table.read()) == merged_rows and rejected_rows
    merge("first")
    assert (bag(table.read()), bag(quarantine.read())) == (merged_rows, rejected_rows)
    merge("second")
    assert (bag(table.read()), bag(quarantine.read())) == (
        merged_rows,
        rejected_rows + rejected_rows,
    )


def test_merge_extract_is_atomic_and_idempotent(spark, odd_dir, new_table, monkeypatch):
    extract_df = read_table(spark, odd_dir, "staff_extract")
    quarantine = new_table("quarantine")
    table = stored_copy(spark, odd_dir, "staff_target")
    order_cols = ("updated_at", "change_id")
    merge = partial(
        merge_extract, extract_df, table, quarantine, "employee_id", order_cols, "label"
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "publish", stop)
        merge()
    assert bag(table.read()) == bag(read_table(spark, odd_dir, "staff_target"))

    merged_rows = bag(merge().drop("merge_action"))
    assert set(collect_column(merge().select("merge_action"))) == {"kept"}
    assert bag(table.read()) == merged_rows
    assert sorted(collect_column(quarantine.read().select("change_id"))) == [8, 9]


def test_extract_changes_deduplicates_cleaned_keys_and_rejects_key_type_mismatch(spark):
    extract_df = make_df(spark, "key string, version int", [("7", 1), ("7\t", 2)])
    get_changes = partial(extract_changes, extract_df, key="key", order=["version"])
    assert values(get_changes(make_df(spark, "key string, version int", []))) == [
        ("7", 2, "inserted")
    ]
    with pytest.raises(SchemaMismatchError, match="key string"):
        get_changes(make_df(spark, "key int, version int", []))


def test_merge_lookup_retains_removed_entries_only_if_referenced(spark, new_table):
    jobs_table = new_table("jobs")
    jobs_table.overwrite(
        make_df(spark, "id int, job string", [(1, "a"), (2, "used"), (3, "unused")])
    )
    lines_df = make_df(
        spark, "line_id int, line string", [(1, "1,b"), (2, "4,"), (3, "01,c")]
    )
    for _ in range(2):
        merge_lookup(
            lines_df, jobs_table, make_df(spark, "job_id bigint", [2, 2, None])
        )
        assert jobs_table.read().dtypes == [("id", "int"), ("job", "string")]
        assert sorted(values(jobs_table.read())) == [(1, "c"), (2, "used"), (4, None)]
