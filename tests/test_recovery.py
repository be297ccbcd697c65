"""Tests for atomic loads, quarantine retries and backups. All data is synthetic."""

from pathlib import Path

import pytest
from loadbay.plans.backup import IncompleteBackupError, back_up, restore
from loadbay.plans.consistent_load import QUARANTINE, TableInput, load_atomically
from loadbay.plans.validated_load import load_validated, retry_quarantine
from loadbay.sources.table_folder import FolderGroup
from tests.support import (
    Stop,
    bag,
    collect_column,
    list_data_files,
    make_df,
    parse_schema,
    stop,
    parse_utc,
    values,
)


def create_lines_df(spark, *lines):
    return make_df(spark, "line_id int, line string", list(enumerate(lines)))


def test_related_tables_are_loaded_atomically(spark, new_table, monkeypatch):
    def load(site_lines, desk_lines, table_folder):
        table_inputs = {
            "sites": TableInput(
                create_lines_df(spark, *site_lines), parse_schema("id int not null")
            ),
            "desks": TableInput(
                create_lines_df(spark, *desk_lines),
                parse_schema("id int not null, site_id int"),
                references={"site_id": "sites"},
            ),
        }
        return load_atomically(table_inputs, FolderGroup(table_folder))

    def collect_tables():
        dfs = FolderGroup(new_table("office")).read(["sites", "desks", QUARANTINE])
        return [sorted(values(df)) for df in dfs]

    load(["9"], ["9,9"], new_table("office"))
    input_lines = (["1", "2,x"], ["1,1", "1,2", "2,", "3,1", " "])
    failing_table = new_table("office")
    monkeypatch.setattr(failing_table, "publish", stop)
    with pytest.raises(Stop):
        load(*input_lines, failing_table)
    assert collect_tables() == [[(9, 0)], [(9, 9, 0)], []]

    reports = load(*input_lines, new_table("office"))
    assert [
        (report.records_read, report.records_quarantined) for report in reports
    ] == [(2, 1), (4, 2)]
    assert collect_tables() == [
        [(1, 0)],
        [(2, None, 2), (3, 1, 3)],
        [
            ("desks", 0, "superseded", "1,1"),
            ("desks", 1, "unknown_site", "1,2"),
            ("sites", 1, "invalid", "2,x"),
        ],
    ]


@pytest.mark.parametrize("stopping", ["target", "quarantine"])
def test_interrupted_quarantine_retry_loads_each_line_once_when_new_lines_arrive(
    spark, new_table, monkeypatch, stopping
):
    schema = parse_schema("id int not null")
    table_names = ("target", "quarantine")
    load_validated(
        create_lines_df(spark, "1", "2.0", "x"), schema, *map(new_table, table_names)
    )
    tables = dict(zip(table_names, map(new_table, table_names)))
    monkeypatch.setattr(tables[stopping], "publish", stop)
    with pytest.raises(Stop):
        retry_quarantine(schema, *tables.values())
    target, quarantine = map(new_table, table_names)
    quarantine.append(
        make_df(spark, "line_id int, line string, reason string", [(3, "3,", "wide")])
    )

    report = retry_quarantine(schema, target, quarantine)
    assert (
        report.records_read,
        report.records_written,
        report.records_quarantined,
    ) == (3, 2, 1)
    commits = target.commits(), quarantine.commits()
    retry_quarantine(schema, target, quarantine)
    assert (target.commits(), quarantine.commits()) == commits
    assert sorted(values(target.read())) == [(0, 1), (1, 2), (3, 3)]
    assert values(quarantine.read()) == [(2, "x", "bad_id")]


@pytest.fixture
def backup(spark, new_table, tmp_path):
    """Back up and overwrite two tables. Return the tables, backup path and original DataFrames."""
    edge_case_rows = [
        (None, None),
        (None, None),
        ("", parse_utc("2024-01-01 00:00:00.000001")),
        (" null\n", None),
    ]
    original_dfs = {
        "empty": spark.range(0),
        "odd": make_df(spark, "a string, b timestamp", edge_case_rows),
    }
    tables = {name: new_table(name) for name in original_dfs}
    for name, df in original_dfs.items():
        tables[name].overwrite(df)
    path = back_up(spark, tables, tmp_path / "backups", "nightly")
    for table in tables.values():
        table.overwrite(make_df(spark, "id string", ["ruined"]))
    return tables, Path(path), original_dfs


def test_backup_is_not_overwritten_and_restores_rows_and_types(spark, backup):
    tables, path, original_dfs = backup
    assert back_up(spark, tables, path.parent, path.name) != str(path)
    restore(spark, path, tables)
    for name, df in original_dfs.items():
        assert (tables[name].read().dtypes, bag(tables[name].read())) == (
            df.dtypes,
            bag(df),
        )


@pytest.mark.parametrize("lost", ["manifest", "rows"])
def test_restoring_incomplete_backup_leaves_tables_unchanged(spark, backup, lost):
    tables, path, _ = backup
    (
        path / "manifest.json" if lost == "manifest" else list_data_files(path)[-1]
    ).unlink()
    with pytest.raises(IncompleteBackupError):
        restore(spark, path, tables)
    assert [collect_column(table.read()) for table in tables.values()] == [
        ["ruined"]
    ] * 2
