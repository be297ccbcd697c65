"""Tests for merge writes, quarantine, run logging and SCD2 history. All data is synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from loadbay.operators.versions import build_scd2_versions
from loadbay.plans.history_load import HistorySpec, update_history
from loadbay.plans.merge import merge_lines
from loadbay.plans.run_log import RunLog
from loadbay.sources.table_folder import ConcurrentWriteError, source_file_name
from tests.odd_tables import JULY
from tests.support import Stop, bag, collect_column, make_df, parse_schema, stop, values

RECORD_SCHEMA = "id bigint, name string"
CHANGE_SCHEMA = "id int, at timestamp, change_id int, grade int"


@pytest.fixture
def table(spark, new_table):
    """Create a table with ten files of ten rows each."""
    new_table("t").overwrite(
        spark.range(0, 100, 1, 10).selectExpr("id", "'old' AS name")
    )
    return new_table("t")


@pytest.fixture
def merge(spark, table, new_table):
    def run_merge(label, *lines, log=None):
        lines_df = make_df(spark, "line_id int, line string", list(enumerate(lines)))
        schema = parse_schema(RECORD_SCHEMA)
        quarantine = new_table("quarantine")
        return merge_lines(
            lines_df, schema, table, quarantine, "id", ["line_id"], label, log
        )

    return run_merge


def test_merge_rewrites_only_files_with_changed_keys(table, merge, new_table):
    def count_rows_per_file():
        df = new_table("t").read()
        return Counter(collect_column(df.select(source_file_name(df))))

    for line, rows_written in (
        ("100,added", 1),
        ("42,changed", 10),
        ("42,again", 1),
        ("43,next", 9),
    ):
        counts_before = count_rows_per_file()
        action_counts = Counter(
            collect_column(merge(line, line).select("merge_action"))
        )
        assert (count_rows_per_file() - counts_before).total() == rows_written
        assert action_counts == {
            "kept": 100,
            "inserted" if "added" in line else "updated": 1,
        }
    expected = dict.fromkeys(range(100), "old") | {
        100: "added",
        42: "again",
        43: "next",
    }
    assert sorted(values(table.read())) == list(expected.items())
    table.compact()
    assert sorted(values(table.read())) == list(expected.items())


def test_partial_merge_leaves_table_unchanged_on_failure_or_write_conflict(
    spark, table, merge, new_table, monkeypatch
):
    rows_before = bag(table.read())
    original_publish = table.publish
    monkeypatch.setattr(table, "publish", stop)
    with pytest.raises(Stop):
        merge("stopped", "42,changed")

    def publish_after_concurrent_write(*args):
        new_table("t").compact()
        original_publish(*args)

    monkeypatch.setattr(table, "publish", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        merge("overtaken", "42,changed")
    assert bag(table.read()) == rows_before


def test_later_merge_preserves_quarantine_and_is_not_reverted_by_replay(
    table, merge, new_table
):
    merge("first", "1,a", "bad")
    merge("second", "1,b")
    merge("first", "1,a", "bad")
    assert collect_column(new_table("quarantine").read().select("line")) == ["bad"]
    assert values(table.read().filter("id = 1")) == [(1, "b")]


def test_merge_retry_logs_full_metrics_after_logging_failure(
    spark, merge, tmp_path, monkeypatch
):
    log = RunLog(spark, tmp_path / "log")
    test_started_at = datetime.now(timezone.utc)
    lines = ("1,a", "1,b", "200,c", "201,d", " ", "bad")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(log, "add", stop)
        merge("day 1", *lines, log=log)
    failed_at = datetime.now(timezone.utc)
    for _ in range(2):
        merge("day 1", *lines, log=log)
    [(*metrics, started_at, ended_at)] = values(log.read())
    assert metrics == ["t", "day 1", 5, 3, 1, 2, 1, 102, 1]
    assert (
        test_started_at
        <= started_at
        <= failed_at
        <= ended_at
        <= datetime.now(timezone.utc)
    )


def compute_expected_versions(changes):
    for key, key_changes in groupby(
        sorted(changes, key=lambda row: row[:3]), lambda row: row[0]
    ):
        latest_per_timestamp = {row[1]: row for row in key_changes}.values()
        version_rows = [
            next(rows) for _, rows in groupby(latest_per_timestamp, lambda row: row[3])
        ]
        end_times = [row[1] for row in version_rows[1:]] + [None]
        for version, ((_, valid_from, change_id, grade), valid_to) in enumerate(
            zip(version_rows, end_times), start=1
        ):
            yield key, version, change_id, grade, valid_from, valid_to


def test_scd2_versions_match_reference_within_and_across_minutes(many_tasks):
    rng = random.Random(0)
    timestamps = [
        JULY + timedelta(seconds=rng.randrange(-600, 600, 7)) for _ in range(500)
    ]
    changes = [
        (i % 7 // 5, ts, i, rng.choice([1, 1, 1, None]))
        for i, ts in enumerate(timestamps)
    ]
    changes_df = make_df(many_tasks, CHANGE_SCHEMA, changes * 2)
    versions_df = build_scd2_versions(changes_df, "id", "at", "change_id", ["grade"])
    assert bag(versions_df) == Counter(compute_expected_versions(changes))


def test_late_arriving_change_turns_noop_change_into_version(spark, new_table):
    days = [JULY + timedelta(days=offset) for offset in range(3)]
    initial_rows = [(1, days[0], 1, 5), (1, days[2], 3, 5), (2, days[0], 4, 9)]
    late_rows = [(1, days[1], 2, 6)]
    invalid_rows = [(None, JULY, 5, 1), (1, None, 6, 1)]
    spec = HistorySpec(parse_schema(CHANGE_SCHEMA), "id", "at", "change_id")
    history = new_table(
        "history", spec.versions(make_df(spark, CHANGE_SCHEMA, [])).schema
    )
    tables = history, new_table("changes"), new_table("quarantine")
    for label, rows in (
        ("first", initial_rows + invalid_rows),
        ("late", late_rows),
        ("first", initial_rows + invalid_rows),
    ):
        update_history(make_df(spark, CHANGE_SCHEMA, rows), spec, *tables, label)
    assert bag(history.read()) == Counter(
        compute_expected_versions(initial_rows + late_rows)
    )
    assert bag(new_table("quarantine").read()) == Counter(invalid_rows)
    assert len(history.commits()) == 2
