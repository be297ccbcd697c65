"""What a load of related tables reads, stores and counts. All rows are made up."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from loadbay.plans.consistent_load import QUARANTINE, TableInput, load_atomically
from loadbay.session import temporary_settings, concurrent_writer_settings
from loadbay.sources.table_folder import FolderGroup
from tests.support import (
    bag,
    list_data_files,
    failing_once,
    make_df,
    parse_schema,
    stop,
)

LINES_SCHEMA = "line_id int, line string"
TABLE_NAMES = ["sites", "desks", QUARANTINE]
SITES = [(0, "1"), (1, "x")]
DESKS = [(0, "1,1"), (1, "1,1"), (2, "2,9")]


@pytest.fixture
def group(new_table):
    return FolderGroup(new_table("office"))


def make_office_inputs(spark, sites, desks, through=lambda df: df):
    return {
        "sites": TableInput(
            make_df(spark, LINES_SCHEMA, sites), parse_schema("id int not null")
        ),
        "desks": TableInput(
            through(make_df(spark, LINES_SCHEMA, desks)),
            parse_schema("id int not null, site_id int"),
            references={"site_id": "sites"},
        ),
    }


def report_counts(reports):
    return [
        (report.records_read, report.records_written, report.records_quarantined)
        for report in reports
    ]


def test_record_counts_require_no_extra_spark_action(spark, group, monkeypatch):
    for action in ("collect", "count"):
        monkeypatch.setattr(type(spark.range(0)), action, stop)
    assert report_counts(
        load_atomically(make_office_inputs(spark, SITES, DESKS), group)
    ) == [(2, 1, 1), (3, 1, 2)]


def test_only_quarantined_lines_are_written_twice(spark, group, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.extend(
            pq.read_metadata(file).num_rows for file in list_data_files(path)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    desks = [(i, f"{i},1") for i in range(100)]
    assert report_counts(
        load_atomically(make_office_inputs(spark, SITES, desks), group)
    ) == [
        (2, 1, 1),
        (100, 100, 0),
    ]
    assert sum(row_counts) == 101 + 2 * 1


def test_concurrent_writers_split_configured_row_group_size(spark):
    with temporary_settings(spark, {"parquet.block.size": "8000000"}):
        assert concurrent_writer_settings(spark)["parquet.block.size"] == "4000000"


def test_custom_table_group_receives_all_tables_in_dependency_order(spark):
    received = []

    def overwrite(tables):
        received.extend((name, bag(df)) for name, df in tables.items())

    load_atomically(
        make_office_inputs(spark, SITES, DESKS[1:]),
        SimpleNamespace(overwrite=overwrite),
    )
    assert received == [
        ("sites", {(1, 0): 1}),
        ("desks", {(1, 1, 1): 1}),
        (
            QUARANTINE,
            {("sites", 1, "invalid", "x"): 1, ("desks", 2, "unknown_site", "2,9"): 1},
        ),
    ]


def test_task_retries_do_not_duplicate_rows_or_counts(spark, group):
    reports = load_atomically(
        make_office_inputs(spark, SITES, DESKS, through=failing_once), group
    )
    assert report_counts(reports) == [(2, 1, 1), (3, 1, 2)]
    assert [df.count() for df in group.read(TABLE_NAMES)] == [1, 1, 3]


def test_handles_null_blank_and_duplicate_lines(spark, group):
    sites = [(0, "1"), (1, None), (2, '""'), (3, "2"), (3, "2")]
    desks = [
        (0, "1,1"),
        (0, "1,1"),
        (None, "2,1"),
        (1, "2,"),
        (2, ",1"),
        (3, None),
        (4, " "),
    ]
    assert report_counts(
        load_atomically(make_office_inputs(spark, sites, desks), group)
    ) == [(4, 3, 1), (5, 3, 2)]
    assert list(map(bag, group.read(TABLE_NAMES))) == [
        {(1, 0): 1, (2, 3): 2},
        {(1, 1, 0): 2, (2, None, 1): 1},
        {
            ("sites", 2, "invalid", '""'): 1,
            ("desks", None, "superseded", "2,1"): 1,
            ("desks", 2, "invalid", ",1"): 1,
        },
    ]


@pytest.mark.parametrize("desks", [[], DESKS], ids=["no lines", "all held back"])
def test_tables_are_emptied_when_no_records_load(spark, group, desks):
    load_atomically(make_office_inputs(spark, SITES, DESKS), group)
    reports = load_atomically(make_office_inputs(spark, [], desks), group)
    assert report_counts(reports) == [(0, 0, 0), (len(desks), 0, len(desks))]
    assert [(df.columns, df.count()) for df in group.read(TABLE_NAMES)] == [
        (["id", "line_id"], 0),
        (["id", "site_id", "line_id"], 0),
        (["table_name", "line_id", "outcome", "line"], len(desks)),
    ]
