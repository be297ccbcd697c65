"""Compare reports with manually calculated expected rows. All input data is synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

from loadbay.queries import cleaning, hires, history, people, staff
from tests import odd_tables
from tests.odd_tables import JULY, NOON, SEPTEMBER
from tests.support import bag, list_data_files, parse_utc

MARCH = parse_utc("2023-03-31 23:59")
APRIL = parse_utc("2023-04-05 12:00")
LATER = parse_utc("2024-07-01 00:01:30")
INPUT_TABLES = {
    "jobs": [(1, "Clerk")],
    "departments": [(1, "Sales"), (2, "Legal"), (3, "Idle")],
    "hired_employees": [
        (1, "Ann", APRIL, 1, 1),
        (2, "Bo", MARCH, 1, 1),
        (2, "Bo", MARCH, 1, 1),
        (3, "Cy", APRIL, 1, 9),
        (3, "Cyd", None, 8, 9),
        (4, "Di", APRIL, 2, None),
    ],
    "hire_lines": [
        (line_id, "a.csv", "north", JULY, line)
        for line_id, line in enumerate(
            [
                f"1,Ann,{NOON},1,1",
                "2,Bo,,1,1",
                "5,Ed,,,",
                "5,Ed,,,",
                " ",
                "6,cut",
                "x,Flo,,,",
            ]
        )
    ],
    "run_events": [
        (1, 1, "load", "app_start", JULY, None, None),
        (2, 1, None, "task_end", JULY, "success", (10, 7)),
        (2, 1, None, "task_end", JULY, "success", (10, 7)),
        (3, 1, None, "task_end", JULY, "failed", (4, 2)),
        (4, 1, None, "app_end", LATER, None, None),
        (5, 2, "load", "app_start", LATER, None, None),
    ],
    "staff_extract": [
        (
            1,
            1,
            " Zoë\t\t",
            7,
            "2",
            "tbd",
            1,
            1.0,
            None,
            SEPTEMBER,
            None,
            "a\nb",
            "null",
        ),
        (2, 2, "", 7, "3", "5", 1, 1.0, None, JULY, None, "\t", None),
    ],
    "staff_target": [
        (1, 7, "Zoe", None, Decimal(9), None, JULY, "ab", "CC", JULY),
        (2, 7, "Is newer", 1, None, None, SEPTEMBER, None, None, JULY),
    ],
    "people": [
        ("1", ("James ", "", "\tSmith"), "M", 3000, 30),
        ("2", ("Jo", None, "Lane"), "F", 1, 30),
    ],
}
EXPECTED_ROWS = {
    hires.hires_by_quarter: [
        (2023, 1, 1, "Sales", "Clerk", 1, 1, 0, 0),
        (2023, 1, 9, "Sales", None, 0, 1, 0, 0),
        (2023, 2, None, "Legal", None, 0, 1, 0, 0),
    ],
    hires.departments_above_mean: [(2023, 1, "Sales", 3, 4 / 3)],
    hires.hires_duplicate_ids: [(2, 2, 1, False), (3, 2, 2, True)],
    hires.hires_orphan_keys: [("department_id", 8, 1, 1), ("job_id", 9, 2, 1)],
    hires.hires_overwrite_preview: [
        (2, "changed", 2, 1),
        (3, "removed", 2, 0),
        (4, "removed", 1, 0),
        (5, "added", 0, 2),
    ],
    hires.delivery_quality_report: [("north", "a.csv", 7, 1, 1, 1, 4, 3, 1)],
    history.run_record_totals: [
        (1, "load", JULY, LATER, 2, 14, 9, 7),
        (2, "load", LATER, None, 0, 0, 0, 0),
    ],
    history.run_daily_health: [("load", JULY.date(), 2, 1, 1, 7, 2, 90)],
    staff.staff_upsert_preview: [
        ("department_id", 1, 0, 0, 0),
        ("full_name", 0, 0, 1, 0),
        ("grade", 0, 1, 0, 0),
        ("salary", 0, 0, 0, 1),
        ("hired_at", 1, 0, 0, 0),
        ("updated_at", 0, 0, 1, 0),
        ("notes", 1, 0, 0, 0),
        ("cost_center", 1, 0, 0, 0),
    ],
    cleaning.nonprintable_audit: [
        ("full_name", 9, 2, 1),
        ("notes", 10, 1, 1),
        ("notes", 9, 1, 1),
    ],
    cleaning.text_column_profile: [
        ("full_name", 2, 0, 1, 0, 1, 0, 2, 6, 7),
        ("grade", 2, 0, 0, 0, 0, 0, 2, 1, 1),
        ("salary", 2, 0, 0, 0, 0, 0, 2, 3, 3),
        ("notes", 2, 0, 0, 0, 1, 1, 2, 3, 3),
        ("source_system", 2, 1, 0, 1, 0, 0, 1, 4, 4),
    ],
    people.people_name_lines: [("1", "James  Smith, 3000"), ("2", None)],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("small"), INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, small_dir, query):
    assert bag(query(spark, small_dir)) == Counter(EXPECTED_ROWS[query])


def test_quarterly_report_is_exported_as_single_file_without_header(
    many_tasks, small_dir, capsys
):
    hires.hires_by_quarter(many_tasks, small_dir)
    [file] = list_data_files(
        capsys.readouterr().out.removeprefix("exported to ").strip()
    )
    assert sorted(file.read_text().splitlines()) == [
        "2023,1,1,Sales,Clerk,1,1,0,0",
        "2023,1,9,Sales,,0,1,0,0",
        "2023,2,,Legal,,0,1,0,0",
    ]
