"""A small HR dataset of edge-case rows. All names and malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import count, cycle

import pyarrow.parquet as pq

from loadbay.queries.datasets import DECLARED_SCHEMAS
from tests.support import make_arrow_table, parse_utc

STAFF_SCHEMA = """
    employee_id bigint, department_id bigint, full_name string, grade int, salary decimal(10,2),
    hired_at timestamp, updated_at timestamp, notes string, cost_center string, job_ts timestamp"""

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
UNASSIGNED = chr(0x378)
JULY = parse_utc("2024-07-01")
CUTOFF = parse_utc("2024-08-15")
SEPTEMBER = parse_utc("2024-09-01")
NOON = "2023-04-05T12:00:00Z"

_FILES = [
    (
        "valid.csv",
        "north",
        JULY,
        [
            f"1,Ann,{NOON},1,1",
            f"1,Ann,{NOON},1,1",
            f'002,"Bo, \\"B\\" \\\\",{NOON},+2,-1',
            '"3","","2024-03-10T02:30:00.009Z","",""',
            "4, padded\\ ,,,",
            f"9223372036854775807,null,{NOON},1,1",
            "12,Early,0001-01-01T00:00:00Z,1,1",
        ],
    ),
    (
        "broken.csv",
        "north",
        JULY,
        [
            "id,name,datetime,department_id,job_id",
            "",
            " \t\x00",
            ",,,,",
            '""',
            f"5;Semi;{NOON};1;1",
            f"5,Long,{NOON},1,1,",
            f'5,"Long, too",{NOON},1,1,x',
            '5,"Short"',
            f"7.0,A,{NOON},x,1",
            f" 7,A,{NOON},1,1",
            f"9223372036854775808,A,{NOON},1,1",
            f"\N{ARABIC-INDIC DIGIT SEVEN},A,{NOON},1,1",
            "7,A,2023-02-29T00:00:00Z,x,1",
            "7,A,2023-02-28T24:00:00Z,1,1",
            "7,A,2023-02-28T23:59:60Z,1,1",
            "7,A,2023-02-28,1,1",
            f"7,A,{NOON},1 ,x",
            f"7,A,{NOON},1,1e3",
            f'{BOM}7,"A",{NOON},1,1',
        ],
    ),
    (
        "spreadsheet.csv",
        "north",
        JULY,
        [
            f"30;Doe, J\\o;{NOON};1.0;",
            f'31,"Roe, \\"R\\"", {NOON}\t, 2 ,-3.00,,',
            '32,A,,,,""',
            "33.,A,,.0,1.05",
            " ;A;;;",
            '34.00 ;"A; B"; ; 2.0;;;""',
            "35.0,A;B,,,",
        ],
    ),
    ("correction.csv", "south", SEPTEMBER, [f"1,Ann B,{NOON},2,", "1,Ann C,,,"]),
    ("outdated.csv", "south", JULY, [f"1,Ann Z,{NOON},3,3", f"6,Same,{NOON},1,1"]),
    (
        "at cutoff=%20.csv",
        "south",
        CUTOFF,
        ["8,True,1.5,3000000000,1e3", "9,FALSE,2,4,.5"],
    ),
    ("two offices.csv", "east", SEPTEMBER, ["10,x,,,"]),
    ("two offices.csv", "west", JULY, ["010,y,,,"]),
    ("blank.csv", "east", SEPTEMBER, ["", "  "]),
    ("copy b.csv", "east", JULY, ["a", "a", "b", ""]),
    ("copy a.csv", "west", SEPTEMBER, ["", "b", "a", "a"]),
    ("copy c.csv", "west", JULY, ["a", "b", "a", ""]),
    ("no copy.csv", "west", JULY, ["a", "b", "b", ""]),
]
_line_ids = count(1)
_HIRE_LINES = [(0, "marked.csv", "north", JULY, f"{BOM}11,First in file,,,")] + [
    (next(_line_ids), name, office, landed_at, line)
    for name, office, landed_at, lines in _FILES
    for line in lines
]

_BOOKS = [
    [
        f"{BOM}a b",
        f"{BOM}a",
        BOM,
        f"{BOM} ",
        "a  b",
        " a",
        "a  ",
        "",
        "a\tb \t",
        "a\xa0",
    ],
    ["   ", " "],
    [
        "l k j i h g f e d c b a \N{GRINNING FACE} \N{REPLACEMENT CHARACTER}",
        "A a, a\xad",
    ],
    ["\N{GRINNING FACE} \N{REPLACEMENT CHARACTER}", "\x0c", " \x0c "],
]
_DOCUMENTS = [
    None,
    "",
    "\n",
    "\r\n",
    "\n\r",
    "a\n\n",
    "a \r\n b\rc\r",
    "  \n  ",
    "a\x85\n",
    "a",
]

_NUMBERS = [
    "12",
    "12.7",
    "-3.5",
    "+007",
    " 12 ",
    "\t1\r\n",
    "\x001",
    "\x7f1",
    ".5",
    "-.5",
    "5.",
    ".",
    "-",
    "",
    " ",
    None,
    "null",
    "1,200.00",
    "$5",
    "4.5e4",
    "1E-3",
    "1e",
    "0.005",
    "-0.005",
    "NaN",
    "2147483647.9",
    "2147483648",
    "99999999.994",
    "99999999.995",
    f"1{ZERO_WIDTH}",
    "1\n2",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "1e40",
    "9" * 50,
]
_TEXTS = [
    None,
    "",
    " ",
    "null",
    "NULL",
    "null ",
    f"nu{ZERO_WIDTH}ll",
    "\\N",
    "\\\\N",
    '""',
    "\\",
    '\\"',
    "a\r\nb\tc\r",
    "\n",
    ' a,"b" ',
    "\N{GRINNING FACE}e\N{COMBINING ACUTE ACCENT}\xa0",
    f"{BOM}\x00\x07\x7f\x85\xad{UNASSIGNED}\U000f0001\U000f0001",
    "#",
    "line\N{LINE SEPARATOR}",
]
_TIMES = [
    "1969-12-31 23:59:58.750",
    "1969-12-31 23:59:59.999999",
    "2024-01-01 00:00:00.999",
    None,
    "2024-03-10 02:30:00.500",
    "2024-11-03 05:30:00.250",
    "2024-11-03 06:30:00.250",
    "1500-01-01 00:00:00.100",
    "9999-12-31 23:59:59.999999",
]
_HOURS = [
    float("nan"),
    float("inf"),
    -float("inf"),
    1e20,
    -1e20,
    -37.9,
    0.1,
    5e-324,
    None,
]
_BADGES = [3_000_000_000, -(2**63), 2**63 - 1, 2**31, -1, None]


def _make_change_row(change_id, employee_id, updated_at, name):
    updated_at = updated_at and parse_utc(updated_at)
    return (
        change_id,
        employee_id,
        name,
        1,
        "1",
        "1",
        1,
        1.0,
        None,
        updated_at,
        None,
        None,
        "hr",
    )


_STAFF_EXTRACT = [
    (row_id, row_id, text, -row_id, raw_number, raw_number, badge, hours)
    + (
        time and parse_utc(time),
        time and parse_utc(time),
        time and datetime.fromisoformat(time),
        text,
        text,
    )
    for row_id, raw_number, text, time, hours, badge in zip(
        count(100),
        _NUMBERS,
        cycle(_TEXTS),
        cycle(_TIMES),
        cycle(_HOURS),
        cycle(_BADGES),
    )
] + [
    _make_change_row(1, 1, "2024-08-01 00:00:00.900", "later within the second"),
    _make_change_row(2, 1, "2024-08-01 00:00:00.100", "earlier within the second"),
    _make_change_row(3, 1, None, "no time"),
    _make_change_row(4, 2, "2024-07-01 00:00:00.900", "no later once cut"),
    _make_change_row(5, 3, "2024-08-01", "tie"),
    _make_change_row(6, 3, "2024-08-01", None),
    _make_change_row(6, 3, "2024-08-01", None),
    _make_change_row(7, 4, None, "no time on either side"),
    _make_change_row(8, None, "2024-08-01", "no employee"),
    (9, *[None] * 12),
]


def _make_schema_field_rows(table, load_id, **columns_by_side):
    """Build schema_fields rows from 'name:type:nullable:metadata' specs; trailing parts are optional."""
    rows = []
    for side, column_specs in columns_by_side.items():
        for field_no, spec in enumerate(column_specs, start=1):
            parts = spec.split(":")
            name, data_type, nullable, metadata = (
                parts + ["", "int", "yes", "{}"][len(parts) :]
            )
            rows.append(
                (
                    load_id,
                    table,
                    side,
                    field_no,
                    name,
                    data_type,
                    nullable == "yes",
                    metadata,
                )
            )
    return rows


ROWS = {
    "hire_lines": _HIRE_LINES,
    "lookup_lines": [
        (1, "jobs", "1,Clerk"),
        (9, "jobs", '+02,"Smith, Senior"'),
        (3, "jobs", "2,Outdated"),
        (4, "jobs", "3,"),
        (5, "jobs", " "),
        (6, "jobs", "4,Too,wide"),
        (7, "jobs", "77,New"),
        (8, "Jobs", "5,Other feed"),
        (10, "departments", "id,department"),
        (11, "departments", "1,Sales "),
        (12, "departments", ",No id"),
        (13, "departments", "2"),
        (14, "hired_employees", "1,Not a lookup"),
    ],
    "hired_employees": [
        (1, "Ann", parse_utc("2023-12-31 23:59:59.999999"), 1, 1),
        (1, "ann", parse_utc("2024-01-01"), 1, 1),
        (6, "Same", parse_utc("2023-04-05 12:00"), 1, 1),
        (20, 'a\r\n"b",\\', parse_utc("2023-04-01"), 1, 4),
        (20, 'a\r\n"b",\\', parse_utc("2023-04-01"), 1, 4),
        (21, " \t", parse_utc("1969-12-31 23:59:58.750999"), 99, None),
        (21, None, None, 99, 99),
        (22, "\x00 in\rside\xa0\n", parse_utc("2023-03-31 23:00"), 2, 99),
        (-23, "", parse_utc("2023-07-01"), None, 3),
        (None, "No id", parse_utc("2023-07-01"), 99, 1),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ],
    "jobs": [(1, "Clerk"), (2, "Smith"), (3, None), (4, "In\nuse"), (5, "Clerk")],
    "departments": [(1, "Sales"), (2, None), (3, "Unused"), (4, "")],
    "people": [
        ("007", (f"{BOM}Ada ", "", "Lane"), "F", 3000, 36),
        ("007", (f"{BOM}Ada ", "", "Lane"), "F", 3000, 36),
        (" 12.9\t", ("\tB\to\r", "\xa0", 'O"Neil,\nJr\\'), " M", -1, -1),
        ("", ("Cy", None, "Dean"), "", 2**31 - 1, 999),
        ("9" * 20, ("Di", "E", f"F{ZERO_WIDTH}"), "\x07", None, None),
        ("1e3", (None, None, None), None, 1, 1),
        (None, None, None, None, None),
    ],
    "book_lines": [
        (book_id, line_no, line)
        for book_id, lines in enumerate(_BOOKS, start=1)
        for line_no, line in enumerate(lines, start=1)
    ],
    "documents": list(enumerate(_DOCUMENTS)),
    "staff_extract": _STAFF_EXTRACT,
    "staff_target": [
        (1, 1, "One", 1, Decimal("1.00"), JULY, JULY, "old", "CC-1", JULY),
        (2, 2, "Two\t", 2, Decimal("2.00"), JULY, JULY, "null", "CC-2", None),
        (3, 3, "Three", 3, None, None, None, None, "CC-3", JULY),
        (4, *[None] * 9),
        (5, 5, "No change", 5, Decimal("-99999999.99"), JULY, SEPTEMBER, "", "", JULY),
    ],
    "staff_limits": [
        (1, "notes", 4, True),
        (2, "full_name", 4, False),
        (3, "grade", 1, False),
        (4, "job_ts", None, False),
        (5, "cost_center", 0, True),
        (6, "Salary", 0, False),
    ],
    "schema_fields": [
        *_make_schema_field_rows("same", 1, source=["a", "b"], target=["b", "a"]),
        *_make_schema_field_rows("same", 5, source=["a", "b:date"], target=["a", "b"]),
        *_make_schema_field_rows("same", 6, target=["a"]),
        *_make_schema_field_rows(
            "same", 9, source=["A", "b:date:no"], target=["A", "b:date"]
        ),
        *_make_schema_field_rows(
            "repeats", -3, source=["a", "b", "a:date", "c", "a"], target=["a", "z"]
        ),
        *_make_schema_field_rows(
            "repeats", 2**62, source=["a:date", "a"], target=["a", "a:date"]
        ),
        *_make_schema_field_rows("tie", 1, source=["x", "y"], target=["y", "a.b"]),
        *_make_schema_field_rows("empty name", 1, source=["a", ""], target=["a"]),
        *_make_schema_field_rows(
            "empty name", 2, source=["", "", "a:int:yes:{ }"], target=["a"]
        ),
        *_make_schema_field_rows(
            "swapped", 1, source=["a:int:no", "a:date"], target=["a:int", "a:date:no"]
        ),
        *_make_schema_field_rows(
            "numbers",
            1,
            source=["a", "b"],
            target=["a:decimal(12,2)", "b:decimal(11,2)"],
        ),
        *_make_schema_field_rows(
            "numbers",
            2,
            source=["a", "b:bigint"],
            target=["a:double", "b:double", "c:int:no"],
        ),
        *_make_schema_field_rows(
            "numbers",
            3,
            source=["a:decimal(9,0)", "b:decimal(10,0)"],
            target=["a", "b"],
        ),
        *_make_schema_field_rows("other side", 1, Source=["a"]),
    ],
    "run_events": [
        (2, 1, "second", "app_start", JULY, None, None),
        (1, 1, None, "app_start", JULY, None, (5, 5)),
        (3, 1, None, "task_end", SEPTEMBER, "success", (10, 7)),
        (3, 1, None, "task_end", SEPTEMBER, "success", (10, 7)),
        (3, 1, None, "task_end", SEPTEMBER, "success", (10, 7)),
        (4, 1, "stray", "task_end", JULY, "Success", (None, 2)),
        (3, 1, None, "task_end", SEPTEMBER, "success", (10, 7)),
        (5, 1, None, "task_end", JULY, None, None),
        (6, 1, None, "app_end", CUTOFF, None, None),
        (7, 1, None, "app_end", JULY, None, None),
        (8, 2, "only a start", "app_start", JULY, None, None),
        (9, 3, None, "TASK_END", JULY, "success", (1, 1)),
    ],
}


def write(output_dir, tables):
    for name, rows in tables.items():
        table = make_arrow_table(rows, DECLARED_SCHEMAS.get(name, STAFF_SCHEMA))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
