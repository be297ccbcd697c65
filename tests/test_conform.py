"""Tests for casting and conforming to a target schema. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loadbay.functions.casts import cast_leniently, parse_strictly
from loadbay.operators.conform import cast_losses_by_column, conform, with_lost_columns
from loadbay.session import temporary_settings
from tests.support import collect_column, make_df, parse_schema, parse_utc, values

NUMBER_TYPES = ["tinyint", "smallint", "int", "bigint", "double", "decimal(10,2)"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "non-ansi"])
def any_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def converted(spark, source, target, input_values, **options):
    df = make_df(spark, f"value {source}", list(input_values))
    return collect_column(conform(df, parse_schema(f"value {target}"), **options))


def test_string_to_int_trims_whitespace_and_truncates_fraction(any_mode):
    valid = {
        "12.7": 12,
        "-3.5": -3,
        " +007\t": 7,
        ".5": 0,
        "5.": 5,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        "",
        ".",
        "1,200",
        "$5",
        "1e3",
        "2147483648",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    assert converted(any_mode, "string", "int", cases) == list(cases.values())


def test_string_to_decimal_rounds_and_accepts_scientific_notation(any_mode):
    valid = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        " 4.5e4 ": "45000",
        "1e-999999999": "0",
    }
    invalid = ["99999999.995", "1e999999999", "NaN", "1e", "tbd"]
    cases = {text: Decimal(number) for text, number in valid.items()} | dict.fromkeys(
        invalid
    )
    assert converted(any_mode, "string", "decimal(10,2)", cases) == list(cases.values())


def test_string_to_decimal_uses_magnitude_regardless_of_exponent_length(any_mode):
    zeros = "0" * 10_000
    cases = {
        f"1{zeros}e-10000": Decimal("1.00"),
        f"-0.{zeros}125e+010001": Decimal("-1.25"),
        f"12.344{'9' * 60}e0": Decimal("12.34"),
        f"0.00e{'9' * 400}": Decimal(0),
        f"5.e-{'9' * 400}": Decimal(0),
        f"1{zeros}e-9992": None,
    }
    assert converted(any_mode, "string", "decimal(10,2)", cases) == list(cases.values())


def test_numeric_overflow_returns_null_by_default(any_mode):
    assert converted(any_mode, "bigint", "int", [3_000_000_000, 7]) == [None, 7]
    assert converted(any_mode, "double", "int", [1e20, float("nan"), -7.9]) == [
        None,
        None,
        -7,
    ]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("bigint", ["3000000000", str(-(2**63)), "-129", "5", None]),
        ("double", ["NaN", "Infinity", "-1e20", "-37.9", "300.5", "3e9", None]),
        ("float", ["NaN", "1e20", "1.5"]),
        ("decimal(20,2)", ["12.75", "-3000000000.90"]),
        ("boolean", ["true", "false"]),
        ("date", ["2024-03-10"]),
    ],
)
def test_wrap_overflow_matches_non_ansi_cast(spark, source, texts):
    df = make_df(spark, "text string", texts).select(
        F.col("text").cast(source).alias("value")
    )
    value_col = F.col("value")
    source_type = df.schema["value"].dataType
    target_types = [DataType.fromDDL(name) for name in NUMBER_TYPES]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        expected = values(
            df.select([value_col.cast(dtype).cast("string") for dtype in target_types])
        )
    wrapped_cols = [
        cast_leniently(value_col, source_type, dtype, wrap_overflow=True)
        for dtype in target_types
    ]
    assert values(df.select([col.cast("string") for col in wrapped_cols])) == expected


def test_timestamp_boolean_casts_follow_non_ansi_semantics(any_mode):
    epoch = parse_utc("1970-01-01")
    after_epoch = parse_utc("1970-01-01 00:00:00.000001")
    assert converted(any_mode, "timestamp", "boolean", [epoch, after_epoch]) == [
        False,
        True,
    ]
    assert converted(any_mode, "boolean", "timestamp", [False, True]) == [
        epoch,
        after_epoch,
    ]


def test_timestamp_casts_default_to_utc_regardless_of_session_time_zone(any_mode):
    utc_ts = parse_utc("2024-03-10 02:30")
    midnight = parse_utc("2024-03-10")
    cases = {
        "2024-03-10 02:30:00": utc_ts,
        "2024-03-10T03:30:00+01:00": utc_ts,
        " 2024-03-10 ": midnight,
        "2024-02-30": None,
    }
    assert converted(any_mode, "string", "timestamp", cases) == list(cases.values())
    assert converted(any_mode, "date", "timestamp", [midnight.date()]) == [midnight]
    ntz_ts = datetime(2024, 3, 10, 2, 30)
    assert converted(any_mode, "timestamp_ntz", "timestamp", [ntz_ts]) == [utc_ts]
    assert converted(any_mode, "timestamp", "timestamp_ntz", [utc_ts]) == [ntz_ts]
    assert converted(any_mode, "timestamp", "date", [utc_ts]) == [utc_ts.date()]
    assert converted(any_mode, "timestamp", "string", [utc_ts]) == [
        "2024-03-10 02:30:00"
    ]


@pytest.mark.parametrize(
    ("type_name", "good", "expected", "bad"),
    [
        ("bigint", "+007", 7, ["7.0", " 7", "7\n", "9" * 19]),
        ("double", "-.5e1", -5.0, ["NaN", "1d", "1,5"]),
        ("boolean", "TRUE", True, ["yes", "1"]),
        ("date", "2024-02-29", date(2024, 2, 29), ["2023-02-29", "2024-2-9"]),
        (
            "timestamp",
            "2024-03-10T02:30:00.009Z",
            parse_utc("2024-03-10 02:30:00.009"),
            ["2024-03-10"],
        ),
    ],
)
def test_strict_parsing_accepts_only_exact_format(
    any_mode, type_name, good, expected, bad
):
    parsed_col = parse_strictly(F.col("text"), DataType.fromDDL(type_name))
    df = make_df(any_mode, "text string", [good, *bad])
    assert collect_column(df.select(parsed_col)) == [expected] + [None] * len(bad)


def test_columns_match_by_exact_name_unless_case_is_ignored(spark):
    df = make_df(spark, "extra int, `a.b` string, ID int", [(0, "2", 1)])
    target = parse_schema("id bigint, `a.b` int, missing array<date>")
    conformed_df = conform(df, target)
    assert conformed_df.schema == target
    assert (
        values(conformed_df)
        == values(conform(conformed_df, target))
        == [(None, 2, None)]
    )
    assert values(conform(df, target, ignore_case=True)) == [(1, 2, None)]


def test_conform_rejects_duplicate_source_column_names(spark):
    df = make_df(spark, "a int, b int", [(1, 2)]).toDF("id", "id")
    with pytest.raises(ValueError, match="2 columns named 'id'"):
        conform(df, parse_schema("id int"))


def test_cast_losses_are_reported_by_row_and_by_column(spark):
    df = make_df(spark, "a string, b bigint", [("x", 2**40), ("1.9", 2**40), (None, 1)])
    target = parse_schema("b int, a int, c date")
    assert collect_column(with_lost_columns(df, target).select("lost_columns")) == [
        "b, a",
        "b",
        None,
    ]
    assert values(cast_losses_by_column(df, target)) == [
        ("b", "bigint", "int", 3, 2),
        ("a", "string", "int", 2, 1),
        ("c", None, "date", 0, 0),
    ]


def test_identical_schemas_have_no_cast_losses(spark):
    df = make_df(spark, "a string", ["x"])
    assert values(with_lost_columns(df, df.schema)) == [("x", None)]


def test_nested_fields_match_by_name(any_mode):
    source = "array<struct<last: string, Age: string, first: string>>"
    target = "array<struct<first: string, last: string, age: int>>"
    people = [[("Smith", " 7.9", "Jo"), None]]
    for expected_age, ignore_case in ((None, False), (7, True)):
        assert converted(any_mode, source, target, people, ignore_case=ignore_case) == [
            [{"first": "Jo", "last": "Smith", "age": expected_age}, None]
        ]


def test_cast_losses_are_counted_inside_structs_arrays_and_maps(any_mode):
    source = "s struct<g: string, dropped: int>, a array<string>, m map<string, string>"
    target = parse_schema("s struct<g: int>, a array<int>, m map<int, int>")
    cases = [
        ((("1", 5), ["1", None], [("1", None)]), None),
        ((None, None, None), None),
        ((("tbd", 5), ["1", "x"], [("1", "x")]), "s, a, m"),
        (((None, 5), [], [("x", "1")]), "m"),
        (((None, 5), [], [("1", "1"), ("01", "2")]), "m"),
    ]
    df = make_df(any_mode, source, [row for row, _ in cases])
    losses_df = with_lost_columns(df, target).select("lost_columns")
    assert collect_column(losses_df) == [expected for _, expected in cases]
    assert collect_column(cast_losses_by_column(df, target).select("lost_rows")) == [
        1,
        1,
        3,
    ]
