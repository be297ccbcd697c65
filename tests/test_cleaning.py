"""Cleaning text, cutting times and stamping rows. The damaged texts are made up for the tests."""

import sys
import unicodedata
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from loadbay.operators import clean
from loadbay.queries.cleaning import add_job_ts
from tests.odd_tables import BOM, UNASSIGNED, ZERO_WIDTH
from tests.support import bag, collect_column, make_df, parse_utc, values


def test_remove_nonprintable_removes_exactly_unicode_category_c(spark):
    # Limit to Unicode 3.2, since the JVM may not recognize characters assigned later.
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Cs")
    ]
    text = "".join(assigned_chars) + UNASSIGNED
    printable = "".join(char for char in text if unicodedata.category(char)[0] != "C")
    assert collect_column(
        clean.remove_nonprintable(make_df(spark, "text string", [text]))
    ) == [printable]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("", "ab c]^"),
        ("\n\t", "a\nb\t c]^"),
        (f"]^-\\{ZERO_WIDTH}", f"ab c{ZERO_WIDTH}]^"),
    ],
)
def test_remove_nonprintable_keeps_allowlisted_characters(spark, keep, expected):
    df = make_df(spark, "text string", [f"a\r\nb\t c{ZERO_WIDTH}]^", BOM, None])
    assert collect_column(clean.remove_nonprintable(df, keep)) == [expected, "", None]


def test_remove_nonprintable_cleans_nested_strings(spark):
    df = make_df(
        spark,
        "record struct<tags: array<string>, n: int>, labels map<string, struct<text: string>>",
        [((["a\x00", None], 1), {"k\t": ("\x07v",)}), ((None, None), None), (None, {})],
    )
    assert values(clean.remove_nonprintable(df)) == [
        ({"tags": ["a", None], "n": 1}, [("k\t", {"text": "v"})]),
        ({"tags": None, "n": None}, None),
        (None, []),
    ]


def test_remove_nonprintable_preserves_special_column_names_and_metadata(spark):
    df = make_df(
        spark, "a string, b string, c string, d int", [("\t1", "\t2", "\t3", 4)]
    )
    df = df.withMetadata("a", {"comment": "kept"}).toDF("a.b", "x", "X", "`")
    cleaned_df = clean.remove_nonprintable(df)
    assert cleaned_df.schema == df.schema
    assert values(cleaned_df) == [("1", "2", "3", 4)]


@pytest.mark.parametrize(
    ("kind", "guarded"), [("netezza", "null "), ("Netezza", "null"), (None, "null")]
)
def test_clean_text_pads_literal_null_string_only_for_netezza(spark, kind, guarded):
    df = make_df(spark, "text string", ["null", "nu\tll", "NULL", "null ", "", None])
    cleaned_df = clean.clean_text(df, kind)
    assert collect_column(cleaned_df) == [guarded, guarded, "NULL", "null ", "", None]
    assert collect_column(clean.clean_text(cleaned_df, kind)) == collect_column(
        cleaned_df
    )


@pytest.mark.parametrize(
    ("time", "toward_1970", "floored"),
    [
        ("2024-01-01 00:00:00.999", "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
        ("1969-12-31 23:59:58.750", "1969-12-31 23:59:59", "1969-12-31 23:59:58"),
        # These fall in the session time zone's DST gap and DST overlap, respectively.
        ("2024-03-10 02:30:00.500", "2024-03-10 02:30:00", "2024-03-10 02:30:00"),
        ("2024-11-03 01:30:00.500", "2024-11-03 01:30:00", "2024-11-03 01:30:00"),
    ],
)
def test_drops_fractional_seconds(spark, time, toward_1970, floored):
    parse_ntz = datetime.fromisoformat
    df = make_df(
        spark, "a timestamp, b timestamp_ntz", [(parse_utc(time), parse_ntz(time))]
    )
    assert values(clean.timestamps_to_text(df)) == [(toward_1970, parse_ntz(time))]
    assert values(clean.timestamps_to_text(df, include_wall_clocks=True)) == [
        (toward_1970,) * 2
    ]
    assert values(clean.truncate_ltz_timestamps(df)) == [
        (parse_utc(toward_1970), parse_ntz(time))
    ]
    assert values(clean.floor_timestamps(df)) == [
        (parse_utc(floored), parse_ntz(floored))
    ]


def test_add_job_timestamp_detects_existing_column_case_insensitively(spark):
    df = make_df(spark, "Job_Ts timestamp, id int", [(None, 1)])
    assert clean.add_job_timestamp(df) is df
    assert clean.add_job_timestamp(df.select("id")).columns == ["id", "JOB_TS"]


def test_add_job_ts_assigns_single_timestamp_and_preserves_existing_values(
    spark, odd_dir
):
    start_time = datetime.now(timezone.utc)
    result_df = add_job_ts(spark, odd_dir)
    is_extract = col("table_name") == "staff_extract"
    [job_ts] = set(collect_column(result_df.filter(is_extract).select("job_ts")))
    assert start_time <= job_ts <= datetime.now(timezone.utc)
    target_df = spark.read.parquet(f"{odd_dir}/staff_target.parquet").select(
        "employee_id", "job_ts"
    )
    assert bag(result_df.filter(~is_extract).select(target_df.columns)) == bag(
        target_df
    )
