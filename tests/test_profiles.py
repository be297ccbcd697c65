"""Tests for column profiling and duplicate file detection."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadbay.operators import deliveries
from loadbay.operators.profile import estimate_distinct, compute_text_widths
from loadbay.queries.cleaning import approx_distinct_profile
from loadbay.queries.datasets import read_table
from loadbay.queries.hires import resent_files
from loadbay.queries.hires_sql import DUPLICATE_FILES
from tests.support import assert_equals_sql, collect_column, make_df, values


def assert_close_to_exact(estimates, df):
    assert [column_name for column_name, *_ in estimates] == df.columns
    for column_name, row_count, non_null_count, approx_distinct in estimates:
        column_values = collect_column(df.select(column_name))
        non_null_values = [value for value in column_values if value is not None]
        exact_distinct = len(set(non_null_values))
        assert (row_count, non_null_count) == (len(column_values), len(non_null_values))
        assert abs(approx_distinct - exact_distinct) <= 0.03 * exact_distinct


def test_approx_distinct_counts_for_hires_are_within_tolerance(spark, data_dir):
    hires_df = read_table(spark, data_dir, "hired_employees")
    assert_close_to_exact(values(approx_distinct_profile(spark, data_dir)), hires_df)


def test_sketches_merge_across_partitions_without_losing_accuracy(spark):
    df = spark.range(0, 200_000, 1, 24).selectExpr(
        "id",
        "timestamp_micros(id % 70000) AS time",
        "'' AS empty",
        "NULL::string AS nothing",
    )
    assert_close_to_exact(values(estimate_distinct(df)), df)


def test_widths_are_in_bytes_and_ignore_nulls(spark):
    df = make_df(
        spark, "text string", ["", "a", "\N{EURO SIGN}", "\N{GRINNING FACE}" * 2, None]
    )
    assert values(compute_text_widths(df, coverages=(25, 75, 76))) == [
        ("text", 25, 4, 0),
        ("text", 75, 4, 3),
        ("text", 76, 4, 8),
    ]


def test_checksum_collisions_are_not_reported_as_duplicate_files(
    spark, odd_dir, monkeypatch
):
    original_checksum = deliveries._checksum
    seeds = []

    def collide_on_first_seed(seed):
        seeds.append(seed)
        return original_checksum(seed) if seed else F.max(lit(0))

    monkeypatch.setattr(deliveries, "_checksum", collide_on_first_seed)
    assert_equals_sql(resent_files(spark, odd_dir), DUPLICATE_FILES, odd_dir)
    assert seeds == [0, 1]
