"""Column profiling. Each profile uses a single scan, with partial aggregation before shuffling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    octet_length,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.functions import text
from loadbay.functions.columns import sketch_merge_salt, named
from loadbay.operators.frames import explode_records, create_literal_df, text_columns


def _unpivot_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.select(
        explode_records(
            {"column_name": name, "value": transform(named(name))}
            for name in text_columns(df)
        )
    )


def _histogram(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Count ``rows`` per transformed ``value``. Includes every string column, even if empty."""
    counts_df = (
        _unpivot_text_columns(df, transform)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    zero_counts = [(name, None, 0) for name in text_columns(df)]
    return counts_df.unionByName(
        create_literal_df(df.sparkSession, zero_counts, counts_df.schema)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def audit_nonprintable(df: DataFrame) -> DataFrame:
    """Count occurrences and affected rows per string column and non-printable code point."""
    nonprintable_chars = col("value")
    # Prepend each row's distinct characters to the full list so one explode feeds both counts.
    characters_df = (
        _unpivot_text_columns(df, text.nonprintable_characters)
        .filter(size(nonprintable_chars) > 0)
        .withColumn("different", array_distinct(nonprintable_chars))
        .withColumn("different_count", size("different"))
        .select(
            "column_name",
            "different_count",
            posexplode(concat("different", nonprintable_chars)),
        )
    )
    is_distinct_entry = col("pos") < col("different_count")
    return characters_df.groupBy("column_name", F.ascii("col").alias("code_point")).agg(
        count_if(~is_distinct_entry).alias("occurrences"),
        count_if(is_distinct_entry).alias("rows_affected"),
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Report each string column's maximum lengths and count values a plain export would corrupt."""
    value = col("value")
    return (
        _histogram(df, lambda column: column)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(value == "").alias("empty_rows"),
            _count_rows_where(value == "null").alias("null_text_rows"),
            _count_rows_where(text.is_padded(value)).alias("padded_rows"),
            _count_rows_where(value.contains("\n") | value.contains("\r")).alias(
                "multiline_rows"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_chars"),
            F.max(octet_length(value)).alias("max_bytes"),
        )
    )


def compute_text_widths(
    df: DataFrame, coverages: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute the ``coverages`` percentiles of UTF-8 byte length for each string column.

    Uses a histogram of lengths, which is mergeable like a quantile sketch but exact. It stays
    small because n bytes of text can have at most about sqrt(2n) distinct lengths.
    """
    width = col("value")
    cumulative_count = col("covered")
    value_count = col("value_count")
    window = Window.partitionBy("column_name")
    non_null_count = _count_rows_where(width.isNotNull())
    cumulative_df = _histogram(df, octet_length).withColumns(
        {
            "covered": non_null_count.over(window.orderBy(width)),
            "value_count": non_null_count.over(window),
        }
    )
    widths = [
        F.min(when(cumulative_count * 100 >= value_count * percentile, width))
        for percentile in coverages
    ]
    return (
        cumulative_df.groupBy("column_name", "value_count")
        .agg(array(*widths).alias("widths"))
        .select(
            "column_name",
            explode_records(
                {
                    "coverage_pct": percentile,
                    "value_count": value_count,
                    "width_bytes": col("widths")[index],
                }
                for index, percentile in enumerate(coverages)
            ),
        )
    )


def estimate_distinct(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact row and non-null counts and an approximate distinct count for each column.

    The HyperLogLog sketches have ``2 ** precision`` buckets; 14 gives a standard error of 0.8%.
    """
    partial_aggs = []
    final_aggs = []
    column_stats = []
    for index, name in enumerate(df.columns):
        value = named(name)
        non_null_col = f"filled_{index}"
        distinct_col = f"distinct_{index}"
        # Hash first to support all data types and count empty strings, which the sketch would skip.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)
        partial_aggs += [count(value).alias(non_null_col), sketch.alias(distinct_col)]
        final_aggs += [
            zeroifnull(F.sum(non_null_col)).alias(non_null_col),
            hll_sketch_estimate(hll_union_agg(distinct_col)).alias(distinct_col),
        ]
        column_stats.append(
            {
                "column_name": name,
                "row_count": col("row_count"),
                "filled_rows": col(non_null_col),
                "estimated_distinct": least(non_null_col, distinct_col),
            }
        )
    return (
        df.groupBy(sketch_merge_salt())
        .agg(count("*").alias("row_count"), *partial_aggs)
        .agg(zeroifnull(F.sum("row_count")).alias("row_count"), *final_aggs)
        .select(explode_records(column_stats))
    )
