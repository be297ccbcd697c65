"""Reports on the loaded hiring data. Years and quarters are in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, year

from loadbay.functions.times import to_utc_date
from loadbay.operators.keys import join_lookup


def with_department_and_job_names(
    df: DataFrame, departments_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Add ``department`` and ``job``, which are null where the id is null or unmatched."""
    return join_lookup(
        join_lookup(df, departments_df, "department_id"), jobs_df, "job_id"
    )


def _get_distinct_dated_hires(hires_df: DataFrame) -> DataFrame:
    """Drop undated hires and exact duplicates, then add ``hire_year`` and ``quarter``."""
    hire_date = to_utc_date(col("datetime"))
    return (
        hires_df.filter(col("datetime").isNotNull())
        .distinct()
        .withColumns({"hire_year": year(hire_date), "quarter": F.quarter(hire_date)})
    )


def quarterly_hires(
    hires_df: DataFrame, departments_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Count hires by year, department and job, with quarters pivoted into ``q1`` to ``q4``."""
    keys = ("hire_year", "department_id", "job_id")
    quarter_counts = {
        f"q{quarter}": count_if(col("quarter") == quarter) for quarter in (1, 2, 3, 4)
    }
    counts_df = (
        _get_distinct_dated_hires(hires_df)
        .groupBy(*keys)
        .agg(*(count.alias(name) for name, count in quarter_counts.items()))
    )
    return with_department_and_job_names(counts_df, departments_df, jobs_df).select(
        *keys, "department", "job", *quarter_counts
    )


def departments_hiring_above_mean(
    hires_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Return the known departments whose yearly hires exceed the mean across all departments."""
    counts_df = (
        _get_distinct_dated_hires(hires_df)
        .groupBy("hire_year", "department_id")
        .agg(F.count("*").alias("hires"))
    )
    # Each window partition holds one row per department, not one per hire.
    year_total = F.sum("hires").over(Window.partitionBy("hire_year"))
    department_count = departments_df.agg(F.count("*")).scalar()
    return (
        join_lookup(counts_df, departments_df, "department_id", "inner")
        .withColumn("mean_hires", year_total / department_count)
        .filter(col("hires") > col("mean_hires"))
        .select("hire_year", "department_id", "department", "hires", "mean_hires")
    )
