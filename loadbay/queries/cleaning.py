"""Jobs that clean and profile data before it is loaded into the database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, zeroifnull

from loadbay.operators import clean, profile
from loadbay.operators.frames import text_columns
from loadbay.queries.datasets import STAFF_DATABASE_KIND, read_table

_TIME_COLUMNS = ("hired_at", "updated_at", "last_badge_in")


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-printable characters from every string column of the staff extract.

    They make identical-looking values compare unequal, and break newline- and tab-delimited loads.
    """
    return clean.remove_nonprintable(read_table(spark, data_dir, "staff_extract"))


def clean_keep_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract's notes, keeping newlines and tabs, and count removed characters per row."""
    notes_length = zeroifnull(length("notes"))
    return (
        read_table(spark, data_dir, "staff_extract")
        .select("change_id", "notes", notes_length.alias("length_before"))
        .transform(clean.remove_nonprintable, keep="\n\t")
        .select(
            "change_id",
            "notes",
            (col("length_before") - notes_length).alias("removed_chars"),
        )
    )


def clean_nested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-printable characters from the person records, including nested name fields."""
    return clean.remove_nonprintable(read_table(spark, data_dir, "people"))


def null_string_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape the literal ``null`` in the extract's string columns so it is not loaded as NULL."""
    extract_df = read_table(spark, data_dir, "staff_extract")
    escaped_df = clean.escape_null_text(extract_df, STAFF_DATABASE_KIND)
    return escaped_df.select("change_id", *text_columns(extract_df))


def nonprintable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character that cleaning would remove from the extract, by column.

    Run this before cleaning to decide which characters to keep.
    """
    return profile.audit_nonprintable(read_table(spark, data_dir, "staff_extract"))


def truncate_millis_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the extract's time zone-aware timestamps as strings with second precision.

    Intended for databases that do not accept fractional seconds.
    """
    extract_df = read_table(spark, data_dir, "staff_extract")
    return clean.timestamps_to_text(extract_df.select("change_id", *_TIME_COLUMNS))


def truncate_millis_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor the extract's timestamps to whole seconds, preserving their types."""
    extract_df = read_table(spark, data_dir, "staff_extract")
    return clean.floor_timestamps(extract_df.select("change_id", *_TIME_COLUMNS))


def add_job_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a job timestamp to the extract and the staff table; only the extract lacks the column."""

    def get_job_timestamps(table_name: str) -> DataFrame:
        timestamped_df = clean.add_job_timestamp(
            read_table(spark, data_dir, table_name)
        )
        timestamp_column = clean.find_job_timestamp_column(timestamped_df)
        return timestamped_df.select(
            lit(table_name).alias("table_name"),
            "employee_id",
            lit(timestamp_column).alias("stamp_column"),
            col(timestamp_column).alias("job_ts"),
        )

    return reduce(
        DataFrame.unionByName,
        map(get_job_timestamps, ["staff_extract", "staff_target"]),
    )


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's string columns for widths and values a plain export would corrupt."""
    return profile.profile_text(read_table(spark, data_dir, "staff_extract"))


def approx_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90, p99 and maximum byte width of each string column in the extract."""
    return profile.compute_text_widths(read_table(spark, data_dir, "staff_extract"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the loaded hires.

    A column whose estimate is close to its ``row_count`` is a potential key.
    """
    return profile.estimate_distinct(read_table(spark, data_dir, "hired_employees"))
