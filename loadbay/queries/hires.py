"""Pre- and post-load data quality checks for the hires, and the reports built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loadbay.operators import hiring, keys
from loadbay.operators.deliveries import (
    summarize_delivery_quality,
    find_duplicate_files,
)
from loadbay.operators.records import (
    get_rejected_lines,
    skip_blank_lines,
    get_valid_records,
    validate_lines,
)
from loadbay.queries.datasets import HIRE_RECORD, create_empty_table, read_table
from loadbay.sources.csv_export import export_csv
from loadbay.workspace import materialize, new_temp_path


def _read_hr_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("hired_employees", "departments", "jobs")
    return [read_table(spark, data_dir, name) for name in table_names]


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid line counts and rejection reasons per office and file."""
    lines = read_table(spark, data_dir, "hire_lines")
    return summarize_delivery_quality(
        lines, HIRE_RECORD, key="id", by=("office", "file_name")
    )


def hires_repair_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired record or the remaining rejection reason for each rejected hire line.

    This shows what a load with ``repair=True`` would recover, and which lines an office must resend.
    """
    lines = skip_blank_lines(
        read_table(spark, data_dir, "hire_lines").select("line_id", "line")
    )
    rejected_df = get_rejected_lines(validate_lines(lines, HIRE_RECORD), HIRE_RECORD)
    rejected_df = rejected_df.withColumnRenamed("reason", "first_reason")
    revalidated_df = validate_lines(rejected_df, HIRE_RECORD, repair=True)
    reason = col("reason")
    record_columns = (
        when(reason.isNull(), col(name)).alias(name) for name in HIRE_RECORD.names
    )
    return revalidated_df.select(
        "line_id", "first_reason", *record_columns, reason.alias("remaining_reason")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a new name, each paired with its original.

    A load that tracks files by name would append their lines a second time.
    """
    return find_duplicate_files(read_table(spark, data_dir, "hire_lines"))


def hires_overwrite_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees that an overwrite with the incoming files would add, remove or change."""
    lines = read_table(spark, data_dir, "hire_lines")
    source_df = get_valid_records(validate_lines(lines, HIRE_RECORD))
    return keys.diff_by_key(
        read_table(spark, data_dir, "hired_employees"), source_df, "id"
    )


def hires_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that would violate a primary key on the loaded hires.

    Exact duplicates can simply be dropped. A ``conflicting`` id must be resolved manually.
    """
    return keys.find_duplicate_keys(
        read_table(spark, data_dir, "hired_employees"), "id"
    )


def hires_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department and job ids that hires reference but the lookup tables lack.

    The table has no foreign key constraints, so nothing else detects them after a load.
    """
    hires_df, departments_df, jobs_df = _read_hr_tables(spark, data_dir)
    orphans_df = keys.find_orphan_keys(
        hires_df, "id", {"department_id": departments_df, "job_id": jobs_df}
    )
    return orphans_df.withColumnRenamed("key_count", "employee_count")


def hires_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded hires as a table enriched with department and job names."""
    table = create_empty_table(spark, "hires_with_names")
    table.overwrite(
        hiring.with_department_and_job_names(*_read_hr_tables(spark, data_dir))
    )
    return table.read()


def hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarterly hires per department and job, and also export the report as one CSV file.

    Duplicate rows count once. The report has one row per year, department and job, regardless of
    the number of hires.
    """
    report_df = materialize(hiring.quarterly_hires(*_read_hr_tables(spark, data_dir)))
    path = export_csv(
        report_df, new_temp_path(spark, "exports"), "hires_by_quarter", single_file=True
    )
    print(f"exported to {path}")
    return report_df


def departments_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments that hired more people than the mean across departments, per year.

    The mean includes departments with no hires.
    """
    return hiring.departments_hiring_above_mean(
        read_table(spark, data_dir, "hired_employees"),
        read_table(spark, data_dir, "departments"),
    )
