"""Jobs that read incoming CSV files and export tables as CSV."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from loadbay.functions.text import is_blank
from loadbay.operators.inference import guess_types, infer_types
from loadbay.operators.nested import flat_schema, flatten, nest_columns
from loadbay.operators.reconcile import reconcile
from loadbay.operators.records import positional_names, split_lines, parse_text_records
from loadbay.queries.datasets import (
    HIRE_RECORD,
    HR_LAYOUTS,
    write_landing_files,
    read_table,
    table_path,
)
from loadbay.sources.csv_export import export_csv, read_export
from loadbay.sources.csv_input import read_raw, read_typed
from loadbay.sources.sampling import sample_files
from loadbay.workspace import new_temp_path

_SAMPLE_FRACTION = 0.1


def csv_read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hire files with every field as a string, using positional column names.

    Nothing is cast, so this shows the raw input, including leading zeros and headers.
    """
    return read_raw(
        spark, write_landing_files(spark, data_dir, "hire_lines"), len(HIRE_RECORD)
    )


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hire files with their declared schema, setting unparseable fields to null."""
    return read_typed(
        spark, write_landing_files(spark, data_dir, "hire_lines"), HIRE_RECORD
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per input file, to find files that would cause schema drift."""
    lines = read_table(spark, data_dir, "hire_lines")
    line = col("line")
    column_names = HIRE_RECORD.names
    # Set blank lines to null rather than dropping them, so that an all-blank file is still listed.
    lines = lines.withColumn("line", when(~is_blank(line), line))
    fields_df = split_lines(lines, len(column_names)).select(
        "file_name", *positional_names(len(column_names))
    )
    return infer_types(
        fields_df.toDF("file_name", *column_names), column_names, by=["file_name"]
    )


def csv_infer_types_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types to declare for the hire files from a 10% sample of their lines.

    When the input spans many files, most lines are never read. Inference tolerates the few bad lines
    that a validated load would quarantine; ``fit_share`` is the share of values matching the type.
    """
    read_files = spark.read.format("parquet").schema("line string").load
    lines = sample_files(
        spark, table_path(data_dir, "hire_lines"), read_files, _SAMPLE_FRACTION
    )
    return guess_types(parse_text_records(lines, HIRE_RECORD.names))


def csv_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded hires as plain CSV, and read the records back as strings."""
    hires_df = read_table(spark, data_dir, "hired_employees")
    path = export_csv(hires_df, new_temp_path(spark, "exports"), "hires")
    print(f"exported to {path}")
    string_schema = ", ".join(
        f"{name} string" for name in positional_names(len(hires_df.columns))
    )
    return read_export(spark, path, string_schema)


def csv_export_no_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three tables under the same name, and count the records in each export.

    The second and third are ``renamed`` because of the name collision, so nothing is overwritten.
    """
    folder = new_temp_path(spark, "exports")
    summaries = []
    for export_no, table_name in enumerate(HR_LAYOUTS, start=1):
        df = read_table(spark, data_dir, table_name)
        path = export_csv(
            df, folder, "report", single_file=table_name in ("jobs", "departments")
        )
        print(f"exported {table_name} to {path}")
        folder_name = path.rpartition("/")[2]
        summaries.append(
            read_export(spark, path, df.schema).select(
                lit(export_no).alias("export_no"),
                lit(table_name).alias("table_name"),
                lit(folder_name).alias("folder_name"),
                lit(folder_name != "report.csv").alias("renamed"),
                count("*").alias("record_count"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def csv_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded hires as plain CSV, and reconcile each column against the source.

    A plain export trims strings and drops microseconds. This shows whether a table is affected.
    """
    hires_df = read_table(spark, data_dir, "hired_employees")
    path = export_csv(hires_df, new_temp_path(spark, "exports"), "hires")
    return reconcile(hires_df, read_export(spark, path, hires_df.schema))


def csv_roundtrip_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staff extract as lossless CSV and read it back with every value unchanged."""
    extract_df = read_table(spark, data_dir, "staff_extract")
    path = export_csv(
        extract_df, new_temp_path(spark, "exports"), "staff_extract", lossless=True
    )
    return read_export(spark, path, extract_df.schema, lossless=True)


def people_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the person records, round-trip them through plain CSV, and restore their nesting."""
    people_df = read_table(spark, data_dir, "people").select(
        "name", "id", "gender", "salary"
    )
    path = export_csv(flatten(people_df), new_temp_path(spark, "exports"), "people")
    return nest_columns(
        read_export(spark, path, flat_schema(people_df.schema)), people_df.schema
    )
