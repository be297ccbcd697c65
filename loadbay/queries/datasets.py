"""The personnel dataset: one Parquet file or folder ``<name>.parquet`` per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.plans.csv_load import input_path
from loadbay.session import run_concurrently
from loadbay.sources.table_folder import TableFolder
from loadbay.sources.text_files import write_lines
from loadbay.workspace import new_temp_path

# staff_target is not declared here: it is a load target, so its schema is read from the table.
DECLARED_SCHEMAS = {
    # Raw lines from the offices' CSV files and from the lookup files.
    "hire_lines": """
        line_id bigint, file_name string, office string, landed_at timestamp_ltz, line string""",
    "lookup_lines": "line_id bigint, feed string, line string",
    # Database tables populated by earlier loads.
    "hired_employees": """
        id bigint, name string, datetime timestamp_ltz, department_id bigint, job_id bigint""",
    "jobs": "id bigint, job string",
    "departments": "id bigint, department string",
    # One row per saved change to a staff record.
    "staff_extract": """
        change_id bigint, employee_id bigint, full_name string, department_id bigint,
        grade string, salary string, badge_no bigint, weekly_hours double,
        hired_at timestamp_ltz, updated_at timestamp_ltz, last_badge_in timestamp_ntz,
        notes string, source_system string""",
    # Width limits and NOT NULL constraints that new staff_target rows must satisfy.
    "staff_limits": "column_id bigint, column_name string, max_bytes int, is_nullable boolean",
    "people": """
        id string, name struct<firstname: string, middlename: string, lastname: string>,
        gender string, salary int, age int""",
    # Plain text, as lines and as whole documents.
    "book_lines": "book_id bigint, line_no bigint, line string",
    "documents": "doc_id bigint, text string",
    # Schema history and run events recorded by earlier loads.
    "schema_fields": """
        load_id bigint, table_name string, side string, field_no int, column_name string,
        data_type string, is_nullable boolean, field_meta string""",
    "run_events": """
        event_id bigint, run_id bigint, app_name string, event_type string,
        event_at timestamp_ltz, outcome string,
        task_metrics struct<records_read: bigint, records_written: bigint>""",
}

# The schema of an incoming hire line. Only the id is required.
HIRE_RECORD = (
    StructType()
    .add("id", "long", nullable=False)
    .add("name", "string")
    .add("datetime", "timestamp")
    .add("department_id", "long")
    .add("job_id", "long")
)
# When lines share an id, the one that sorts last by these columns supersedes the others.
ARRIVAL_ORDER = ("landed_at", "line_id")
# The tables in a full load and their columns, in load order.
HR_LAYOUTS = {
    "hired_employees": HIRE_RECORD.names,
    "jobs": ["id", "job"],
    "departments": ["id", "department"],
}
STAFF_DATABASE_KIND = "netezza"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table, using its declared schema if it has one."""
    return spark.read.load(
        table_path(data_dir, name), "parquet", DECLARED_SCHEMAS.get(name)
    )


def staff_schema(spark: SparkSession, data_dir: str) -> StructType:
    """Return the schema of the staff target table."""
    return read_table(spark, data_dir, "staff_target").schema


def create_empty_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> TableFolder:
    """Create an empty table in a new temporary folder."""
    return TableFolder(
        spark, filesystem.join(new_temp_path(spark, "tables"), name), schema
    )


def stored_copy(spark: SparkSession, data_dir: str, name: str) -> TableFolder:
    """Create a copy of a dataset table that a job can safely modify."""
    table = create_empty_table(spark, name)
    table.overwrite(read_table(spark, data_dir, name))
    return table


def write_hr_inputs(spark: SparkSession, data_dir: str, input_folder: str) -> None:
    """Write the raw lines, unchanged, as one CSV input per table in :data:`HR_LAYOUTS`."""
    lookups_df = read_table(spark, data_dir, "lookup_lines")
    inputs = {
        "hired_employees": read_table(spark, data_dir, "hire_lines"),
        "jobs": lookups_df.filter(col("feed") == "jobs"),
        "departments": lookups_df.filter(col("feed") == "departments"),
    }
    write_tasks = (
        partial(write_lines, inputs[name], input_path(input_folder, name))
        for name in inputs
    )
    run_concurrently(spark, write_tasks)


def write_landing_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a table's lines, unchanged, to files in a new folder, and return its path."""
    folder = new_temp_path(spark, name)
    write_lines(read_table(spark, data_dir, name), folder)
    return folder
