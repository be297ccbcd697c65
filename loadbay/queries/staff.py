"""Conform incoming data to the staff table's schema and load it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from loadbay.functions.text import full_name
from loadbay.operators.changes import summarize_value_changes
from loadbay.operators.conform import cast_losses_by_column, conform, with_lost_columns
from loadbay.operators.limits import parse_column_limits, with_limit_violations
from loadbay.operators.schema_gate import require_same_schema
from loadbay.plans.extract_load import (
    conform_and_load,
    load_within_limits,
    prepare_and_load,
)
from loadbay.plans.history_load import HistorySpec, update_history
from loadbay.plans.merge import extract_changes, merge_extract
from loadbay.plans.run_log import RunLog
from loadbay.queries.datasets import (
    STAFF_DATABASE_KIND,
    create_empty_table,
    read_table,
    staff_schema,
    stored_copy,
)
from loadbay.sources.warehouse import Warehouse
from loadbay.workspace import new_temp_path

# Ordering columns for an employee's changes; greater values are more recent.
_CHANGE_ORDER = ("updated_at", "change_id")
_TRACKED_CHANGE_SCHEMA = """
    employee_id bigint, updated_at timestamp_ltz, change_id bigint,
    department_id bigint, grade int, salary decimal(10,2)"""
_NARROW_TARGET = (
    StructType()
    .add("change_id", "long")
    .add("badge_no", "integer")
    .add("weekly_hours", "integer")
    .add("department_id", "string")
    .add("hired_at", "date")
)


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the extract to the staff table's exact columns, column order and types.

    Unparseable grades and salaries become null; :func:`cast_loss_report` counts them.
    """
    return conform(
        read_table(spark, data_dir, "staff_extract"), staff_schema(spark, data_dir)
    )


def conform_narrow_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the extract to narrower types, matching the overflow behavior of earlier lenient loads.

    Badge numbers wrap around and weekly hours are clamped to the integer range, so that new rows
    stay comparable with existing ones.
    """
    return conform(
        read_table(spark, data_dir, "staff_extract"), _NARROW_TARGET, wrap_overflow=True
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per staff table column, the extract values that conforming would cast to null."""
    extract = read_table(spark, data_dir, "staff_extract")
    return cast_losses_by_column(extract, staff_schema(spark, data_dir))


def conform_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, quarantine rows with failed casts, and report each row's outcome.

    Quarantined rows keep their raw values so that they can be corrected manually.
    """
    extract = read_table(spark, data_dir, "staff_extract")
    target = staff_schema(spark, data_dir)
    staff = create_empty_table(spark, "staff", target)
    quarantine = create_empty_table(spark, "quarantine")
    print(conform_and_load(extract, staff, quarantine))
    validated = with_lost_columns(extract, target).withColumn(
        "quarantined", col("lost_columns").isNotNull()
    )
    output_cols = (
        "change_id",
        "employee_id",
        "grade",
        "salary",
        "quarantined",
        "lost_columns",
    )
    return _cast_to_target_types(validated.select(*output_cols), target)


def conform_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, quarantining and flagging rows that violate length or NOT NULL constraints.

    Strings are never truncated. A single violating row would otherwise fail a whole database load.
    """
    extract = read_table(spark, data_dir, "staff_extract")
    target = staff_schema(spark, data_dir)
    limits = parse_column_limits(read_table(spark, data_dir, "staff_limits"), target)
    staff = create_empty_table(spark, "staff", target)
    quarantine = create_empty_table(spark, "quarantine")
    print(load_within_limits(extract, limits, staff, quarantine))
    error_cols = ("too_long_columns", "missing_columns")
    validated = with_limit_violations(extract, target, limits)
    output_cols = (
        "change_id",
        "employee_id",
        "full_name",
        "grade",
        "salary",
        "notes",
        *error_cols,
    )
    result = _cast_to_target_types(validated.select(*output_cols), target)
    return result.withColumn("quarantined", coalesce(*error_cols).isNotNull())


def _cast_to_target_types(rows: DataFrame, target: StructType) -> DataFrame:
    fields = [
        target[field.name] if field.name in target.names else field
        for field in rows.schema
    ]
    return conform(rows, StructType(fields))


def conform_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded hires and the nested person records into one table with the staff schema.

    Each source maps only the columns it has; conforming adds the missing ones. ``origin``
    identifies the source of each row.
    """
    target = staff_schema(spark, data_dir)
    name_parts = (col("name")[part] for part in ("firstname", "middlename", "lastname"))
    hires = read_table(spark, data_dir, "hired_employees").toDF(
        "employee_id", "full_name", "hired_at", "department_id", "job_id"
    )
    people = read_table(spark, data_dir, "people").select(
        col("id").alias("employee_id"),
        full_name(*name_parts).alias("full_name"),
        "salary",
    )

    def conform_source(source: DataFrame, origin: str) -> DataFrame:
        conformed = conform(source, target)
        require_same_schema(conformed.schema, target)
        return conformed.withColumn("origin", lit(origin))

    table = create_empty_table(spark, "all_staff")
    table.overwrite(
        conform_source(hires, "hired_employees").unionByName(
            conform_source(people, "people")
        )
    )
    return table.read()


def staff_prepare_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, truncate, conform, timestamp and validate the extract; overwrite a staff table copy.

    This end-to-end pipeline writes to the configured SQL database, or to a table folder if there is
    none. Every change becomes a row, and all rows share the same ``job_ts``.
    """
    target = Warehouse(spark, new_temp_path(spark, "tables")).table("staff_copy")
    target.overwrite(read_table(spark, data_dir, "staff_target"))
    extract = read_table(spark, data_dir, "staff_extract")
    print(prepare_and_load(extract, target, STAFF_DATABASE_KIND))
    return target.read()


def staff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each employee's latest change into a copy of the staff table, skipping stale changes.

    Changes can arrive months late and must not overwrite newer data. Return the merged table, in
    which ``merge_action`` marks each row as ``inserted``, ``updated`` or ``kept``.
    """
    return merge_extract(
        read_table(spark, data_dir, "staff_extract"),
        stored_copy(spark, data_dir, "staff_target"),
        create_empty_table(spark, "quarantine"),
        key="employee_id",
        order=_CHANGE_ORDER,
        label="extract",
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract in three batches and reconcile the record counts from the run log.

    Each record is quarantined, inserted, updated, or ignored because a newer one exists. Target and
    quarantine row counts are taken after each merge.
    """
    staff = stored_copy(spark, data_dir, "staff_target")
    quarantine = create_empty_table(spark, "quarantine")
    log = RunLog(spark, new_temp_path(spark, "log"))
    for label, batch in _split_by_source_system(
        read_table(spark, data_dir, "staff_extract")
    ).items():
        merge_extract(
            batch, staff, quarantine, "employee_id", _CHANGE_ORDER, label, log
        )
    return log.read().selectExpr(
        "int(label) AS delivery_no",
        "records_read",
        "records_quarantined",
        "records_inserted",
        "records_updated",
        "records_read - records_quarantined - records_written AS records_ignored",
        "records_written",
        "target_rows",
        "quarantine_rows",
        "started_at",
        "ended_at",
    )


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each employee's department, grade and salary.

    The extract is applied one source system at a time, so many changes arrive late and must correct
    existing versions.
    """
    extract = read_table(spark, data_dir, "staff_extract")
    spec = HistorySpec(
        StructType.fromDDL(_TRACKED_CHANGE_SCHEMA), "employee_id", *_CHANGE_ORDER
    )
    schema = spec.versions(conform(extract, spec.schema)).schema
    history = create_empty_table(spark, "history", schema)
    changes = create_empty_table(spark, "changes")
    quarantine = create_empty_table(spark, "quarantine")
    for label, batch in _split_by_source_system(extract).items():
        update_history(batch, spec, history, changes, quarantine, label)
    return history.read()


def _split_by_source_system(extract: DataFrame) -> dict[str, DataFrame]:
    """Split the extract into batches by source system: payroll (1), portal (2) and others (3)."""
    system = col("source_system")
    label_expr = (
        when(system == "payroll", "1").when(system == "portal", "2").otherwise("3")
    )
    return {label: extract.filter(label_expr == label) for label in "123"}


def staff_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the target values that the upsert would fill, replace or set to null.

    An update replaces the whole row, so an unparseable salary overwrites a valid one with null.
    This dry run reveals such data loss before the merge.
    """
    extract = read_table(spark, data_dir, "staff_extract")
    staff = read_table(spark, data_dir, "staff_target")
    changes = extract_changes(extract, staff, key="employee_id", order=_CHANGE_ORDER)
    return summarize_value_changes(changes.drop("job_ts"), staff, key="employee_id")
