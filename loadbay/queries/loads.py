"""Load and merge the incoming hire, job and department files."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.operators.conform import conform
from loadbay.operators.frames import create_literal_df
from loadbay.operators.records import validate_lines
from loadbay.plans.consistent_load import (
    LOADED,
    QUARANTINE,
    TableInput,
    load_atomically,
)
from loadbay.plans.csv_load import (
    LoadStatus,
    load_complete_records,
    load_resumably,
    load_with_inferred_types,
)
from loadbay.plans.incremental_load import LEDGER_SCHEMA, append_new_files
from loadbay.plans.merge import merge_lines, merge_lookup
from loadbay.plans.metrics import LOAD_REPORT_SCHEMA, format_job_summary
from loadbay.plans.validated_load import load_validated, retry_quarantine
from loadbay.queries.datasets import (
    ARRIVAL_ORDER,
    HIRE_RECORD,
    HR_LAYOUTS,
    write_hr_inputs,
    create_empty_table,
    read_table,
    stored_copy,
)
from loadbay.session import run_concurrently
from loadbay.sources.table_folder import FolderGroup, TableFolder
from loadbay.sources.warehouse import Warehouse
from loadbay.workspace import new_temp_path, scratch_folder

_FIRST_RUN_AT = datetime(2024, 8, 15, tzinfo=timezone.utc)
_LISTING_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("table_name", "id", "label", "datetime", "department_id", "job_id")
    ]
)


def load_hr_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three HR tables from CSV with inferred types and return their rows as strings.

    This full load rejects nothing, so a single stray header line makes its columns infer as
    strings. Tables are written to the configured SQL database, or to table folders if there is
    none. In the result, ``label`` is the name of the employee, job or department.
    """
    warehouse = Warehouse(spark, new_temp_path(spark, "tables"))
    targets = {name: warehouse.table(name) for name in HR_LAYOUTS}
    with scratch_folder(spark, "delivery") as input_folder:
        write_hr_inputs(spark, data_dir, input_folder)
        print(
            format_job_summary(
                load_with_inferred_types(spark, input_folder, HR_LAYOUTS, targets)
            )
        )

    def read_as_strings(name: str) -> DataFrame:
        df = targets[name].read().withColumnRenamed(HR_LAYOUTS[name][1], "label")
        return conform(df.withColumn("table_name", lit(name)), _LISTING_SCHEMA)

    return reduce(DataFrame.unionByName, map(read_as_strings, HR_LAYOUTS))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three inputs as strings and report record counts and start and end times per table.

    Records with the wrong field count or no id are read but not written, so the difference between
    the two counts is the number of dropped records.
    """
    targets = {name: create_empty_table(spark, name) for name in HR_LAYOUTS}
    with scratch_folder(spark, "delivery") as input_folder:
        write_hr_inputs(spark, data_dir, input_folder)
        reports = load_complete_records(spark, input_folder, HR_LAYOUTS, targets)
    print(format_job_summary(reports))
    return create_literal_df(spark, reports, LOAD_REPORT_SCHEMA).drop(
        "records_quarantined"
    )


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately when exercising failure recovery."""


class _FailingTable(TableFolder):
    """A table that fails after new files are written but before they are published."""

    def publish(self, *_: object, **__: object) -> None:
        raise _SimulatedFailure


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failure on the second table, resume, and report row counts at each step.

    The counts show that completed tables hold the new data after the failure, that all others keep
    their old rows, and which run loaded each table.
    """
    copy_tasks = (partial(stored_copy, spark, data_dir, name) for name in HR_LAYOUTS)
    targets = dict(zip(HR_LAYOUTS, run_concurrently(spark, copy_tasks)))
    status = LoadStatus(spark, new_temp_path(spark, "status"))

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, (table.read().count for table in targets.values())
        )

    with scratch_folder(spark, "delivery") as input_folder:
        write_hr_inputs(spark, data_dir, input_folder)
        load = partial(load_resumably, spark, input_folder, HR_LAYOUTS, status=status)
        initial_counts = count_rows()
        with suppress(_SimulatedFailure):
            load({**targets, "jobs": _FailingTable(spark, targets["jobs"].path)})
        counts_after_failure = count_rows()
        load(targets)
        load(targets)  # No-op: every table is already loaded.
        counts_after_restart = count_rows()
    run_numbers = map(status.finished().get, targets)
    return create_literal_df(
        spark,
        list(
            zip(
                targets,
                initial_counts,
                counts_after_failure,
                counts_after_restart,
                run_numbers,
            )
        ),
        "table_name string, rows_before bigint, rows_after_stop bigint, "
        "rows_after_restart bigint, loaded_in_run int",
    )


def load_hires_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid hire lines, quarantine invalid ones with a rejection reason, and return both.

    Unlike schema inference, this preserves the column types regardless of the input. Each non-blank
    line produces one row, with either its parsed fields or its ``reason`` and raw text.
    """
    target = create_empty_table(spark, "hired_employees")
    quarantine = create_empty_table(spark, "quarantine")
    lines = read_table(spark, data_dir, "hire_lines").select(
        "file_name", "line_id", "line"
    )
    print(load_validated(lines, HIRE_RECORD, target, quarantine))
    rejected = quarantine.read().select(
        "line_id", "reason", col("line").alias("rejected_line")
    )
    return (
        target.read().drop("file_name").unionByName(rejected, allowMissingColumns=True)
    )


def hires_retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move repairable hire lines from quarantine to the target table and return the rows of both.

    The first retry fails between its two writes, the second completes it, and the third is a no-op.
    Each line's ``state`` is ``loaded``, ``recovered`` or still ``quarantined``.
    """
    target = create_empty_table(spark, "hired_employees")
    quarantine = create_empty_table(spark, "quarantine")
    lines = read_table(spark, data_dir, "hire_lines").select("line_id", "line")
    load_validated(lines, HIRE_RECORD, target, quarantine)
    initial_commits = target.commits()
    with suppress(_SimulatedFailure):
        retry_quarantine(HIRE_RECORD, target, _FailingTable(spark, quarantine.path))
    for _ in range(2):
        print(retry_quarantine(HIRE_RECORD, target, quarantine))
    dfs_by_state = {
        "loaded": target.read(initial_commits),
        "recovered": target.read(target.commits()[len(initial_commits) :]),
        "quarantined": quarantine.read().select(
            "line_id", col("line").alias("rejected_line")
        ),
    }
    result = _union_by_name(
        df.withColumn("state", lit(state)) for state, df in dfs_by_state.items()
    )
    return result.select("line_id", "state", *HIRE_RECORD.names, "rejected_line")


def load_hr_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite hires, jobs and departments, quarantining key constraint violations.

    The first run fails before its single commit, leaving all tables unchanged; the second replaces
    them all. Every loaded or quarantined line is returned with its ``outcome``.
    """
    lookups = read_table(spark, data_dir, "lookup_lines")
    lookup_schema = HIRE_RECORD[:2]
    inputs = {
        name: TableInput(lookups.filter(col("feed") == name), lookup_schema)
        for name in ("jobs", "departments")
    }
    inputs["hired_employees"] = TableInput(
        read_table(spark, data_dir, "hire_lines"),
        HIRE_RECORD,
        ARRIVAL_ORDER,
        references={"department_id": "departments", "job_id": "jobs"},
    )
    versions = create_empty_table(spark, "hr")
    with suppress(_SimulatedFailure):
        load_atomically(inputs, FolderGroup(_FailingTable(spark, versions.path)))
    print(format_job_summary(load_atomically(inputs, FolderGroup(versions))))

    quarantine, *tables = FolderGroup(versions).read([QUARANTINE, *inputs])
    # Null out the text of invalid lines so that all their fields parse as null.
    rejected = quarantine.withColumn(
        "line", when(col("outcome") != "invalid", col("line"))
    )
    is_hire = col("table_name") == "hired_employees"
    dfs = [
        validate_lines(rejected.filter(is_hire), HIRE_RECORD),
        validate_lines(rejected.filter(~is_hire), lookup_schema),
    ]
    for name, df in zip(inputs, tables):
        dfs.append(df.withColumns({"table_name": lit(name), "outcome": lit(LOADED)}))
    return _union_by_name(dfs).select(
        "table_name", "line_id", "outcome", *HIRE_RECORD.names
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def hires_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file exactly once over three incremental runs, the first as of 15 August 2024.

    Return one row per file with the run that loaded it, its record count, and the number of valid
    records in the target table. The third run finds no new files.
    """
    lines = read_table(spark, data_dir, "hire_lines")
    target = create_empty_table(
        spark, "hires", StructType([lines.schema["file_name"], *HIRE_RECORD])
    )
    ledger = create_empty_table(spark, "loaded_files", LEDGER_SCHEMA)
    for run, landed_before in enumerate([_FIRST_RUN_AT, None, None], start=1):
        file_count = append_new_files(
            lines, HIRE_RECORD, target, ledger, run, landed_before
        )
        print(f"run {run}: {file_count} new files")
    target_counts = (
        target.read().groupBy("file_name").agg(count("*").alias("rows_in_target"))
    )
    return (
        ledger.read()
        .join(target_counts, "file_name", "left")
        .fillna({"rows_in_target": 0})
    )


def hires_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming hires and corrections by id into a copy of the hires table.

    An overwrite would drop every employee missing from the batch. Instead, the latest valid line
    for each id replaces that id's rows, and ``merge_action`` marks each row as ``inserted``,
    ``updated`` or ``kept``.
    """
    return merge_lines(
        read_table(spark, data_dir, "hire_lines").drop("office"),
        HIRE_RECORD,
        stored_copy(spark, data_dir, "hired_employees"),
        create_empty_table(spark, "quarantine"),
        key="id",
        order=ARRIVAL_ORDER,
        label="delivery",
    )


def lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the job and department feeds into copies of their lookup tables.

    Rows missing from a feed are retained if hires still reference them, to avoid orphaned foreign
    keys. The result contains every existing and new row with its ``merge_action``.
    """
    lines = read_table(spark, data_dir, "lookup_lines")
    hires = read_table(spark, data_dir, "hired_employees")

    def merge_feed(name: str, foreign_key: str) -> DataFrame:
        table = stored_copy(spark, data_dir, name)
        merged = merge_lookup(
            lines.filter(col("feed") == name), table, hires.select(foreign_key)
        )
        return merged.select(lit(name).alias("table_name"), "*")

    jobs, departments = run_concurrently(
        spark,
        [
            partial(merge_feed, "jobs", "job_id"),
            partial(merge_feed, "departments", "department_id"),
        ],
    )
    return jobs.unionByName(departments)
