"""Overwrite multiple tables from headerless CSV inputs.

A load is described by its *layouts*, which map each table's name to its column names. The input
of a table is the file or folder ``<input folder>/<table>.csv``. Every job checks that all
required inputs exist before it writes anything.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay import filesystem
from loadbay.operators.inference import apply_inferred_types
from loadbay.operators.records import positional_names, skip_blank_lines, split_lines
from loadbay.plans.metrics import LoadMetricsCollector, LoadReport
from loadbay.session import run_concurrently
from loadbay.sources.csv_input import read_named
from loadbay.sources.text_files import read_lines
from loadbay.sources.warehouse import Table

Layouts = Mapping[str, Sequence[str]]


def input_path(input_folder: str, table_name: str) -> str:
    """Return the expected input path for a table."""
    return filesystem.join(input_folder, f"{table_name}.csv")


def _require_inputs(spark: SparkSession, input_folder: str, layouts: Layouts) -> None:
    filesystem.require_inputs(
        spark, *(input_path(input_folder, name) for name in layouts)
    )


def _overwrite_table(
    target: Table, rows: DataFrame, collector: LoadMetricsCollector
) -> LoadReport:
    target.overwrite(collector.counted(rows))
    return collector.report()


def load_with_inferred_types(
    spark: SparkSession,
    input_folder: str,
    layouts: Layouts,
    targets: Mapping[str, Table],
    preview_rows: int = 20,
) -> list[LoadReport]:
    """Overwrite each table with all of its input records, inferring types from the full input.

    The schema and the first rows of every table are printed before the writes begin.
    """
    _require_inputs(spark, input_folder, layouts)
    collectors = {name: LoadMetricsCollector(name) for name in layouts}

    def read_input(name: str) -> DataFrame:
        raw_df = read_named(spark, input_path(input_folder, name), layouts[name])
        return apply_inferred_types(raw_df)

    source_dfs = dict(
        zip(
            layouts,
            run_concurrently(spark, (partial(read_input, name) for name in layouts)),
        )
    )
    if preview_rows:
        for name, df in source_dfs.items():
            print(targets[name].name)
            df.printSchema()
            df.show(preview_rows, truncate=False)
    return run_concurrently(
        spark,
        (
            partial(_overwrite_table, targets[name], source_dfs[name], collectors[name])
            for name in layouts
        ),
    )


def load_complete_records(
    spark: SparkSession,
    input_folder: str,
    layouts: Layouts,
    targets: Mapping[str, Table],
) -> list[LoadReport]:
    """Overwrite each table with its complete input records, keeping all columns as strings.

    A record is complete if it has the expected number of fields and its first field is not null.
    """
    _require_inputs(spark, input_folder, layouts)

    def load_table(name: str) -> LoadReport:
        collector = LoadMetricsCollector(name)
        columns = layouts[name]
        fields = positional_names(len(columns))
        lines = skip_blank_lines(read_lines(spark, input_path(input_folder, name)))
        is_complete = col("width_ok") & col(fields[0]).isNotNull()
        records = collector.counted(
            split_lines(lines, len(columns)), written=is_complete
        )
        targets[name].overwrite(
            records.filter(is_complete).select(fields).toDF(*columns)
        )
        return collector.report()

    return run_concurrently(spark, (partial(load_table, name) for name in layouts))


class LoadStatus:
    """Checkpoint that records which run loaded each table, using marker files in ``folder``.

    Runs that share a folder resume the same load. Use a new folder for each new batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._runs = filesystem.join(folder, "runs")
        self._finished = filesystem.join(folder, "finished")

    def start_run(self) -> int:
        """Record the start of a run and return its 1-based run number."""
        run_number = len(filesystem.list_names(self._spark, self._runs)) + 1
        filesystem.create_marker(
            self._spark, filesystem.join(self._runs, str(run_number))
        )
        return run_number

    def mark_finished(self, table_name: str, run_number: int) -> None:
        marker = filesystem.join(self._finished, f"{run_number}.{table_name}")
        filesystem.create_marker(self._spark, marker)

    def finished(self) -> dict[str, int]:
        """Return a mapping from each finished table to the number of the run that loaded it."""
        markers = filesystem.list_names(self._spark, self._finished)
        return {
            name: int(run_number)
            for run_number, name in (marker.split(".", 1) for marker in markers)
        }


def load_resumably(
    spark: SparkSession,
    input_folder: str,
    layouts: Layouts,
    targets: Mapping[str, Table],
    status: LoadStatus,
) -> list[LoadReport]:
    """Overwrite the tables in order, skipping those that an earlier run has finished.

    Produces the same rows and types as :func:`load_with_inferred_types`. If a run is interrupted,
    the table being loaded is left unchanged. Inputs of finished tables are not read again and no
    longer need to exist.
    """
    finished = status.finished()
    pending = {
        name: columns for name, columns in layouts.items() if name not in finished
    }
    if not pending:
        return []
    _require_inputs(spark, input_folder, pending)
    run_number = status.start_run()
    reports = []
    for name, columns in pending.items():
        collector = LoadMetricsCollector(name)
        df = apply_inferred_types(
            read_named(spark, input_path(input_folder, name), columns)
        )
        reports.append(_overwrite_table(targets[name], df, collector))
        status.mark_finished(name, run_number)
    return reports
