"""Command-line interface: ``python -m loadbay COMMAND`` or ``spark-submit loadbay/__main__.py``."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.plans.backup import back_up, restore
from loadbay.plans.csv_load import LoadStatus, load_resumably, load_with_inferred_types
from loadbay.plans.extract_load import prepare_and_load
from loadbay.plans.merge import merge_extract
from loadbay.plans.metrics import format_job_summary
from loadbay.plans.run_log import RunLog
from loadbay.plans.validated_load import retry_quarantine
from loadbay.plans.word_reports import print_top_words
from loadbay.queries import (
    cleaning,
    csv_files,
    hires,
    history,
    loads,
    people,
    staff,
    streams,
    words,
)
from loadbay.queries.datasets import HIRE_RECORD, HR_LAYOUTS
from loadbay.session import build_session, tune_shuffle_partitions
from loadbay.sources.csv_export import ExportError, export_csv
from loadbay.sources.table_folder import TableFolder
from loadbay.sources.warehouse import DEFAULT_SCHEMA, Table, Warehouse
from loadbay.streaming.landing import read_line_stream
from loadbay.streaming.loads import load_lines

_QUERY_MODULES = (
    loads,
    staff,
    csv_files,
    cleaning,
    hires,
    history,
    people,
    words,
    streams,
)


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.tables_folder, args.schema)


def _get_run_log(spark: SparkSession, args: Namespace) -> RunLog | None:
    return RunLog(spark, args.log_folder) if args.log_folder else None


def _get_record_schema(args: Namespace) -> StructType:
    return StructType.fromDDL(args.record) if args.record else HIRE_RECORD


def _get_table_and_quarantine(
    spark: SparkSession, args: Namespace, name: str
) -> tuple[Table, Table]:
    warehouse = _get_warehouse(spark, args)
    return warehouse.table(name), warehouse.table(f"{name}_rejected")


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    layouts = {name: columns.split(",") for name, columns in args.table} or HR_LAYOUTS
    warehouse = _get_warehouse(spark, args)
    targets = {name: warehouse.table(name) for name in layouts}
    if args.status_folder:
        status = LoadStatus(spark, args.status_folder)
        reports = load_resumably(spark, args.input_folder, layouts, targets, status)
    else:
        reports = load_with_inferred_types(spark, args.input_folder, layouts, targets)
    print(format_job_summary(reports))


def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    filesystem.require_inputs(spark, args.landing_folder)
    lines_df = read_line_stream(spark, args.landing_folder, args.files_per_batch)
    table, quarantine = _get_table_and_quarantine(spark, args, args.table)
    job = load_lines(
        lines_df, _get_record_schema(args), table, quarantine, repair=args.repair
    )
    job.logged(_get_run_log(spark, args)).start(
        args.checkpoint, args.interval
    ).awaitTermination()


def _retry_quarantine(spark: SparkSession, args: Namespace) -> None:
    table, quarantine = _get_table_and_quarantine(spark, args, args.table)
    if not isinstance(quarantine, TableFolder):
        raise ValueError("only a quarantine in a table folder can be retried")
    print(retry_quarantine(_get_record_schema(args), table, quarantine))


def _prepare_and_load(spark: SparkSession, args: Namespace) -> None:
    filesystem.require_inputs(spark, args.source)
    target = _get_warehouse(spark, args).table(args.target)
    print(prepare_and_load(spark.read.parquet(args.source), target, args.database_kind))


def _merge_extract(spark: SparkSession, args: Namespace) -> None:
    filesystem.require_inputs(spark, args.source)
    tables = _get_table_and_quarantine(spark, args, args.target)
    target_paths = (
        tables[0].live_folders() if isinstance(tables[0], TableFolder) else []
    )
    sizes = (
        filesystem.size_in_bytes(spark, path) for path in [args.source, *target_paths]
    )
    tune_shuffle_partitions(spark, sum(sizes))
    extract_df = spark.read.parquet(args.source)
    order_cols = args.order.split(",")
    run_log = _get_run_log(spark, args)
    merge_extract(
        extract_df,
        *tables,
        args.key,
        order_cols,
        args.label,
        run_log,
        args.database_kind,
    )


def _back_up(spark: SparkSession, args: Namespace) -> None:
    tables = dict(zip(args.tables, map(_get_warehouse(spark, args).table, args.tables)))
    print(back_up(spark, tables, args.backups_folder, args.name))


def _restore(spark: SparkSession, args: Namespace) -> None:
    tables = dict(zip(args.tables, map(_get_warehouse(spark, args).table, args.tables)))
    restore(spark, args.backup, tables)


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    df = _get_warehouse(spark, args).table(args.table).read()
    export_options = {"single_file": args.single_file, "lossless": args.lossless}
    print(export_csv(df, args.output_folder, args.name or args.table, **export_options))


def _top_words(spark: SparkSession, args: Namespace) -> None:
    filesystem.require_inputs(spark, args.path)
    tune_shuffle_partitions(spark, filesystem.size_in_bytes(spark, args.path))
    print_top_words(spark, args.path, args.count)


def _run(spark: SparkSession, args: Namespace) -> None:
    filesystem.require_inputs(spark, args.data_dir)
    tune_shuffle_partitions(spark, filesystem.size_in_bytes(spark, args.data_dir))
    result_df = get_builtin_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    assignment_kwargs = {"type": _assignment, "action": "append", "default": []}
    parser = ArgumentParser(prog="loadbay")
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="Spark setting", **assignment_kwargs
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--tables-folder", help="where tables are if LOADBAY_DB_* is not set"
    )
    warehouse_parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="database schema of the tables"
    )
    log_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    log_parser.add_argument(
        "--log-folder", help="keep the record counts, start and end there"
    )
    record_parser = ArgumentParser(add_help=False)
    record_parser.add_argument(
        "--record", help="like 'id bigint not null, name string' (default: hires)"
    )

    load_parser = subparsers.add_parser(
        "load-csv", parents=[warehouse_parser], help="replace tables from CSV"
    )
    load_parser.add_argument(
        "input_folder", help="holds a file or folder <table>.csv for each table"
    )
    load_parser.add_argument(
        "--table",
        metavar="NAME=COLUMN,...",
        help=f"a table and its columns (default: {', '.join(HR_LAYOUTS)})",
        **assignment_kwargs,
    )
    load_parser.add_argument(
        "--status-folder", help="note finished tables there, and skip those noted"
    )
    load_parser.set_defaults(action=_load_csv)

    watch_parser = subparsers.add_parser(
        "watch-csv",
        parents=[log_parser, record_parser],
        help="append CSV files to a table as they land",
    )
    watch_parser.add_argument("landing_folder")
    watch_parser.add_argument(
        "table", help="gets the valid lines; <table>_rejected gets the others"
    )
    watch_parser.add_argument(
        "--checkpoint", required=True, help="where the job remembers its progress"
    )
    watch_parser.add_argument(
        "--repair", action="store_true", help="mend harmless faults first"
    )
    watch_parser.add_argument("--files-per-batch", type=int, default=1000)
    watch_parser.add_argument(
        "--interval", help="like '1 minute' (default: catch up, then stop)"
    )
    watch_parser.set_defaults(action=_watch_csv)

    retry_parser = subparsers.add_parser(
        "retry-quarantine",
        parents=[warehouse_parser, record_parser],
        help="load rejected lines after mending",
    )
    retry_parser.add_argument(
        "table", help="gets the lines of <table>_rejected that can be mended"
    )
    retry_parser.set_defaults(action=_retry_quarantine)

    prepare_parser = subparsers.add_parser(
        "prepare-and-load",
        parents=[warehouse_parser],
        help="replace a table's rows with an extract",
    )
    prepare_parser.add_argument("source", help="the extract, as Parquet")
    prepare_parser.add_argument("target", help="name of the existing table")
    prepare_parser.add_argument(
        "--database-kind", help="'netezza' guards the text 'null'"
    )
    prepare_parser.set_defaults(action=_prepare_and_load)

    merge_parser = subparsers.add_parser(
        "merge-extract",
        parents=[log_parser],
        help="merge each key's newest change into a table",
    )
    merge_parser.add_argument("source", help="the extract, as Parquet")
    merge_parser.add_argument(
        "target", help="the existing table; <target>_rejected gets keyless rows"
    )
    merge_parser.add_argument("--key", required=True)
    merge_parser.add_argument(
        "--order", required=True, help="the time of a change, and ties: TIME,ID"
    )
    merge_parser.add_argument(
        "--label", required=True, help="names the delivery, which counts only once"
    )
    merge_parser.add_argument(
        "--database-kind", help="'netezza' guards the text 'null'"
    )
    merge_parser.set_defaults(action=_merge_extract)

    backup_parser = subparsers.add_parser(
        "back-up", parents=[warehouse_parser], help="copy tables to files"
    )
    backup_parser.add_argument("backups_folder")
    backup_parser.add_argument("name", help="gets a suffix if an earlier backup has it")
    backup_parser.add_argument("tables", nargs="+", metavar="table")
    backup_parser.set_defaults(action=_back_up)

    restore_parser = subparsers.add_parser(
        "restore", parents=[warehouse_parser], help="replace tables from a backup"
    )
    restore_parser.add_argument("backup", help="the path that back-up printed")
    restore_parser.add_argument(
        "tables", nargs="+", metavar="table", help="each after those it refers to"
    )
    restore_parser.set_defaults(action=_restore)

    export_parser = subparsers.add_parser(
        "export-csv", parents=[warehouse_parser], help="export a table as CSV"
    )
    export_parser.add_argument("table")
    export_parser.add_argument("output_folder")
    export_parser.add_argument(
        "--name", help="name of the export (default: the table's)"
    )
    export_parser.add_argument(
        "--single-file", action="store_true", help="for small tables"
    )
    export_parser.add_argument(
        "--lossless", action="store_true", help="keep every value as it is"
    )
    export_parser.set_defaults(action=_export_csv)

    top_words_parser = subparsers.add_parser(
        "top-words", help="print the most frequent words of text files"
    )
    top_words_parser.add_argument("path")
    top_words_parser.add_argument("--count", type=int, default=10)
    top_words_parser.set_defaults(action=_top_words)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on the personnel data set"
    )
    run_parser.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    run_parser.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_builtin_jobs().items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(f"loadbay {args.command}", dict(args.conf))
    try:
        args.action(spark, args)
    except (AnalysisException, ExportError, FileNotFoundError, ValueError) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0
