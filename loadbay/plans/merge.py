"""Atomic upserts of batches into tables. A failed run leaves the old table or the merged one.

Every batch has a ``label``, an idempotency key stored with its writes. Rerunning a batch completes
an interrupted run without creating duplicates in the table, the quarantine or the log.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadbay.functions.columns import is_in_set, named
from loadbay.functions.text import without_nonprintable
from loadbay.operators.changes import (
    ACTION_COLUMN,
    label_upserts,
    latest_per_key,
    diff_lookup,
    filter_newer_changes,
    get_unmatched_target_rows,
)
from loadbay.operators.clean import find_job_timestamp_column
from loadbay.operators.frames import text_columns
from loadbay.operators.records import (
    get_rejected_lines,
    skip_blank_lines,
    get_valid_records,
    validate_lines,
)
from loadbay.operators.schema_gate import require_same_schema
from loadbay.operators.sizing import broadcast_if_small
from loadbay.plans.extract_load import check_extract, prepare
from loadbay.plans.metrics import LoadMetricsCollector, LoadReport, append_counted
from loadbay.plans.run_log import RunLog
from loadbay.session import run_concurrently
from loadbay.sources.sql_database import SqlTable
from loadbay.sources.table_folder import TableFolder, source_file_name, new_version
from loadbay.sources.warehouse import Table
from loadbay.workspace import materialize

# Computes a change set from a table's rows, with the table's columns plus ``merge_action``. The
# changes for a key replace all its existing rows, and may be ``inserted`` only if there are none.
ChangeBuilder = Callable[[DataFrame], DataFrame]


class StagedMerge(NamedTuple):
    """The staged changes, and a callback that commits them and returns the unchanged rows."""

    changed: DataFrame
    commit: Callable[[], DataFrame]


def stage_changes(
    table: Table, build_changes: ChangeBuilder, key: str, label: str
) -> StagedMerge:
    """Stage a merge without modifying the table."""
    schema = table.schema

    def build_validated_changes(target_df: DataFrame) -> DataFrame:
        changes_df = build_changes(target_df)
        require_same_schema(changes_df.drop(ACTION_COLUMN).schema, schema)
        return changes_df.select(*map(named, schema.names), ACTION_COLUMN)

    stage = _stage_for_database if isinstance(table, SqlTable) else _stage_in_folder
    return stage(table, build_validated_changes, key, label)


def _stage_for_database(
    table: SqlTable, build_changes: ChangeBuilder, key: str, label: str
) -> StagedMerge:
    """Stage only the changes for upload, materializing them since they depend on the old rows."""
    staged_df = materialize(build_changes(table.read()))

    def commit() -> DataFrame:
        table.upsert(staged_df.drop(ACTION_COLUMN), key, label)
        return get_unmatched_target_rows(table.read(), staged_df.hint("merge"), key)

    return StagedMerge(staged_df, commit)


def _stage_in_folder(
    table: TableFolder, build_changes: ChangeBuilder, key: str, label: str
) -> StagedMerge:
    """Stage a copy-on-write merge, rewriting only the files that contain an updated key.

    The action is a partition column, so it stays out of the table's data but can be read back
    without a join. Reading both sides of a join from files lets adaptive query execution split
    skewed partitions.
    """
    snapshot = table.snapshot()
    version = new_version()
    target_df = table.read(snapshot.commits)
    changes_df = build_changes(target_df)
    folder, affected_files = table.stage(changes_df, version, [ACTION_COLUMN]), []
    staged_df = table.spark.read.schema(changes_df.schema).parquet(folder)
    if snapshot.commits:
        updated_keys_df = staged_df.filter(col(ACTION_COLUMN) != "inserted").select(
            named(key)
        )
        updated_keys_df = broadcast_if_small(updated_keys_df)
        target_keys_df = target_df.select(
            named(key), source_file_name(target_df).alias("_file")
        )
        affected_files_df = (
            target_keys_df.join(updated_keys_df, key, "left_semi")
            .select("_file")
            .distinct()
        )
        affected_files = [file for (file,) in affected_files_df.collect()]
    needs_rewrite = (
        is_in_set(source_file_name(target_df), affected_files)
        if affected_files
        else lit(False)
    )
    unchanged_df = not_rewritten_df = target_df.filter(~needs_rewrite)
    if affected_files:
        folder = table.stage(
            get_unmatched_target_rows(
                target_df.filter(needs_rewrite), updated_keys_df, key
            ),
            version,
        )
        unchanged_df = not_rewritten_df.union(
            table.spark.read.schema(target_df.schema).parquet(folder)
        )

    def commit() -> DataFrame:
        if not affected_files:
            table.publish(version, "append", label, snapshot)
        elif not_rewritten_df.isEmpty():
            table.publish(version, "overwrite", label, snapshot)
        else:
            table.replace(affected_files, version, snapshot, label)
        return unchanged_df

    return StagedMerge(staged_df, commit)


def _merge(
    source_df: DataFrame,
    build_changes: ChangeBuilder,
    rejected_df: DataFrame,
    table: Table,
    quarantine: Table,
    key: str,
    label: str,
    log: RunLog | None,
) -> DataFrame:
    """Merge a batch, report its metrics, and return the table's rows with ``merge_action``."""
    if not label:
        raise ValueError("a delivery needs a label")
    started_at = datetime.now(timezone.utc)
    is_merged = table.has_label(label)
    staged, records_quarantined, records_read = run_concurrently(
        source_df.sparkSession,
        [
            lambda: (
                None if is_merged else stage_changes(table, build_changes, key, label)
            ),
            lambda: append_counted(quarantine, rejected_df, label),
            source_df.count,
        ],
    )
    if is_merged:
        draft = (log and log.last_draft(table.name, label)) or {}
        merged_df = table.read().withColumn(ACTION_COLUMN, lit("kept"))
    else:
        action_counts = staged.changed.groupBy(ACTION_COLUMN).count().collect()
        draft = {"started_at": started_at} | {
            f"records_{action}": n for action, n in action_counts
        }
        if log:
            log.save_draft(table.name, label, draft)
        merged_df = staged.changed.unionByName(
            staged.commit().withColumn(ACTION_COLUMN, lit("kept"))
        )

    merge_metrics = {"records_inserted": 0, "records_updated": 0} | draft
    records_written = (
        merge_metrics["records_inserted"] + merge_metrics["records_updated"]
    )
    ended_at = datetime.now(timezone.utc)
    report = LoadReport(
        table.name,
        records_read,
        records_written,
        started_at,
        ended_at,
        records_quarantined,
    )
    print(report)
    if log:
        totals = {
            "target_rows": table.read().count(),
            "quarantine_rows": quarantine.read().count(),
        }
        log.add(label, report._asdict() | merge_metrics | totals)
    return merged_df


def merge_lines(
    lines: DataFrame,
    schema: StructType,
    table: Table,
    quarantine: Table,
    key: str,
    order: Sequence[str],
    label: str,
    log: RunLog | None = None,
) -> DataFrame:
    """Upsert the latest valid line for each key, by ``order``, and quarantine the invalid lines.

    Returns the table with each row's ``merge_action``. Parsing the lines once per output table is
    as fast as staging them, and needs no extra storage.
    """
    lines = skip_blank_lines(lines)
    validated_df = validate_lines(lines, schema)
    valid_df = get_valid_records(validated_df).select(
        *dict.fromkeys([*schema.names, *order])
    )

    def build_changes(target_df: DataFrame) -> DataFrame:
        return label_upserts(latest_per_key(valid_df, key, order), target_df, key)

    rejected_df = get_rejected_lines(validated_df, schema)
    return _merge(lines, build_changes, rejected_df, table, quarantine, key, label, log)


def extract_changes(
    extract: DataFrame,
    target_df: DataFrame,
    key: str,
    order: Sequence[str],
    database_kind: str | None = None,
) -> DataFrame:
    """Return the latest change per key, by ``order``, unless the target row is at least as recent.

    The first ``order`` column is the change timestamp. Rows are prepared only after deduplication,
    so that column and the key must already have the target's types. Columns missing from the
    extract keep the target's values.
    """
    dedup_columns = [named(key), named(order[0])]
    require_same_schema(
        extract.select(dedup_columns).schema, target_df.select(dedup_columns).schema
    )
    source_columns = [
        name for name in extract.columns if name in target_df.columns or name in order
    ]
    inherited_columns = [
        name
        for name in target_df.columns
        if name not in (*source_columns, find_job_timestamp_column(target_df))
    ]
    keyed_df = extract.filter(named(key).isNotNull()).select(
        *map(named, source_columns)
    )
    if key in text_columns(keyed_df):
        # Clean the key first, so that keys that are equal after cleaning are deduplicated together.
        keyed_df = keyed_df.withColumn(key, without_nonprintable(named(key)))
    prepared_df = prepare(
        latest_per_key(keyed_df, key, order), target_df.schema, database_kind
    )
    return filter_newer_changes(
        prepared_df, target_df, key, order[0], inherited_columns
    )


def merge_extract(
    extract: DataFrame,
    table: Table,
    quarantine: Table,
    key: str,
    order: Sequence[str],
    label: str,
    log: RunLog | None = None,
    database_kind: str | None = None,
) -> DataFrame:
    """Upsert the result of :func:`extract_changes`, and quarantine rows with a null key.

    Returns the table with each row's ``merge_action``.
    """
    check_extract(extract, table.schema)

    def build_changes(target_df: DataFrame) -> DataFrame:
        return extract_changes(extract, target_df, key, order, database_kind)

    rejected_df = extract.filter(named(key).isNull())
    return _merge(
        extract, build_changes, rejected_df, table, quarantine, key, label, log
    )


def merge_lookup(
    lines: DataFrame, table: Table, referenced_ids_df: DataFrame
) -> DataFrame:
    """Sync a lookup table of ids and labels with a full snapshot, keeping referenced entries.

    Valid lines are deduplicated by id, keeping the highest ``line_id``; invalid lines count as read
    but are dropped. Returns ``id``, ``label`` and ``merge_action`` for every old and new entry.
    """
    target_df = table.read()
    metrics = LoadMetricsCollector(table.name)
    id_type, label_type = (field.dataType for field in target_df.schema)
    lookup_schema = (
        StructType().add("id", id_type, nullable=False).add("label", label_type)
    )
    valid_df = get_valid_records(
        validate_lines(lines.select("line_id", "line"), lookup_schema)
    )
    source_df = latest_per_key(valid_df, "id", ["line_id"]).drop("line_id")
    diff_df = materialize(diff_lookup(target_df, source_df, referenced_ids_df))
    observed_df = metrics.counted(
        diff_df, written=col(ACTION_COLUMN).isin("inserted", "updated")
    )
    table.overwrite(
        observed_df.filter(col(ACTION_COLUMN) != "deleted")
        .drop(ACTION_COLUMN)
        .toDF(*target_df.columns)
    )
    print(metrics.report()._replace(records_read=skip_blank_lines(lines).count()))
    return diff_df
