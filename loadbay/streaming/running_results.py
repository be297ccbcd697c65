"""Incremental streaming aggregations. Each builder returns a job and the table it maintains."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.functions.columns import named
from loadbay.operators.changes import latest_per_key
from loadbay.operators.conform import cast_losses_by_group
from loadbay.operators.records import (
    get_rejected_lines,
    skip_blank_lines,
    get_valid_records,
    validate_lines,
)
from loadbay.operators.run_metrics import combine_counters, extract_event_counters
from loadbay.operators.words import count_words
from loadbay.plans.metrics import append_counted
from loadbay.session import run_concurrently
from loadbay.sources.table_folder import TableFolder
from loadbay.sources.warehouse import Table
from loadbay.streaming.micro_batches import BatchCounts, StreamJob
from loadbay.streaming.running_table import RunningAggregateTable
from loadbay.streaming.seen_ids import SeenIds


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [
        F.sum(named(name)).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*map(named, keys)).agg(*sum_exprs)


def _build_running_sum_job(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    num_key_cols: int,
    path: str,
) -> tuple[StreamJob, RunningAggregateTable]:
    table = TableFolder(stream_df.sparkSession, path, aggregate(stream_df).schema)
    keys = table.schema.names[:num_key_cols]
    totals_table = RunningAggregateTable(table, keys, partial(_sum_by_keys, keys=keys))

    def write_batch(batch_df: DataFrame, label: str) -> BatchCounts:
        merge = partial(totals_table.merge, aggregate(batch_df), label)
        return BatchCounts(
            *run_concurrently(stream_df.sparkSession, [batch_df.count, merge])
        )

    return StreamJob(table.name, stream_df, write_batch), totals_table


def build_word_count_job(
    lines_df: DataFrame, path: str
) -> tuple[StreamJob, RunningAggregateTable]:
    """Build a job that counts the ``occurrences`` of each ``word`` in a stream of lines."""
    return _build_running_sum_job(lines_df, count_words, 1, path)


def build_cast_loss_job(
    extract_df: DataFrame, target: StructType, groups: Sequence[Column | str], path: str
) -> tuple[StreamJob, RunningAggregateTable]:
    """Build a job that counts, per group, rows and values that cast to null under ``target``."""
    count_cast_losses = partial(cast_losses_by_group, target=target, groups=groups)
    return _build_running_sum_job(extract_df, count_cast_losses, len(groups), path)


def build_latest_record_job(
    lines_df: DataFrame,
    schema: StructType,
    key: str,
    order: Sequence[str],
    path: str,
    quarantine: Table,
) -> tuple[StreamJob, RunningAggregateTable]:
    """Build a job that keeps the latest valid record per key and quarantines invalid lines.

    The input's ``order`` columns determine the latest record, regardless of arrival order.
    """
    table_schema = StructType([*schema, *(lines_df.schema[name] for name in order)])
    table = TableFolder(lines_df.sparkSession, path, table_schema)
    latest_table = RunningAggregateTable(
        table, [key], partial(latest_per_key, key=key, order=order)
    )

    def write_batch(batch_df: DataFrame, label: str) -> BatchCounts:
        valid_df = get_valid_records(batch_df).select(*map(named, table_schema.names))
        # Each table tracks its own committed labels, so a replay performs only the missing writes.
        merge = partial(latest_table.merge, valid_df, label)
        write_rejected = partial(
            append_counted, quarantine, get_rejected_lines(batch_df, schema), label
        )
        return BatchCounts(
            *run_concurrently(
                lines_df.sparkSession, [batch_df.count, merge, write_rejected]
            )
        )

    return (
        StreamJob(
            table.name, validate_lines(skip_blank_lines(lines_df), schema), write_batch
        ),
        latest_table,
    )


def build_run_counter_job(
    events_df: DataFrame, path: str
) -> tuple[StreamJob, RunningAggregateTable]:
    """Build a job that maintains cumulative task attempt and record counts for each run.

    Event IDs are stored alongside the counters so that each event is counted once, no matter how
    late a duplicate arrives.
    """
    spark = events_df.sparkSession
    table = TableFolder(
        spark, path, extract_event_counters(events_df).drop("event_id").schema
    )
    counters_table = RunningAggregateTable(table, ["run_id"], combine_counters)
    seen_ids = SeenIds(spark, filesystem.join(path, "event_ids"), "event_id")

    def write_batch(batch_df: DataFrame, label: str) -> BatchCounts:
        with seen_ids.first_arrivals(batch_df, label) as (new_events_df, read_count):
            return BatchCounts(
                read_count, counters_table.merge(new_events_df.drop("event_id"), label)
            )

    return (
        StreamJob(table.name, extract_event_counters(events_df), write_batch),
        counters_table,
    )
