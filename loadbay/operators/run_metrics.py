"""Job run metrics aggregated from ``app_start``, ``task_end`` and ``app_end`` events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from loadbay.functions.times import to_utc_date


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _task_record_count(metric: str) -> Column:
    return zeroifnull(when(_is_event_type("task_end"), col("task_metrics")[metric]))


def aggregate_run_totals(events_df: DataFrame) -> DataFrame:
    """Return each run's app name, start and end times, and record counts over all task attempts.

    Events are deduplicated first. ``records_written_ok`` includes only successful task
    attempts.
    """
    records_written = _task_record_count("records_written")
    start_event = struct("event_at", "event_id", "app_name")
    first_start = F.min(when(_is_event_type("app_start"), start_event))
    return (
        events_df.distinct()
        .groupBy("run_id")
        .agg(
            first_start["app_name"].alias("app_name"),
            first_start["event_at"].alias("started_at"),
            F.max(when(_is_event_type("app_end"), col("event_at"))).alias("ended_at"),
            count_if(_is_event_type("task_end")).alias("task_attempts"),
            F.sum(_task_record_count("records_read")).alias("records_read"),
            F.sum(records_written).alias("records_written"),
            F.sum(
                when(col("outcome") == "success", records_written).otherwise(0)
            ).alias("records_written_ok"),
        )
    )


def aggregate_daily_health(runs_df: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_run_totals` into health metrics per application and UTC start date.

    ``wasted_records`` counts records written by unsuccessful attempts. Runs without a start event
    have a null application and date.
    """
    duration_seconds = unix_seconds("ended_at") - unix_seconds("started_at")
    return runs_df.groupBy(
        "app_name", to_utc_date(col("started_at")).alias("run_day")
    ).agg(
        count("*").alias("runs"),
        count_if(col("ended_at").isNull()).alias("unfinished_runs"),
        count_if(col("records_written_ok") == 0).alias("empty_runs"),
        F.sum("records_written_ok").alias("records_written_ok"),
        F.sum(col("records_written") - col("records_written_ok")).alias(
            "wasted_records"
        ),
        F.max(duration_seconds).alias("longest_run_seconds"),
    )


def extract_event_counters(events_df: DataFrame) -> DataFrame:
    """Return each event's ``event_id`` followed by its increments to the run's counters."""
    return events_df.select(
        "event_id",
        "run_id",
        _is_event_type("task_end").cast("bigint").alias("task_attempts"),
        _task_record_count("records_read").alias("records_read"),
        _task_record_count("records_written").alias("records_written"),
        _is_event_type("app_end").alias("finished"),
        col("event_at").alias("last_event_at"),
    )


def combine_counters(counters_df: DataFrame) -> DataFrame:
    """Aggregate per-event counters or previous totals into one row per run."""
    return counters_df.groupBy("run_id").agg(
        F.sum("task_attempts").alias("task_attempts"),
        F.sum("records_read").alias("records_read"),
        F.sum("records_written").alias("records_written"),
        bool_or("finished").alias("finished"),
        F.max("last_event_at").alias("last_event_at"),
    )
