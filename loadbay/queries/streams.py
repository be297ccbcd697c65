"""Queries that run the streaming jobs against the stored tables.

Each table is replayed through a landing folder in four micro-batches. The job stops after the
second and restarts from its checkpoint. Its output is returned once all input is processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import DecimalType, StructType

from loadbay.functions.times import to_utc_date
from loadbay.operators.frames import create_literal_df
from loadbay.plans.run_log import RunLog
from loadbay.queries.datasets import (
    ARRIVAL_ORDER,
    HIRE_RECORD,
    STAFF_DATABASE_KIND,
    create_empty_table,
    read_table,
    staff_schema,
)
from loadbay.session import run_concurrently
from loadbay.streaming import loads, running_results
from loadbay.streaming.replay import replay
from loadbay.workspace import new_temp_path

_NUMERIC_TARGET_SCHEMA = (
    StructType().add("grade", "integer").add("salary", DecimalType(10, 2))
)


def stream_load_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each line of incoming hire files exactly once, quarantining invalid lines."""
    target = create_empty_table(spark, "hires", HIRE_RECORD)
    quarantine = create_empty_table(spark, "quarantine")
    with replay(
        read_table(spark, data_dir, "hire_lines").select("line"), "text"
    ) as source:
        source.feed(loads.load_lines(source.stream, HIRE_RECORD, target, quarantine))
    return target.read()


def stream_hires_upsert(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Upsert the latest record per employee from out-of-order hires and corrections."""
    path = create_empty_table(spark, "hires").path
    quarantine = create_empty_table(spark, "quarantine")
    with replay(read_table(spark, data_dir, "hire_lines").drop("office")) as source:
        job, hires = running_results.build_latest_record_job(
            source.stream, HIRE_RECORD, "id", ARRIVAL_ORDER, path, quarantine
        )
        source.feed(job.logged(log))
    return hires.read()


def stream_staff_prepare(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Clean, truncate, conform and timestamp incoming staff changes, then append them."""
    target = create_empty_table(spark, "staff", staff_schema(spark, data_dir))
    with replay(read_table(spark, data_dir, "staff_extract")) as source:
        source.feed(
            loads.load_extract(source.stream, target, STAFF_DATABASE_KIND).logged(log)
        )
    return target.read()


def stream_cast_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed grades and salaries that would cast to null, per day and source system."""
    extract_df = read_table(spark, data_dir, "staff_extract")
    with replay(
        extract_df.select("updated_at", "source_system", *_NUMERIC_TARGET_SCHEMA.names)
    ) as source:
        change_day = to_utc_date(col("updated_at")).alias("change_day")
        job, cast_losses = running_results.build_cast_loss_job(
            source.stream.select(
                change_day, "source_system", *_NUMERIC_TARGET_SCHEMA.names
            ),
            _NUMERIC_TARGET_SCHEMA,
            groups=("change_day", "source_system"),
            path=new_temp_path(spark, "cast_losses"),
        )
        source.feed(job)
    return cast_losses.read()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a stream of text files."""
    with replay(
        read_table(spark, data_dir, "book_lines").select("line"), "text"
    ) as source:
        job, counts = running_results.build_word_count_job(
            source.stream, new_temp_path(spark, "word_counts")
        )
        source.feed(job)
    return counts.read()


def stream_record_counters(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Maintain per-run counts of records read and written from a stream of run events."""
    with replay(read_table(spark, data_dir, "run_events")) as source:
        job, counters = running_results.build_run_counter_job(
            source.stream, create_empty_table(spark, "runs").path
        )
        source.feed(job.logged(log))
    return counters.read()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run upsert, append and counter streams concurrently, and aggregate their shared run log.

    ``records_written`` counts a row every time a batch inserts or updates it, so it can exceed
    the table's final row count, ``target_rows``.
    """
    log = RunLog(spark, new_temp_path(spark, "log"))
    jobs = {
        "hires": stream_hires_upsert,
        "staff": stream_staff_prepare,
        "runs": stream_record_counters,
    }

    def run_and_count(name: str) -> tuple[str, int]:
        return name, jobs[name](spark, data_dir, log).count()

    row_counts = run_concurrently(
        spark, (partial(run_and_count, name) for name in jobs)
    )
    row_counts_df = create_literal_df(
        spark, row_counts, "table_name string, target_rows bigint"
    )
    metric_cols = (
        "records_read",
        "records_quarantined",
        "target_rows",
        "records_written",
    )
    return (
        log.read()
        .unionByName(row_counts_df, allowMissingColumns=True)
        .groupBy(col("table_name").alias("stream_name"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )
