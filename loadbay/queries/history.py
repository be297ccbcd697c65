"""Queries over the schema history and run events recorded by previous loads."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import schema_history
from loadbay.operators.run_metrics import aggregate_daily_health, aggregate_run_totals
from loadbay.queries.datasets import read_table


def schema_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the source and target schemas of each recorded load were in sync.

    The three checks are increasingly strict: names, then types, then nullability and metadata too.
    """
    return schema_history.check_schema_sync(
        read_table(spark, data_dir, "schema_fields")
    )


def schema_column_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names missing from either the source or the target of each load."""
    return schema_history.compute_column_deltas(
        read_table(spark, data_dir, "schema_fields")
    )


def schema_field_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full column definitions that differ between each load's source and target."""
    return schema_history.compute_definition_deltas(
        read_table(spark, data_dir, "schema_fields")
    )


def schema_conform_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per load, whether conforming each mismatched column is safe or loses data."""
    return schema_history.predict_conform_effects(
        read_table(spark, data_dir, "schema_fields")
    )


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's source schema drift between consecutive loads."""
    return schema_history.detect_source_drift(
        read_table(spark, data_dir, "schema_fields")
    )


def run_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read and written by each job run, with its start and end times.

    Totals include failed attempts to reflect all work done; ``records_written_ok`` excludes them.
    """
    return aggregate_run_totals(read_table(spark, data_dir, "run_events"))


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unfinished runs, empty runs and wasted writes per application and day."""
    return aggregate_daily_health(run_record_totals(spark, data_dir))
