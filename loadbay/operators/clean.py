"""Row-level cleaning for database loads. All transforms are shuffle-free and support streaming."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from loadbay.functions import text, times
from loadbay.functions.casts import cast_leniently
from loadbay.operators.frames import transform_values_by_type

# Databases whose bulk loader interprets the string 'null' as NULL.
NULL_TEXT_DATABASES = frozenset({"netezza"})
JOB_TIMESTAMP_COLUMN = "JOB_TS"


def remove_nonprintable(rows: DataFrame, keep: str = "") -> DataFrame:
    """Remove control, format, private-use and unassigned characters from strings at any depth.

    Tabs and line breaks are control characters; pass ``keep="\\n\\t"`` to preserve them.
    Map keys are left unchanged because cleaning could create duplicate keys.
    """
    return transform_values_by_type(
        rows, {StringType: partial(text.without_nonprintable, keep=keep)}
    )


def escape_null_text(rows: DataFrame, database_type: str | None) -> DataFrame:
    """Append a space to the string ``null`` if the target database would load it as NULL."""
    if database_type not in NULL_TEXT_DATABASES:
        return rows
    return transform_values_by_type(rows, {StringType: text.guarded_null_text})


def clean_text(rows: DataFrame, database_type: str | None = None) -> DataFrame:
    """Remove non-printable characters, then escape any ``null`` strings in the result."""
    return escape_null_text(remove_nonprintable(rows), database_type)


def timestamps_to_text(
    rows: DataFrame, *, include_wall_clocks: bool = False
) -> DataFrame:
    """Format LTZ timestamps, and optionally NTZ ones, as UTC strings with second precision."""
    if include_wall_clocks:
        rows = transform_values_by_type(rows, {TimestampNTZType: times.utc_instant})
    return transform_values_by_type(rows, {TimestampType: times.whole_second_text})


def truncate_ltz_timestamps(rows: DataFrame) -> DataFrame:
    """Truncate LTZ timestamps to match :func:`timestamps_to_text`, preserving their type."""
    return transform_values_by_type(rows, {TimestampType: times.cut_toward_epoch})


def floor_timestamps(rows: DataFrame) -> DataFrame:
    """Round all LTZ and NTZ timestamps down to whole seconds."""
    transforms = {
        TimestampType: times.floor_instant,
        TimestampNTZType: times.floor_wall_clock,
    }
    return transform_values_by_type(rows, transforms)


def find_job_timestamp_column(rows: DataFrame) -> str | None:
    """Return the job timestamp column's name in its original case, or None if it is missing."""
    return next(
        (name for name in rows.columns if name.upper() == JOB_TIMESTAMP_COLUMN), None
    )


def add_job_timestamp(rows: DataFrame) -> DataFrame:
    """Append a job timestamp column unless one already exists.

    Spark evaluates the time once per action or micro-batch, so retried tasks write the same value.
    """
    if find_job_timestamp_column(rows):
        return rows
    return rows.withColumn(JOB_TIMESTAMP_COLUMN, current_timestamp())


def refresh_job_timestamp(rows: DataFrame) -> DataFrame:
    """Set the job timestamp column, if present, to the current time, preserving its type."""
    name = find_job_timestamp_column(rows)
    if name is None:
        return rows
    now = cast_leniently(
        current_timestamp(), TimestampType(), rows.schema[name].dataType
    )
    return rows.withColumn(name, now)
