"""Build slowly changing dimension (SCD Type 2) versions from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    unix_seconds,
)

from loadbay.functions.columns import named

_TIME_BUCKET_SECONDS = 60


def build_scd2_versions(
    changes: DataFrame,
    key: str,
    time_column: str,
    tie_break: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return one version per change that alters ``tracked_columns``, numbered from 1 per key.

    Changes with the same key and timestamp are deduplicated by keeping the highest ``tie_break``.
    ``valid_from`` is the change's timestamp and ``valid_to`` is the next version's. Comparisons
    are null-safe.

    Keys may be heavily skewed, so no window spans all changes of a key. Windows run within
    one-minute buckets per key, and over one summary row per bucket to propagate results between
    buckets.
    """
    event_time = col("at")
    values = col("values")
    bucket_keys = ["key", "slice"]
    bucket_window = Window.partitionBy(bucket_keys).orderBy(event_time)
    key_window = Window.partitionBy("key").orderBy("slice")
    change = struct(
        named(tie_break).alias("tie"),
        struct(*map(named, tracked_columns)).alias("values"),
    )
    deduplicated = (
        changes.groupBy(named(key).alias("key"), named(time_column).alias("at"))
        .agg(max_by(change, named(tie_break)).alias("change"))
        .select(
            "key",
            event_time,
            "change.*",
            floor(unix_seconds(event_time) / _TIME_BUCKET_SECONDS).alias("slice"),
        )
    )

    previous_values = deduplicated.groupBy(bucket_keys).agg(
        lag(max_by(values, event_time)).over(key_window).alias("carried")
    )
    version_starts = (
        deduplicated.join(previous_values.hint("merge"), bucket_keys)
        .withColumn("previous", coalesce(lag(values).over(bucket_window), "carried"))
        .filter(~values.eqNullSafe(col("previous")))
    )
    bucket_summary = version_starts.groupBy(bucket_keys).agg(
        (F.sum(count("*")).over(key_window) - count("*")).alias("earlier"),
        lead(F.min(event_time)).over(key_window).alias("next_at"),
    )
    return version_starts.join(bucket_summary.hint("merge"), bucket_keys).select(
        col("key").alias(key),
        (col("earlier") + row_number().over(bucket_window)).alias("version_no"),
        col("tie").alias(tie_break),
        "values.*",
        event_time.alias("valid_from"),
        coalesce(lead(event_time).over(bucket_window), "next_at").alias("valid_to"),
    )
