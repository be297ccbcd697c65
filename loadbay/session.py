"""Helpers for creating, configuring and using a Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins too large to broadcast rely on adaptive query execution (AQE) to split skewed partitions,
# even if that adds a shuffle for the next aggregation.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_SETTINGS,
    # Spark's default, INT96, is slower to write and has no statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# These can only be set at session startup.
_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression makes wide tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
_MAX_PARTITIONS = 100_000
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024

Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` and ``settings`` override its SQL defaults."""
    settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate a partition count that uses all cores and keeps partitions moderately sized."""
    num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to suit the input size, unless already configured.

    AQE coalesces small partitions, but never adds partitions to an aggregation.
    """
    num_partitions = estimate_partition_count(spark, input_bytes)
    needs_more_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) < num_partitions
    )
    if needs_more_partitions and spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None:
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


def concurrent_writer_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let a task write two Parquet partitions at once without sorting.

    The row group size is halved, so the two writers use the same memory as one.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    row_group_bytes = hadoop_conf.getLong(
        "parquet.block.size", _DEFAULT_ROW_GROUP_BYTES
    )
    return {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        "parquet.block.size": str(row_group_bytes // 2),
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within the ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave cores idle.

    Waits for all actions to finish before returning the results or raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
