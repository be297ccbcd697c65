"""Room for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job needs to read twice goes there, not onto executors, so that losing an executor
never loses data or changes a result.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadbay import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks as threads in a single local JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="loadbay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return filesystem.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the ``with`` block exits."""
    temp_dir = new_temp_path(spark, prefix)
    fs, hadoop_path = filesystem.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This also gives the planner size statistics. Files are written under ``base_dir``, which
    defaults to the shared directory.
    """
    spark = df.sparkSession
    path = filesystem.join(
        base_dir or get_shared_folder(spark), f"stage-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of the DataFrame, preserving its partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
