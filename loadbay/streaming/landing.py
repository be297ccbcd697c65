"""Read a landing folder as a stream. Files may land at any depth, but must appear atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

# By default, Spark ignores files more than a week older than the newest one. A file moved here
# with its modification time preserved can easily be that old.
_ANY_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_ANY_AGE,
        recursiveFileLookup=True,
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream text or CSV files from a landing folder as ``file_name`` and ``line`` columns."""
    lines_df = _create_stream_reader(spark, files_per_batch).text(str(folder))
    return lines_df.select("_metadata.file_name", col("value").alias("line"))


def read_parquet_stream(
    spark: SparkSession, folder: str, files_per_batch: int, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a landing folder using the given schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(str(folder))
    )
