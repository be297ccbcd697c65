"""Helpers for normalizing document tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from loadbay.functions.columns import named
from loadbay.operators.frames import pushdown_barrier
from loadbay.session import SKEW_JOIN_SETTINGS, temporary_settings
from loadbay.workspace import materialize

_STAGE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # Otherwise shuffle files stay on disk until their plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_TEXT_BUFFER_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 64,
    "parquet.read.allocation.size": 256 * 1024,
    # Vectored reads ignore the allocation size and load all text in a row group into one array.
    "parquet.hadoop.vectored.io.enabled": False,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size": 128 * 1024,
    # By default the writer buffers 100 rows, however large, before checking these size limits.
    "parquet.page.size.row.check.min": 10,
}


def configure_text_buffers(spark: SparkSession) -> None:
    """Configure small Parquet read and write buffers without overriding user settings.

    Spark's defaults (4096-row batches, 128 MB row groups) suit small rows. With full documents,
    they grow the executor JVM's heap, which stays allocated while Python workers run alongside it.
    The settings persist for the session because lazy results are only read and written later.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for key, value in _TEXT_BUFFER_SETTINGS.items():
        if spark.conf.get(key, None) is None and hadoop_conf.get(key) is None:
            spark.conf.set(key, value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return a deterministic, non-null 128-bit hash of the ``text`` column."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def rename_columns_by_position(docs: DataFrame) -> DataFrame:
    """Rename every column except ``text`` by its position to avoid name collisions."""
    names = [
        "text" if name.lower() == "text" else f"_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame in the shared folder and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, folder)


def materialize_narrow(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like :func:`stored`, but for rows that are much smaller than their source text.

    Writes one file per core instead of one for each of the many shuffle partitions text requires.
    """
    return stored(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism), folder
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate that grows with the corpus for a join on a skewed key.

    Adaptive query execution only splits skewed partitions if both join inputs come directly from
    their own shuffle. Passing the columns through a generator prevents the join from reusing the
    aggregation's shuffle.
    """
    columns = {name: named(name) for name in aggregated_df.columns}
    return aggregated_df.select(pushdown_barrier(columns)).hint("merge")
