"""Query plan optimizations that are applied only if a size check shows the table is small."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from loadbay import filesystem

BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# Skip the size estimation job if the files could expand by this factor and still be broadcast.
_DECOMPRESSION_FACTOR = 500
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MAX_LISTED_FILES = 256


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the uncompressed table is small, and a sort-merge join otherwise.

    By default, Spark uses the compressed file size, which can be a hundredth of the size in
    executor memory. In a sort-merge join, adaptive query execution splits skewed partitions.
    Estimating the size evaluates the DataFrame, so pass one that is materialized.
    """
    is_small = (
        _files_fit_within(table, BROADCAST_MAX_BYTES // _DECOMPRESSION_FACTOR)
        or _estimate_uncompressed_bytes(table) <= BROADCAST_MAX_BYTES
    )
    return broadcast(table) if is_small else table.hint("merge")


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it could fit in a single Parquet row group.

    A row group is read by one task, so this helps when per-row processing is expensive. Larger
    tables are not shuffled.
    """
    if not _files_fit_within(table, _ROW_GROUP_BYTES):
        return table
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism)


def _files_fit_within(table: DataFrame, max_bytes: int) -> bool:
    """Return whether the table is backed by a few files totaling at most ``max_bytes``."""
    files = table.inputFiles()
    if not 0 < len(files) <= _MAX_LISTED_FILES:
        return False
    sizes = (
        filesystem.size_in_bytes(table.sparkSession, unquote(file)) for file in files
    )
    return sum(sizes) <= max_bytes


def _estimate_uncompressed_bytes(table: DataFrame) -> int:
    """Return the size of the rows as JSON, which approximates in-memory size for any schema."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return table.agg(F.sum(octet_length(row_json))).first()[0] or 0
