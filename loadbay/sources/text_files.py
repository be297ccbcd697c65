"""Read and write text files as DataFrames with a single ``line`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from loadbay import filesystem
from loadbay.operators.frames import with_partition_row_index

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, glob or folder (recursively). Large files are split across tasks."""
    filesystem.require_inputs(spark, path)
    return spark.read.text(str(path), recursiveFileLookup=True).toDF("line")


def with_byte_order_mark(line: Column, opens_file: Column) -> Column:
    """Prepend a byte order mark (BOM) if the first line of a file starts with U+FEFF.

    Readers strip a U+FEFF at the start of a file as a BOM, so the extra one lets the line
    round-trip unchanged.
    """
    needs_bom = opens_file & line.startswith(_BYTE_ORDER_MARK)
    return when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines to a new folder, one file per partition."""
    line = with_byte_order_mark(col("line"), opens_file=col("position") == 0)
    indexed_df = with_partition_row_index(lines.select("line"), "position")
    indexed_df.select(line).write.option("maxRecordsPerFile", 0).text(str(path))
