"""Read headerless CSV input files with one record per line.

See :mod:`loadbay.operators.records` for the format. Every non-blank line becomes a row, and extra
fields are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from loadbay.functions.csv_fields import split_raw_fields
from loadbay.operators.records import positional_names, parse_text_records, cast_fields
from loadbay.sources.sampling import sample_files
from loadbay.sources.text_files import read_lines


def get_max_field_count(spark: SparkSession, path: str) -> int:
    """Return the maximum field count per line. At this width, :func:`read_raw` drops no fields."""
    field_count = size(split_raw_fields(col("line")))
    return read_lines(spark, path).agg(F.max(field_count)).first()[0] or 1


def read_raw(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read the first ``num_fields`` fields as string columns named ``_c0``, ``_c1`` and so on."""
    return read_named(spark, path, positional_names(num_fields))


def read_named(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read fields as strings, assigning ``column_names`` by position."""
    return parse_text_records(read_lines(spark, path), column_names)


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read fields and apply ``schema`` by position. Values that fail to cast become null."""
    columns = (column.alias(name) for name, column in cast_fields(schema).items())
    return read_raw(spark, path, len(schema)).select(*columns)


def read_sample(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`read_named`, but sample each record with probability ``fraction``.

    Files are sampled before lines, so most files in an input with many files are never opened.
    """
    lines_df = sample_files(spark, path, spark.read.text, fraction, seed).toDF("line")
    return parse_text_records(lines_df, column_names)
