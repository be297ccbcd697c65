"""Write and read headerless CSV exports.

A plain export is what most consumers expect: strings are trimmed, empty strings and nulls are
indistinguishable, and timestamps have millisecond precision. A lossless export preserves every
value exactly.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr, when
from pyspark.sql.types import StringType, StructType

from loadbay import filesystem
from loadbay.operators.frames import transform_values_by_type

# Without an explicit line separator, the reader may mistake a CR inside a value for one.
_PLAIN_OPTIONS = {"lineSep": "\n", "timeZone": "UTC"}
_LOSSLESS_OPTIONS = {
    **_PLAIN_OPTIONS,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so limit their size.
_RECORDS_PER_FILE = 1_000_000


class ExportError(RuntimeError):
    """Raised when an export cannot be written."""


def export_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    *,
    single_file: bool = False,
    lossless: bool = False,
) -> str:
    """Write the rows to ``<folder>/<name>.csv`` and return the output path.

    Existing exports are never overwritten: if the path exists, a UUID is appended to the name.
    Tasks write in parallel unless ``single_file`` is set, which is only suitable for small tables.
    """
    path = filesystem.join(folder, f"{name}.csv")
    if filesystem.exists(rows.sparkSession, path):
        path = filesystem.join(folder, f"{name}-{uuid.uuid4()}.csv")
    if lossless:
        rows = transform_values_by_type(rows, {StringType: _escape_null_marker})
    if single_file:
        # Unlike coalesce, repartition preserves upstream parallelism.
        rows = rows.repartition(1)
    # Without quoting, a string could start a file with U+FEFF, which readers strip as a byte order
    # mark, and a null in a single-column table would become a blank line, which they skip.
    quote_all = isinstance(rows.schema[0].dataType, StringType) or len(rows.schema) == 1
    options = _LOSSLESS_OPTIONS if lossless else _PLAIN_OPTIONS
    writer = rows.write.options(
        **options, maxRecordsPerFile=0 if single_file else _RECORDS_PER_FILE
    )
    try:
        writer.csv(path, mode="errorifexists", quoteAll=quote_all)
    except (PySparkException, Py4JJavaError) as error:
        raise ExportError(f"could not write export {name!r} to {path}") from error
    return path


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, *, lossless: bool = False
) -> DataFrame:
    """Read a CSV export. Values may span lines, so each file is read by a single task."""
    filesystem.require_inputs(spark, path)
    options = _LOSSLESS_OPTIONS if lossless else _PLAIN_OPTIONS
    df = spark.read.options(**options).csv(path, schema=schema, multiLine=True)
    return (
        transform_values_by_type(df, {StringType: _unescape_null_marker})
        if lossless
        else df
    )


def _is_like_null_marker(text: Column) -> Column:
    """Check whether the string is one or more backslashes followed by an N.

    These strings are escaped with an extra backslash on write. Quoting is not enough, because the
    reader parses the null marker as null even when it is quoted.
    """
    return text.startswith("\\") & text.rlike(r"^\\++N\z")


def _escape_null_marker(text: Column) -> Column:
    return when(_is_like_null_marker(text), concat(lit("\\"), text)).otherwise(text)


def _unescape_null_marker(text: Column) -> Column:
    return when(_is_like_null_marker(text), substr(text, lit(2))).otherwise(text)
