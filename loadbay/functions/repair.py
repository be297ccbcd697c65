"""Repair malformed CSV lines whose intended values are unambiguous.

Handles common spreadsheet export artifacts: semicolon separators, extra empty fields, space-padded
numbers and timestamps, and integers formatted like ``54.0``. Ambiguous cases, such as a timestamp
without a time zone or a truncated line, are not repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    lit,
    nullif,
    regexp_replace,
    size,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from loadbay.functions.csv_fields import split_raw_fields


def repair_separators(line: Column) -> Column:
    """Split a line into raw fields, on semicolons if one precedes all commas, else on commas."""
    uses_semicolons = substring_index(line, ",", 1).contains(";")
    return when(uses_semicolons, split_raw_fields(line, ";")).otherwise(
        split_raw_fields(line)
    )


def has_only_empty_extra_fields(fields: Column, num_fields: int) -> Column:
    """Check that there are at least ``num_fields`` raw fields and that any extra ones are empty."""
    extra_fields = F.slice(fields, num_fields + 1, size(fields))
    return (size(fields) >= num_fields) & (
        size(array_except(extra_fields, lit(["", '""']))) == 0
    )


def repair_field(text: Column, data_type: DataType) -> Column:
    """Trim spaces and strip a zero fraction from integers. String fields are left unchanged."""
    if isinstance(data_type, StringType):
        return text
    text = nullif(trim(text), lit(""))
    if isinstance(data_type, IntegralType):
        return regexp_replace(text, r"(?<=\d)\.0++\z", "")
    return text
