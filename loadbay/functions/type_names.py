"""Reasoning about types that are recorded as text, like ``bigint`` or ``decimal(10,2)``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when, zeroifnull

_DECIMAL = r"^decimal\((\d\d?),(\d\d?)\)\z"


def _extract_decimal_argument(type_name: Column, group_index: int) -> Column:
    return nullif(regexp_extract(type_name, _DECIMAL, group_index), lit("")).cast("int")


def _scale(type_name: Column) -> Column:
    return zeroifnull(_extract_decimal_argument(type_name, 2))


def _max_integer_digits(type_name: Column) -> Column:
    """Return the maximum number of integer digits, or null unless the type is an exact numeric."""
    return (
        when(type_name == "tinyint", 3)
        .when(type_name == "smallint", 5)
        .when(type_name == "int", 10)
        .when(type_name == "bigint", 19)
        .otherwise(_extract_decimal_argument(type_name, 1) - _scale(type_name))
    )


def is_lossless_conversion(target: Column, source: Column) -> Column:
    """Check whether every value of the source type is known to cast losslessly to the target."""
    digits = _max_integer_digits(source)
    scale = _scale(source)
    is_lossless = (
        when(target == source, True)
        .when(target == "string", ~source.contains("<") & (source != "binary"))
        .when(target.isin("timestamp", "timestamp_ntz"), source == "date")
        .when(target == "double", (source == "float") | ((digits <= 15) & (scale == 0)))
        .when(
            target.rlike(_DECIMAL),
            (digits <= _max_integer_digits(target)) & (scale <= _scale(target)),
        )
        .otherwise((digits < _max_integer_digits(target)) & (scale == 0))
    )
    return is_lossless.eqNullSafe(True)
