"""Type inference for string columns.

Each value is assigned the narrowest type it fits. The narrowest and widest of these determine
the column's type, so the result does not depend on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from loadbay.functions.casts import cast_leniently, matches_type_format, parse_strictly
from loadbay.functions.columns import named
from loadbay.operators.frames import explode_records, create_literal_df, summarize

# Numeric types are ordered from narrowest to widest, and date widens to timestamp.
_TYPE_NAMES = (
    "int",
    "bigint",
    "decimal(38,0)",
    "double",
    "date",
    "timestamp",
    "boolean",
    "string",
)
_INT, _BIGINT, _LONG_INTEGER, _DOUBLE, _DATE, _TIMESTAMP, _BOOLEAN, _STRING = range(8)
_SAMPLE_ROWS = 5_000
_NOT_FINITE = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
# A date and time, with optional seconds (up to microsecond precision) and an optional UTC offset.
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*+)?)?"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def _narrowest_type(text: Column, everyday_shapes: bool = False) -> Column:
    bigint_value = text.try_cast("bigint")
    # Nine digits always fit an int, so most integers need no cast.
    fits_int = (octet_length(text) <= 9) | bigint_value.between(-(2**31), 2**31 - 1)
    integer_type = when(fits_int, _INT).when(bigint_value.isNotNull(), _BIGINT)
    is_double = matches_type_format(text, DoubleType())
    is_timestamp = matches_type_format(text, TimestampType())
    is_date = lit(False)
    overflow_type = lit(_DOUBLE)
    if everyday_shapes:
        is_double = is_double | text.isin(*_NOT_FINITE)
        is_timestamp = text.rlike(_LENIENT_TIMESTAMP_PATTERN)
        is_date = parse_strictly(text, DateType()).isNotNull()
        fits_decimal = text.rlike(r"^[+-]?0*+\d{0,38}\z")
        overflow_type = when(fits_decimal, _LONG_INTEGER).otherwise(_STRING)
    return (
        when(
            matches_type_format(text, LongType()), integer_type.otherwise(overflow_type)
        )
        .when(is_timestamp & text.try_cast("timestamp_ltz").isNotNull(), _TIMESTAMP)
        .when(is_double, _DOUBLE)
        .when(is_date, _DATE)
        .when(matches_type_format(text, BooleanType()), _BOOLEAN)
        .when(text.isNotNull(), _STRING)
    )


def _common_type(value_type: Column) -> Column:
    narrowest = F.min(value_type)
    widest = F.max(value_type)
    all_numeric = widest <= _DOUBLE
    all_temporal = (narrowest >= _DATE) & (widest <= _TIMESTAMP)
    return when(all_numeric | all_temporal | (narrowest == widest), widest).otherwise(
        _STRING
    )


def _type_name(value_type: Column) -> Column:
    return lit(list(_TYPE_NAMES))[value_type]


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the narrowest common type and non-null count for each group and string column.

    The candidate types are int, bigint, double, timestamp, boolean and string, in the strict
    formats that a validated load accepts. An all-null column is inferred as string.
    """
    value_types_df = df.select(
        *by, *(_narrowest_type(named(name)).alias(name) for name in columns)
    )
    column_stats = (
        {
            "column_name": name,
            "inferred_type": _type_name(_common_type(named(name))),
            "value_count": count(named(name)),
        }
        for name in columns
    )
    return summarize(value_types_df, column_stats, by)


def apply_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type that fits all its values.

    In addition to the formats :func:`infer_types` supports, this recognises dates, common
    timestamp formats (UTC unless an offset is given), NaN and infinities. Integers beyond 64 bits
    become decimals, or remain strings if they exceed the maximum decimal precision.

    A single value that fits no other type makes its column a string. Columns with no such value
    in the first rows are scanned eagerly in full; if there are none, the scan is skipped.
    """
    candidates, casts = _find_non_string_candidates(df), {}
    if candidates:
        # Unpivot so the generated code stays small enough to compile for any number of columns.
        unpivoted_df = df.select(posexplode(array(*map(named, candidates))))
        value_types_df = unpivoted_df.select(
            "pos", _infer_lenient_type(col("col")).alias("type")
        )
        inferred_types = dict(
            value_types_df.groupBy("pos").agg(_common_type(col("type"))).collect()
        )
        casts = {
            name: _cast_to_inferred_type(named(name), inferred_types[index])
            for index, name in enumerate(candidates)
        }
    return df.select(*(casts.get(name, named(name)).alias(name) for name in df.columns))


def _infer_lenient_type(text: Column) -> Column:
    return _narrowest_type(text, everyday_shapes=True)


def _find_non_string_candidates(df: DataFrame) -> list[str]:
    values = array(*map(named, df.columns))
    is_string = transform(values, lambda value: _infer_lenient_type(value) == _STRING)
    sample_flags = [flags for (flags,) in df.select(is_string).head(_SAMPLE_ROWS)]
    return [
        name for name, flags in zip(df.columns, zip(*sample_flags)) if not any(flags)
    ]


def _cast_to_inferred_type(text: Column, value_type: int) -> Column:
    if value_type == _TIMESTAMP:
        return cast_leniently(text, StringType(), TimestampType())
    return text.cast(_TYPE_NAMES[value_type])


def guess_types(sample_df: DataFrame, min_match_ratio: float = 0.9) -> DataFrame:
    """Suggest a type for each sampled string column, for a load that quarantines invalid rows.

    ``guessed_type`` is the first type that matches at least ``min_match_ratio`` of the non-null
    values; integers are int only if none requires bigint. ``fit_share`` is the fraction matched,
    or null if there are no values. ``inferred_type`` fits all of the ``sampled_values``.
    """
    # An all-null row lists every column even for an empty sample, without affecting the counts.
    null_row_df = create_literal_df(
        sample_df.sparkSession, [[None] * len(sample_df.columns)], sample_df.schema
    )
    unpivoted_df = (
        sample_df.unionByName(null_row_df)
        .select(
            explode_records(
                {"column_name": name, "text": named(name)} for name in sample_df.columns
            )
        )
        .withColumn("value_type", _narrowest_type(col("text")))
    )
    value_type = col("value_type")
    value_count = count(value_type)

    def try_type_range(min_type: int, max_type: int) -> Column:
        in_range = value_type.between(min_type, max_type)
        match_ratio = try_divide(count_if(in_range), value_count)
        widest = F.max(when(in_range, value_type))
        return when(
            match_ratio >= min_match_ratio,
            struct(widest.alias("type"), match_ratio.alias("share")),
        )

    guess = coalesce(
        try_type_range(_INT, _BIGINT),
        try_type_range(_INT, _DOUBLE),
        try_type_range(_TIMESTAMP, _TIMESTAMP),
        try_type_range(_BOOLEAN, _BOOLEAN),
        struct(lit(_STRING).alias("type"), when(value_count > 0, 1.0).alias("share")),
    )
    return unpivoted_df.groupBy("column_name").agg(
        _type_name(guess["type"]).alias("guessed_type"),
        guess["share"].alias("fit_share"),
        _type_name(_common_type(value_type)).alias("inferred_type"),
        value_count.alias("sampled_values"),
    )
