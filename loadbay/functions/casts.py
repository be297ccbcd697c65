"""Type casts that never fail on invalid values, whether ANSI mode is on or off.

:func:`parse_strictly` is for machine-generated fields, where any unexpected format should be
reported as an error. :func:`cast_leniently` is for manually entered values.

Strings are validated against a regex before casting. The regex defines the accepted format and
keeps unparseable values out of ``try_cast``, which incurs a JVM exception for each of them.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    exists,
    format_string,
    greatest,
    isnan,
    least,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    replace,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.text import PADDING
from loadbay.functions.times import to_utc_date, utc_instant, to_utc_timestamp_ntz

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"{_DECIMAL}(?:[eE]{_INTEGER})?"
# The maximum decimal precision is 38 digits, and rounding needs one more.
_MAX_SIGNIFICANT_DIGITS = 40
_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_NTZ = rf"{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{3}})?"
_TIME_WITHOUT_ZONE = r"[+-]?\d{4,}(?:-\d\d?){0,2}(?:[ T][\d:.]*+)?"

_STRICT_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _NUMBER),
    (BooleanType, "(?i:true|false)"),
    (DateType, _DATE),
    (TimestampNTZType, _TIMESTAMP_NTZ),
    (TimestampType, _TIMESTAMP_NTZ + "Z"),
)
_INTEGER_BIT_WIDTHS = {
    ByteType(): 8,
    ShortType(): 16,
    IntegerType(): 32,
    LongType(): 64,
}


def matches_type_format(text: Column, target: DataType) -> Column:
    """Check whether the text matches the target type's format, without checking its range."""
    for type_class, pattern in _STRICT_PATTERNS:
        if isinstance(target, type_class):
            return text.rlike(rf"^{pattern}\z")
    raise ValueError(f"a text field cannot be read as {target.simpleString()}")


def parse_strictly(text: Column, target: DataType) -> Column:
    """Parse the text as the target type, returning null unless the format matches exactly.

    Integers are an optional sign and ASCII digits. Timestamps look like ``2023-04-05T06:07:08Z``
    or ``2023-04-05T06:07:08.009Z``. Padding, ``7.0`` for an integer, invalid dates and
    out-of-range values all return null.
    """
    if isinstance(target, StringType):
        return text
    normalized = _normalize_exponent(text) if isinstance(target, DecimalType) else text
    return when(matches_type_format(text, target), normalized.try_cast(target))


def find_matching_field(
    source: StructType, name: str, *, ignore_case: bool = False
) -> StructField | None:
    """Return the source field with this name, or None. Raise ``ValueError`` if it is ambiguous."""
    normalize_name = str.lower if ignore_case else str
    matches = [
        field for field in source if normalize_name(field.name) == normalize_name(name)
    ]
    if len(matches) > 1:
        raise ValueError(f"the source has {len(matches)} columns named {name!r}")
    return matches[0] if matches else None


def cast_leniently(
    value: Column,
    source: DataType,
    target: DataType,
    *,
    wrap_overflow: bool = False,
    ignore_case: bool = False,
) -> Column:
    """Cast the value to the target type, returning null if it is unparseable or out of range.

    Numeric strings may be padded. Integer casts truncate the fraction; decimals may have an
    exponent and are rounded half away from zero. Dates, ``timestamp_ntz`` values and strings
    without a time zone use UTC when cast to or from timestamps.

    With ``wrap_overflow``, a number that overflows an integer type follows non-ANSI cast
    semantics: integers keep their low bits, floating-point numbers are clamped, and NaN
    becomes 0.

    Structs, arrays and maps are cast recursively. Struct fields match by name, and missing
    ones are null. A map becomes null if the cast would produce null or duplicate keys.
    """
    if source == target:
        return value
    convert = partial(
        cast_leniently, wrap_overflow=wrap_overflow, ignore_case=ignore_case
    )

    def cast_field(target_field: StructField) -> Column:
        source_field = find_matching_field(
            source, target_field.name, ignore_case=ignore_case
        )
        if source_field is None:
            return lit(None).cast(target_field.dataType)
        return convert(
            value[source_field.name], source_field.dataType, target_field.dataType
        )

    match source, target:
        case StructType(), StructType():
            fields = (
                cast_field(target_field).alias(target_field.name)
                for target_field in target
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(
                value, lambda element: convert(element, from_type, to_type)
            )
        case MapType(), MapType():
            keys = convert(
                map_keys(value), *_to_array_types(source.keyType, target.keyType)
            )
            values = convert(
                map_values(value), *_to_array_types(source.valueType, target.valueType)
            )
            has_valid_keys = size(array_distinct(array_compact(keys))) == size(value)
            return when(has_valid_keys, map_from_arrays(keys, values))
        case StringType(), IntegralType():
            return _text_to_integer(value, target)
        case StringType(), DecimalType():
            number = when(
                value.rlike(_build_padded_pattern(_NUMBER)), _normalize_exponent(value)
            )
            return number.try_cast(target)
        case StringType(), TimestampType():
            return _text_to_timestamp(value)
        case DateType() | TimestampNTZType(), TimestampType():
            return utc_instant(value.cast("timestamp_ntz"))
        case TimestampType(), DateType():
            return to_utc_date(value)
        case TimestampType(), TimestampNTZType() | StringType():
            return to_utc_timestamp_ntz(value).cast(target)
        case DateType(), NumericType() | BooleanType():
            return lit(None).cast(target)
        case TimestampType(), BooleanType():
            return unix_micros(value) != 0
        case BooleanType(), TimestampType():
            return timestamp_micros(value.cast("bigint"))
        case FloatType() | DoubleType(), IntegralType() if wrap_overflow:
            return _wrap_integer_overflow(
                _clamp_to_bit_width(value, max(_INTEGER_BIT_WIDTHS[target], 32)), target
            )
        case NumericType(), IntegralType() if wrap_overflow:
            return _wrap_integer_overflow(value.try_cast("bigint"), target)
    return value.try_cast(target)


def is_lossy_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether :func:`cast_leniently` turns the value, or any nested value, into null.

    Like columns, struct fields missing from the target are dropped and do not count as data loss.
    """
    if source == target:
        return lit(False)
    loss_conditions = [cast_leniently(value, source, target).isNull()]
    match source, target:
        case StructType(), StructType():
            loss_conditions = [
                is_lossy_cast(
                    value[field.name], field.dataType, target[field.name].dataType
                )
                for field in source
                if field.name in target.names
            ]
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            loss_conditions = [
                exists(
                    value, lambda element: is_lossy_cast(element, from_type, to_type)
                )
            ]
        case MapType(valueType=from_type), MapType(valueType=to_type):
            loss_conditions.append(
                is_lossy_cast(map_values(value), *_to_array_types(from_type, to_type))
            )
    return value.isNotNull() & reduce(or_, loss_conditions, lit(False))


def _to_array_types(*element_types: DataType) -> list[ArrayType]:
    return [ArrayType(element_type) for element_type in element_types]


def _build_padded_pattern(pattern: str) -> str:
    return rf"^{PADDING}*+(?:{pattern}){PADDING}*+\z"


def _text_to_integer(text: Column, target: DataType) -> Column:
    has_integer_part = text.rlike(_build_padded_pattern(rf"{_INTEGER}(?:\.\d*+)?"))
    is_fraction_only = text.rlike(_build_padded_pattern(r"[+-]?\.\d++"))
    integer_part = when(has_integer_part, substring_index(text, ".", 1)).when(
        is_fraction_only, "0"
    )
    return integer_part.try_cast(target)


def _normalize_exponent(number: Column) -> Column:
    """Limit a numeric string's exponent to two digits without changing the decimal it rounds to.

    Spark's cast computes ten to the power of the exponent, so a huge exponent would stall it. The
    new exponent depends on the position of the first nonzero digit, regardless of input notation.
    """

    def extract_group(pattern: str) -> Column:
        return regexp_extract(number, pattern, 1)

    significand = replace(extract_group(r"^[^1-9eE]*+([\d.]*+)"), lit("."))
    fraction = extract_group(r"\.(\d*+)")
    exponent = extract_group(f"[eE]({_INTEGER})").try_cast("double")
    magnitude = length(significand) - length(fraction) + exponent
    clamped_exponent = greatest(
        least(magnitude, lit(_MAX_SIGNIFICANT_DIGITS)), lit(-_MAX_SIGNIFICANT_DIGITS)
    )
    digits = substring(significand, 1, _MAX_SIGNIFICANT_DIGITS)
    normalized = format_string(
        "%s0.%se%d",
        extract_group(f"^{PADDING}*+(-?)"),
        digits,
        clamped_exponent.cast("int"),
    )
    has_exponent = number.contains("e") | number.contains("E")
    return (
        when(~has_exponent, number).when(significand == "", "0").otherwise(normalized)
    )


def _text_to_timestamp(text: Column) -> Column:
    utc_timestamp = utc_instant(text.try_cast("timestamp_ntz"))
    is_tz_naive = text.rlike(_build_padded_pattern(_TIME_WITHOUT_ZONE))
    return when(is_tz_naive, utc_timestamp).otherwise(text.try_cast("timestamp_ltz"))


def _clamp_to_bit_width(number: Column, bits: int) -> Column:
    min_value = -(1 << (bits - 1))
    max_value = (1 << (bits - 1)) - 1
    return (
        when(isnan(number), 0)
        .when(number >= max_value, max_value)
        .when(number <= min_value, min_value)
        .otherwise(number.cast("bigint"))
    )


def _wrap_integer_overflow(number: Column, target: DataType) -> Column:
    shift_bits = 64 - _INTEGER_BIT_WIDTHS[target]
    return shiftright(shiftleft(number, shift_bits), shift_bits).cast(target)
