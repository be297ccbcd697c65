"""Parsing of headerless, single-line CSV records from the ``line`` column.

Fields are comma-delimited and may be double-quoted, with backslash escapes inside quotes. Nothing
is trimmed, and empty or missing fields are null. Parsing from lines preserves the raw text for
quarantine, and works for files, streams and archive tables alike.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, when
from pyspark.sql.types import StringType, StructType

from loadbay.functions.casts import parse_strictly
from loadbay.functions.columns import named
from loadbay.functions.csv_fields import unquote_field, split_raw_fields
from loadbay.functions.repair import (
    has_only_empty_extra_fields,
    repair_field,
    repair_separators,
)
from loadbay.functions.text import is_blank
from loadbay.operators.frames import pushdown_barrier

WRONG_FIELD_COUNT = "field_count"
_RAW_FIELDS_COL = "_written_fields"


def positional_names(num_fields: int) -> list[str]:
    """Return Spark's default column names for a headerless file: ``_c0``, ``_c1`` and so on."""
    return [f"_c{index}" for index in range(num_fields)]


def skip_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines (no characters above U+0020), which do not count as records."""
    return lines_df.filter(~is_blank(col("line")))


def split_lines(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add the first ``num_fields`` fields as strings, and a ``width_ok`` field count check.

    Lines without quotes take a fast path that splits on commas and yields the same fields.
    """
    line = col("line")
    raw_fields = when(line.contains('"'), split_raw_fields(line)).otherwise(
        split(line, ",")
    )
    return _with_fields(
        lines_df, raw_fields, num_fields, width_ok=size(_RAW_FIELDS_COL) == num_fields
    )


def parse_text_records(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse non-blank lines into string columns, assigning ``names`` by position."""
    fields_df = split_lines(skip_blank_lines(lines_df), len(names))
    return fields_df.select(positional_names(len(names))).toDF(*names)


def _with_fields(
    lines_df: DataFrame, raw_fields: Column, num_fields: int, width_ok: Column
) -> DataFrame:
    names = positional_names(num_fields)
    unquoted_fields = {
        name: unquote_field(get(_RAW_FIELDS_COL, index))
        for index, name in enumerate(names)
    }
    return (
        lines_df.withColumn(_RAW_FIELDS_COL, raw_fields)
        .withColumns({**unquoted_fields, "width_ok": width_ok})
        .withColumns({name: when(col(name) != "", col(name)) for name in names})
        .drop(_RAW_FIELDS_COL)
    )


def cast_fields(schema: StructType) -> dict[str, Column]:
    """Map each schema field name to a cast of its positional column; invalid values become null."""
    return {
        field.name: parse_strictly(col(source_col), field.dataType)
        for source_col, field in zip(positional_names(len(schema)), schema)
    }


def _split_and_repair(lines_df: DataFrame, schema: StructType) -> DataFrame:
    num_fields = len(schema)
    repaired_fields = {
        source_col: repair_field(col(source_col), field.dataType)
        for source_col, field in zip(positional_names(num_fields), schema)
    }
    width_ok = has_only_empty_extra_fields(col(_RAW_FIELDS_COL), num_fields)
    fields_df = _with_fields(
        lines_df, repair_separators(col("line")), num_fields, width_ok
    )
    return fields_df.withColumns(repaired_fields)


def validate_lines(
    lines_df: DataFrame, schema: StructType, *, repair: bool = False
) -> DataFrame:
    """Add the schema's typed fields and a rejection ``reason``, which is null for valid lines.

    The reason is ``field_count``, or else the first error in field order: ``missing_<field>`` if
    a non-nullable field is empty, or ``bad_<field>`` if a field cannot be parsed. With ``repair``,
    the errors listed in :mod:`loadbay.functions.repair` are corrected before validation.
    """
    reserved_names = {
        name.lower() for name in [*lines_df.columns, "reason", "width_ok"]
    }
    collisions = [name for name in schema.names if name.lower() in reserved_names]
    if collisions:
        raise ValueError(
            f"rename these fields, whose names are taken: {', '.join(collisions)}"
        )
    fields_df = (
        _split_and_repair(lines_df, schema)
        if repair
        else split_lines(lines_df, len(schema))
    )
    typed_df = fields_df.withColumns(cast_fields(schema))
    typed_values = {name: named(name) for name in schema.names}
    reason = when(~col("width_ok"), WRONG_FIELD_COUNT)
    for source_col, field in zip(positional_names(len(schema)), schema):
        text = col(source_col)
        if not field.nullable:
            reason = reason.when(text.isNull(), f"missing_{field.name}")
        if not isinstance(field.dataType, StringType):
            parse_failed = text.isNotNull() & typed_values[field.name].isNull()
            reason = reason.when(parse_failed, f"bad_{field.name}")
    return typed_df.select(
        *map(named, lines_df.columns),
        pushdown_barrier({**typed_values, "reason": reason}),
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the parsed fields of valid lines, preceded by any passthrough columns."""
    return validated_df.filter(col("reason").isNull()).drop("line", "reason")


def get_rejected_lines(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the raw invalid lines with their rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).drop(*schema.names)
