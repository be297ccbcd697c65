"""Validation against the length and NOT NULL constraints of the target's columns."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    every,
    lit,
    nullif,
    octet_length,
    when,
)
from pyspark.sql.types import StringType, StructType

from loadbay.operators.clean import JOB_TIMESTAMP_COLUMN
from loadbay.operators.conform import match_columns


class ColumnConstraint(NamedTuple):
    """A column's optional VARCHAR(n) length limit in UTF-8 bytes, and its nullability."""

    max_bytes: int | None = None
    is_nullable: bool = True


ColumnConstraints = Mapping[str, ColumnConstraint]


def parse_column_limits(
    constraints_df: DataFrame, target: StructType
) -> ColumnConstraints:
    """Parse target constraints from rows of ``column_name``, ``max_bytes`` and ``is_nullable``.

    Names must match exactly. If a column has multiple rows, the strictest constraints apply.
    """
    grouped = constraints_df.filter(col("column_name").isin(target.names)).groupBy(
        "column_name"
    )
    strictest_df = grouped.agg(
        F.min("max_bytes"), every(coalesce("is_nullable", lit(True)))
    )
    return {name: ColumnConstraint(*values) for name, *values in strictest_df.collect()}


def with_limit_violations(
    df: DataFrame, target: StructType, constraints: ColumnConstraints
) -> DataFrame:
    """Add ``too_long_columns`` and ``missing_columns``, listing each conformed row's violations.

    Each holds sorted, comma-separated column names, or null. Length limits apply only to strings.
    The job timestamp is exempt from the NOT NULL check because the load sets it.
    """
    length_checks, null_checks = [], []
    for match in sorted(
        match_columns(df.schema, target), key=lambda match: match.target.name
    ):
        name, value = match.target.name, match.converted()
        max_bytes, is_nullable = constraints.get(name, ColumnConstraint())
        if max_bytes is not None and isinstance(match.target.dataType, StringType):
            length_checks.append(when(octet_length(value) > max_bytes, name))
        if not is_nullable and name.upper() != JOB_TIMESTAMP_COLUMN:
            null_checks.append(when(value.isNull(), name))

    def format_violations(names: list[Column]) -> Column:
        return nullif(concat_ws(", ", *names), lit(""))

    return df.withColumns(
        {
            "too_long_columns": format_violations(length_checks),
            "missing_columns": format_violations(null_checks),
        }
    )
