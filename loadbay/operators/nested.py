"""Conversion between nested records and the flat rows of CSV files and SQL tables."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

from loadbay.functions.columns import named


def flat_schema(schema: StructType) -> StructType:
    """Return the schema with structs recursively flattened. Field names are not prefixed."""
    fields = []
    for field in schema:
        is_struct = isinstance(field.dataType, StructType)
        fields += flat_schema(field.dataType) if is_struct else [field]
    return StructType(fields)


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns. A null struct yields null fields."""
    return df.select(*_leaves(df.schema, named))


def _leaves(
    schema: StructType, get_column: Callable[[str], Column]
) -> Iterator[Column]:
    for field in schema:
        column = get_column(field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, column.getField)
        else:
            yield column.alias(field.name)


def nest_columns(flat_df: DataFrame, schema: StructType) -> DataFrame:
    """Nest flat columns into the schema's structs by position. The structs are never null."""
    temp_names = [f"_{index}" for index in range(len(flat_schema(schema)))]
    remaining_names = iter(temp_names)

    def build_column(field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            return struct(*map(build_column, field.dataType)).alias(field.name)
        return col(next(remaining_names)).alias(field.name)

    return flat_df.toDF(*temp_names).select(*map(build_column, schema))
