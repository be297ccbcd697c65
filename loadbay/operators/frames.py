"""DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

TypeTransforms = Mapping[type[DataType], Callable[[Column], Column]]
# One output row, mapping column names to Column expressions or literals.
Record = Mapping[str, object]
# monotonically_increasing_id() stores the row number in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def transform_values_by_type(df: DataFrame, transforms: TypeTransforms) -> DataFrame:
    """Transform values by data type, including struct fields, array elements and map values.

    Uses a single projection regardless of the column count. Columns are referenced by position,
    so their names may be duplicated, contain dots or differ only in case.
    """
    temp_names = [f"_{index}" for index in range(len(df.schema))]
    columns = [
        (
            _transform_value(col(temp_name), field.dataType, transforms).alias(
                temp_name, metadata=field.metadata
            )
            if _needs_transform(field.dataType, transforms)
            else temp_name
        )
        for temp_name, field in zip(temp_names, df.schema)
    ]
    return df.toDF(*temp_names).select(*columns).toDF(*df.columns)


def _needs_transform(data_type: DataType, transforms: TypeTransforms) -> bool:
    match data_type:
        case StructType():
            return any(
                _needs_transform(field.dataType, transforms) for field in data_type
            )
        case ArrayType():
            return _needs_transform(data_type.elementType, transforms)
        case MapType():
            return _needs_transform(data_type.valueType, transforms)
    return type(data_type) in transforms


def _transform_value(
    value: Column, data_type: DataType, transforms: TypeTransforms
) -> Column:
    if not _needs_transform(data_type, transforms):
        return value
    match data_type:
        case StructType():
            fields = [
                _transform_value(value[field.name], field.dataType, transforms).alias(
                    field.name
                )
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=inner_type):
            return transform(
                value, lambda element: _transform_value(element, inner_type, transforms)
            )
        case MapType(valueType=inner_type):
            return transform_values(
                value, lambda _, v: _transform_value(v, inner_type, transforms)
            )
    return transforms[type(data_type)](value)


def _to_struct_array(records: Iterable[Record]) -> Column:
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    if not structs:
        raise ValueError("the table has no column that this operation applies to")
    return F.array(*structs)


def explode_records(records: Iterable[Record]) -> Column:
    """Return a Spark generator that explodes each input row into one row per record."""
    return inline(_to_struct_array(records))


def summarize(
    df: DataFrame, records: Iterable[Record], by: Sequence[str] = ()
) -> DataFrame:
    """Compute records of aggregates in a single scan, returning one row per group and record."""
    summary_df = df.groupBy(*by).agg(_to_struct_array(records).alias("_records"))
    return summary_df.select(*by, inline("_records"))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Return a Spark generator that adds the columns and blocks predicate pushdown on them.

    Catalyst pushes a filter below a plain projection by inlining the projected expressions.
    For a parsed line, that repeats the parsing for every field reference.
    """
    return explode_records([columns])


def with_partition_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's zero-based index within its partition."""
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    # In a plain projection, Spark would index a small local relation before partitioning it.
    return df.select("*", pushdown_barrier({output_col: row_index}))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from plan literals, without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_type = schema.toNullable()
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    array = F.array(*structs).cast(ArrayType(row_type))
    return spark.range(0, 1, 1, 1).select(inline(array))
