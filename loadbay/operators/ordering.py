"""Distributed row numbering and lag for data too large to sort in one task.

A window function processes each window partition in a single task. Here the data is instead
range-partitioned into roughly equal sizes, each partition is processed independently, and one
summary row per partition propagates results across boundaries. The partitions are checkpointed
because their range bounds are sampled and would differ if recomputed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, spark_partition_id

from loadbay.operators.frames import with_partition_row_index
from loadbay.workspace import checkpoint_partitions


def _sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = with_partition_row_index(sorted_df, "_row").withColumn(
        "_slice", spark_partition_id()
    )
    return checkpoint_partitions(indexed_df)


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally by ``order`` and prepend ``place``, a consecutive row number starting at 1."""
    partitioned_df = _sort_into_partitions(df, order)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=1,
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = offset_array[col("_slice")] + col("_row")
    return partitioned_df.select(row_number.alias("place"), "*").drop("_slice", "_row")


def with_previous_value(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next lower ``value_col`` in each group as ``output_col``, or null for the lowest.

    Both input columns must be non-null, and values must be unique within a group.
    """
    partitioned_df = _sort_into_partitions(df, [group_col, value_col])
    previous_partition_max = lag(F.max(value_col)).over(
        Window.partitionBy(group_col).orderBy("_slice")
    )
    boundaries_df = partitioned_df.groupBy(group_col, "_slice").agg(
        previous_partition_max.alias("_carried")
    )
    local_lag = lag(value_col).over(
        Window.partitionBy(group_col, "_slice").orderBy(value_col)
    )
    return (
        partitioned_df.join(boundaries_df, [group_col, "_slice"])
        .withColumn(output_col, coalesce(local_lag, "_carried"))
        .drop("_slice", "_row", "_carried")
    )
