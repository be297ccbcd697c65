"""Primary and foreign key checks for tables that do not enforce these constraints.

To mitigate skew, rows are first grouped by the key plus other columns, which spreads a hot key
over many tasks. Only the partial counts are then aggregated by the key itself.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from loadbay.functions.columns import named
from loadbay.operators.sizing import broadcast_if_small


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, foreign_key: str, how: str = "left"
) -> DataFrame:
    """Join on ``df.<foreign_key> = lookup_df.id``, keeping the left columns first and in order."""
    right_df = broadcast_if_small(lookup_df).withColumnRenamed("id", "_entry_id")
    return df.join(right_df, named(foreign_key) == col("_entry_id"), how).drop(
        "_entry_id"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys, distinguishing exact duplicates from conflicting versions."""
    return (
        df.filter(named(key).isNotNull())
        .groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(named(key))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
        .withColumn("conflicting", col("version_count") > 1)
    )


def find_orphan_keys(
    df: DataFrame, key: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values that have no match in their lookup tables.

    ``lookups`` maps each foreign key column to its table. ``row_count`` counts the rows with the
    orphaned value, and ``key_count`` counts their distinct non-null keys.
    """
    orphan_dfs = [
        join_lookup(
            df.filter(named(foreign_key).isNotNull()),
            lookup_df,
            foreign_key,
            "left_anti",
        ).select(
            lit(foreign_key).alias("column_name"),
            named(foreign_key).alias("missing_id"),
            named(key),
        )
        for foreign_key, lookup_df in lookups.items()
    ]
    return (
        reduce(DataFrame.unionByName, orphan_dfs)
        .groupBy("column_name", "missing_id")
        .agg(
            count("*").alias("row_count"), count_distinct(named(key)).alias("key_count")
        )
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between ``old_df`` and ``new_df``.

    Rows are compared as multisets on all columns of ``old_df``, using null-safe equality.
    """
    columns = [named(name) for name in old_df.columns]
    combined_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.select(*columns, lit(True).alias("_is_new"))
    )
    is_new = col("_is_new")
    old_count = col("old_rows")
    new_count = col("new_rows")
    version_counts_df = combined_df.groupBy(*columns).agg(
        count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    )
    key_counts_df = version_counts_df.groupBy(named(key)).agg(
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        bool_or(old_count != new_count).alias("_differs"),
    )
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return key_counts_df.filter("_differs").select(
        named(key), change_type.alias("effect"), old_count, new_count
    )
