"""Helpers for column references and large-scale aggregations."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

_SKETCH_MERGE_BUCKETS = 512


def named(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_in_set(value: Column, candidates: Collection[str | int]) -> Column:
    """Check whether the value is in ``candidates``, which is hashed once and may be empty."""
    return value.isin(sorted(candidates)) if candidates else lit(False)


def sketch_merge_salt() -> Column:
    """Return a salt column for two-stage aggregation of per-task sketches.

    A global aggregate sends every input partition's sketch to one task, which does not scale to a
    million partitions. Grouping by the salt first leaves that task one sketch per bucket.
    """
    return (spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("_lane")


def sum_hashes(hash_col: Column) -> Column:
    """Sum hashes without overflow into an order-independent, duplicate-sensitive checksum."""
    return F.sum(hash_col.cast("decimal(28,0)"))
