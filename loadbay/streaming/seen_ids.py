"""Deduplicate a stream without a watermark, keeping only the IDs as state.

Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. Here a partial
aggregation removes them before the shuffle. IDs are stored in sorted Parquet files, and each batch
reads only the ranges that cover its own IDs. If IDs increase over time, most history is skipped.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftright
from pyspark.sql.types import StructType

from loadbay.functions.columns import named
from loadbay.sources.table_folder import TableFolder
from loadbay.streaming.running_table import RunningAggregateTable

_RANGE_BITS = 16
_MAX_RANGES = 128


class SeenIds:
    """Track previously seen values of the integer column ``key`` in a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        table = TableFolder(spark, path, StructType().add(key, "long"))
        self._key = key
        self._ids = RunningAggregateTable(
            table, [key], lambda df: df.sortWithinPartitions(named(key))
        )

    @contextmanager
    def first_arrivals(
        self, batch_df: DataFrame, label: str
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield a DataFrame with one row per unseen ID, and the batch's total row count.

        IDs must be non-null, and rows with the same ID must be identical. IDs are committed only
        after the ``with`` block succeeds, so a batch replayed before then yields the same rows.
        """
        key = named(self._key)
        ranges = self._ranges(batch_df)
        range_filter = reduce(
            or_, (key.between(low, high) for low, high, _ in ranges), lit(False)
        )
        seen_df = (
            self._ids.table.read()
            .filter(range_filter)
            .withColumn("_is_known", lit(True))
        )
        # Avoid an anti join: Catalyst would push it below the aggregate and shuffle all duplicates.
        flagged_df = batch_df.dropDuplicates([self._key]).join(
            seen_df.hint("merge"), self._key, "left"
        )
        unseen_df = flagged_df.filter(isnull("_is_known")).drop("_is_known")
        yield unseen_df, sum(count for _, _, count in ranges)
        self._ids.merge(unseen_df.select(key), label)

    def _ranges(self, batch_df: DataFrame) -> list[tuple[int, int, int]]:
        """Return a bounded list of ``(min_id, max_id, row_count)`` ranges covering the batch."""
        key = named(self._key)
        for shift_bits in range(_RANGE_BITS, 64, 4):
            buckets = batch_df.groupBy(shiftright(key, shift_bits))
            ranges = buckets.agg(F.min(key), F.max(key), F.count("*")).head(
                _MAX_RANGES + 1
            )
            if len(ranges) <= _MAX_RANGES:
                break
        return [row[1:] for row in ranges]
