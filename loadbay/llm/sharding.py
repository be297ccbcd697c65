"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in one shard.

Spark computes the group sizes and ranks them in descending order. The packing itself only needs a
histogram of those sizes, which is small because n bytes allow fewer than sqrt(2n) distinct sizes.
The resulting plan maps ranges of ranks to shards.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
)

from loadbay.llm.bin_packing import best_fit_decreasing, find_min_capacity
from loadbay.llm.tables import stored, text_digest, text_or_empty
from loadbay.operators.ordering import with_global_row_number
from loadbay.operators.sizing import broadcast_if_small

MAX_SHARDS = 1_000_000


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the document separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position in the shard by ``doc_id``.

    Pass ``capacity`` to fill as few shards of that size as the heuristic can, or ``shards`` to
    search for the smallest capacity that fits, which gives nearly equal sizes. Rows with the same
    ``group`` key (by default, the same text) share a shard. A group that exceeds the capacity gets
    its own shard, and if there are fewer groups than shards, the trailing shards stay empty.

    ``size`` defaults to :func:`document_size`; nulls and values below 1 count as 1. Null is a valid
    group key, and ties in group size are broken by key. Duplicate rows each get a slot, and null
    ids sort first. Existing ``shard`` and ``slot`` columns are replaced; all others pass through.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = document_size() if size is None else size.cast("long")
    rows = docs.select(
        # Wrap the join key in a struct to make the join null-safe.
        struct((text_digest() if group is None else group).alias("key")).alias("group"),
        greatest(size, lit(1)).alias("size"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    group_sizes = stored(rows.groupBy("group").agg(F.sum("size").alias("size")))
    assigned = rows.join(
        _pack_groups(group_sizes, capacity, shards).hint("merge"), "group"
    )
    ordered = with_global_row_number(assigned, ["shard", "row.doc_id", "group"])
    shard_offsets = stored(ordered.groupBy("shard").agg(F.min("place").alias("first")))
    slot = (col("place") - col("first")).alias("slot")
    return ordered.join(broadcast_if_small(shard_offsets), "shard").select(
        "row.*", "shard", slot
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write each shard to a new Parquet partition ``shard=N``, sorted by ``slot``."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _pack_groups(
    group_sizes: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    counts = (
        group_sizes.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(zip(counts["size"].to_pylist(), counts["count"].to_pylist()))
    if capacity:
        shards = (
            sum(min(size, capacity) * count for size, count in histogram) // capacity
        )
    if shards > MAX_SHARDS:
        raise ValueError(f"this would make more than {MAX_SHARDS} shards")
    runs = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )

    offsets = list(accumulate((count for _, count in runs), initial=0))
    columns = {
        "shard": [shard for shard, _ in runs],
        "after": offsets[:-1],
        "last": offsets[1:],
    }
    plan = group_sizes.sparkSession.createDataFrame(
        pa.table(columns), "shard int, after long, last long"
    )
    # Bin ranks by average run length to turn the range join into an equi-join with low fan-out.
    block_size = offsets[-1] // max(len(runs), 1) + 1
    blocks = sequence(
        expr(f"(after + 1) div {block_size}"), expr(f"last div {block_size}")
    )
    plan = plan.withColumn("block", explode(blocks))
    ranked = with_global_row_number(group_sizes, [desc("size"), "group"])
    return stored(
        ranked.withColumn("block", expr(f"place div {block_size}"))
        .join(broadcast_if_small(plan), "block")
        .filter((col("place") > col("after")) & (col("place") <= col("last")))
        .select("group", "shard")
    )
