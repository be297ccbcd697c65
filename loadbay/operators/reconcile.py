"""Source-to-target reconciliation to verify data integrity after a load or export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.functions.columns import sum_hashes, named
from loadbay.operators.frames import create_literal_df
from loadbay.operators.schema_gate import require_same_schema

WHOLE_ROW_MARKER = "*"


def reconcile(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each column's non-null count on both sides and whether its checksums match.

    An extra row named ``*`` compares whole rows, which also detects values swapped between rows.
    Checksums are order-independent sums of 64-bit hashes. They need no join key or full shuffle,
    and detect differences with very high probability.
    """
    require_same_schema(target_df.schema, source_df.schema)
    indexed_names = list(enumerate([*source_df.columns, WHOLE_ROW_MARKER]))
    return (
        create_literal_df(
            source_df.sparkSession, indexed_names, "position int, column_name string"
        )
        .join(
            _compute_checksums(source_df, source_df.columns).alias("source"),
            "position",
            "left",
        )
        .join(
            _compute_checksums(target_df, source_df.columns).alias("copy"),
            "position",
            "left",
        )
        .select(
            "column_name",
            zeroifnull("source.values").alias("source_values"),
            zeroifnull("copy.values").alias("copy_values"),
            equal_null("source.checksum", "copy.checksum").alias("matches"),
        )
    )


def _compute_checksums(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Compute the non-null count and checksum per ``position``; the last covers whole rows."""
    columns = [named(name) for name in column_names]
    # Hashing the columns directly would skip nulls, so (1, null) and (null, 1) would collide.
    row_hash = xxhash64(*map(xxhash64, columns))
    hashes = array(
        *(when(column.isNotNull(), xxhash64(column)) for column in columns), row_hash
    )
    return (
        df.select(posexplode(hashes).alias("position", "hashed"))
        .groupBy("position")
        .agg(
            count("hashed").alias("values"), sum_hashes(col("hashed")).alias("checksum")
        )
    )
