"""Data quality checks for incoming files, as rows of ``file_name``, ``landed_at`` and ``line``."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay.functions.columns import sum_hashes, named
from loadbay.functions.text import is_blank
from loadbay.operators.records import WRONG_FIELD_COUNT, validate_lines
from loadbay.operators.sizing import broadcast_if_small
from loadbay.session import SKEW_JOIN_SETTINGS, temporary_settings
from loadbay.workspace import materialize


def summarize_delivery_quality(
    lines: DataFrame, schema: StructType, key: str, by: Sequence[str]
) -> DataFrame:
    """Count lines per group that are blank, have the wrong field count, fail parsing or are valid.

    Also counts valid lines that have a null field and those that have a duplicate key.
    """
    reason = col("reason")
    is_blank_line = col("_blank")
    is_valid = reason.isNull()
    has_nulls = array_contains(
        array(*(named(name).isNull() for name in schema.names)), True
    )
    distinct_key_count = count_distinct(when(is_valid, named(key)))
    return (
        validate_lines(lines.withColumn("_blank", is_blank(col("line"))), schema)
        .withColumn("reason", when(is_blank_line, "blank").otherwise(reason))
        .groupBy(*by)
        .agg(
            count("*").alias("line_count"),
            count_if(is_blank_line).alias("blank_lines"),
            count_if(reason == WRONG_FIELD_COUNT).alias("wrong_width_lines"),
            count_if(~reason.isin("blank", WRONG_FIELD_COUNT)).alias("bad_value_lines"),
            count_if(is_valid).alias("valid_lines"),
            count_if(is_valid & has_nulls).alias("incomplete_lines"),
            (count_if(is_valid) - distinct_key_count).alias(f"repeated_{key}_lines"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that contain the same lines, in any order, as an earlier ``original_file``.

    The original is the file that landed first, with ties broken by name. Files are grouped by
    checksum, and each group is then verified line by line. On a checksum collision, the search
    retries with a new seed, so the result is exact. This avoids collecting a whole file in one
    task or comparing files pairwise.
    """
    for seed in itertools.count():
        candidates_df = materialize(_find_checksum_matches(lines, seed))
        if _are_exact_duplicates(lines, candidates_df):
            duplicates_df = candidates_df.filter(
                col("file_name") != col("original_file")
            )
            return duplicates_df.select("file_name", "original_file", "line_count")


def _checksum(seed: int) -> Column:
    return sum_hashes(xxhash64(lit(seed), "line"))


def _find_checksum_matches(lines: DataFrame, seed: int) -> DataFrame:
    files_df = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        _checksum(seed).alias("checksum"),
        F.min("landed_at").alias("landed_at"),
    )
    files_df = materialize(files_df)
    groups_df = files_df.groupBy("line_count", "checksum").agg(
        min_by("file_name", struct("landed_at", "file_name")).alias("original_file"),
        count("*").alias("group_size"),
    )
    candidate_groups_df = materialize(groups_df.filter(col("group_size") > 1))
    return files_df.join(
        broadcast_if_small(candidate_groups_df), ["line_count", "checksum"]
    ).select("file_name", "original_file", "line_count", "group_size")


def _are_exact_duplicates(lines: DataFrame, candidates_df: DataFrame) -> bool:
    """Return whether each line occurs the same number of times in every file of its group."""
    mismatches_df = (
        lines.join(broadcast_if_small(candidates_df), "file_name")
        .groupBy("original_file", "group_size", "line", "file_name")
        .agg(count("*").alias("repeats"))
        .groupBy("original_file", "group_size", "line", "repeats")
        .agg(count("*").alias("agreeing_files"))
        .filter(col("agreeing_files") != col("group_size"))
    )
    with temporary_settings(lines.sparkSession, SKEW_JOIN_SETTINGS):
        return mismatches_df.isEmpty()
