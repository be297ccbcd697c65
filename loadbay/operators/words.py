"""Word frequency operators for the ``line`` column.

Counts are partially aggregated within each task before the shuffle, so frequent words do not
cause skew. Frequency ties are broken by word, in ascending code point order.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, expr, inline, lit, row_number

from loadbay.functions.columns import sketch_merge_salt
from loadbay.functions.text import split_lines, words_of
from loadbay.operators.ordering import with_global_row_number

# A frequent-items sketch that tracks k items has a count error of at most this factor * total / k.
_SKETCH_ERROR_FACTOR = 2.625


def _frequency_order() -> list[Column]:
    return [desc("occurrences"), asc("word")]


def split_documents(documents: DataFrame, column: str = "text") -> DataFrame:
    """Explode each document into one row per line."""
    return documents.select(explode(split_lines(col(column))).alias("line"))


def split_words(lines: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Explode each line into one row per word, keeping ``passthrough_columns``."""
    return lines.select(
        *passthrough_columns, explode(words_of(col("line"))).alias("word")
    )


def count_words(lines: DataFrame, *by: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, overall or per group."""
    return (
        split_words(lines, *by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def get_top_words(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent words with their rank in ``place``, avoiding a global sort."""
    top_words = count_words(lines).orderBy(*_frequency_order()).limit(count)
    return top_words.select(
        row_number().over(Window.orderBy(*_frequency_order())).alias("place"), "*"
    )


def get_top_words_by_group(
    lines: DataFrame, group_column: str, count: int = 10
) -> DataFrame:
    """Return the most frequent words per group with their rank in ``place``.

    Spark applies the rank limit in every task before the shuffle, so a group with a huge
    vocabulary sends only ``count`` words per task to its window partition.
    """
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(*_frequency_order())
    )
    ranked = count_words(lines, group_column).select(
        group_column, rank.alias("place"), "word", "occurrences"
    )
    return ranked.filter(col("place") <= count)


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Return every word with its frequency rank in ``place``, partitioned and sorted by rank."""
    return with_global_row_number(count_words(lines), _frequency_order())


def find_frequent_words(
    lines: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of all words, using a fixed-size sketch.

    There are no false negatives, no word below ``min_share - tolerance`` is reported, and the count
    error is at most ``tolerance / 2`` of ``total_words``. Only sketches are shuffled.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must be positive and smaller than min_share")
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2))
    max_results = math.ceil(1 / (min_share - tolerance))
    partial_sketches = (
        split_words(lines.select("line", sketch_merge_salt()), "_lane")
        .groupBy("_lane")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    # Group by a constant so that input without words yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    return merged.select(
        top_words.alias("word", "estimated_occurrences"), "total_words"
    ).filter(
        col("estimated_occurrences") >= col("total_words") * (min_share - tolerance / 2)
    )
