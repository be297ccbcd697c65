"""Word frequency reports."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.words import rank_vocabulary, get_top_words
from loadbay.sources.text_files import read_lines
from loadbay.workspace import materialize


def print_top_words(spark: SparkSession, path: str, count: int = 10) -> DataFrame:
    """Print the most frequent words in the text files at ``path``, by rank, and return them."""
    top_words_df = materialize(get_top_words(read_lines(spark, path), count))
    top_words_df.orderBy("place").show(count, truncate=False)
    return top_words_df


def write_vocabulary(lines: DataFrame, path: str) -> DataFrame:
    """Write the ranked vocabulary to Parquet and read it back.

    Taken in file name order, the output is sorted by ``place``.
    """
    ranked_df = rank_vocabulary(lines)
    ranked_df.write.parquet(str(path))
    return lines.sparkSession.read.schema(ranked_df.schema).parquet(str(path))
