"""Word frequencies in books and documents."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import filesystem
from loadbay.operators import words
from loadbay.operators.clean import remove_nonprintable
from loadbay.operators.sizing import repartition_if_small
from loadbay.plans.word_reports import print_top_words, write_vocabulary
from loadbay.queries.datasets import read_table
from loadbay.sources.text_files import write_lines
from loadbay.workspace import new_temp_path, scratch_folder


def word_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books to text files, then print and return their ten most frequent words."""
    with scratch_folder(spark, "library") as folder:
        path = filesystem.join(folder, "books")
        write_lines(read_table(spark, data_dir, "book_lines"), path)
        return print_top_words(spark, path, count=10)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    documents_df = repartition_if_small(
        read_table(spark, data_dir, "documents").select("text")
    )
    return words.count_words(words.split_documents(documents_df))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the books' full vocabulary as a single list sorted by frequency."""
    lines_df = read_table(spark, data_dir, "book_lines")
    return write_vocabulary(lines_df, new_temp_path(spark, "vocabulary"))


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each book."""
    return words.get_top_words_by_group(
        read_table(spark, data_dir, "book_lines"), "book_id", count=10
    )


def word_count_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books' words, removing nonprintable characters so identical-looking words match."""
    return words.count_words(
        remove_nonprintable(read_table(spark, data_dir, "book_lines"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of the books.

    Only fixed-size sketches are shuffled, regardless of vocabulary size.
    """
    return words.find_frequent_words(read_table(spark, data_dir, "book_lines"))
