"""Two-stage row sampling that reads only a subset of the input files."""

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, rand, xxhash64

from loadbay import filesystem

# Data varies more between files than within them, so cap the share of input each draw represents.
_MAX_SHARE_PER_DRAW = 1 / 64


def sample_files(
    spark: SparkSession,
    path: str,
    read_files: Callable[[list[str]], DataFrame],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Sample each row under ``path`` with probability ``fraction``.

    Files are selected first by size-weighted systematic sampling, so large files are always
    included. Rows from ``read_files`` are then sampled at a rate inversely proportional to their
    file's inclusion probability.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    filesystem.require_inputs(spark, path)
    files_df = spark.read.load(
        str(path), "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")

    def get_inclusion_prob(size: Column, total: Column | int) -> Column:
        return least(
            greatest(size / total / _MAX_SHARE_PER_DRAW, lit(fraction)), lit(1)
        )

    size_window = Window.orderBy("length", xxhash64("path", lit(seed)))
    cumulative_prob = F.sum("chance").over(size_window) + random.Random(seed).random()
    sampled_files = (
        files_df.select(
            "path", "length", F.sum("length").over(Window.partitionBy()).alias("total")
        )
        .withColumn("chance", get_inclusion_prob(col("length"), col("total")))
        .withColumn(
            "is_drawn", floor(cumulative_prob) > floor(cumulative_prob - col("chance"))
        )
        .filter("is_drawn")
        .collect()
    )
    if not sampled_files:
        return read_files([str(path)])
    df = read_files([filesystem.escape_glob(file.path) for file in sampled_files])
    file_prob = get_inclusion_prob(
        df.metadataColumn("_metadata").file_size, sampled_files[0].total
    )
    return df.filter(rand(seed) * file_prob < fraction)
