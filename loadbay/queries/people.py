"""Reports on the nested person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from loadbay.functions.text import full_name
from loadbay.operators.nested import flatten
from loadbay.queries.datasets import read_table


def people_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``name`` struct into top-level columns alongside the salary."""
    return flatten(read_table(spark, data_dir, "people").select("name", "salary"))


def people_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each person's full name and salary into one line, or null if any part is null."""
    name = full_name(
        col("name.firstname"), col("name.middlename"), col("name.lastname")
    )
    line = concat(name, lit(", "), col("salary").cast("string"))
    return read_table(spark, data_dir, "people").select("id", line.alias("line"))


def oldest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the oldest person."""
    return read_table(spark, data_dir, "people").agg(F.max("age").alias("oldest_age"))
