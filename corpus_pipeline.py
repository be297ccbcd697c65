"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage processes the full
output of the previous one and is materialized before the next one starts. All stages but the last
preserve their input columns. The first stage filters out null, empty and short texts, and the
second removes duplicates. Null IDs and extra columns pass through; empty input yields no sequences.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loadbay import filesystem
from loadbay.llm.decontamination import remove_contamination
from loadbay.llm.near_duplicates import drop_near_duplicates
from loadbay.llm.pseudonyms import pseudonymize
from loadbay.llm.quality import filter_by_policy
from loadbay.llm.queries import (
    get_pseudonym_secret,
    read_benchmark,
    read_documents,
    build_training_sequences,
)
from loadbay.llm.tables import (
    configure_text_buffers,
    rename_columns_by_position,
    stored,
)
from loadbay.session import build_session, tune_shuffle_partitions


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    configure_text_buffers(spark)
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    configure_text_buffers(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that cannot be cleaned this way."""
    configure_text_buffers(spark)
    return _refresh_char_counts(
        remove_contamination(docs, read_benchmark(spark, data_dir))
    )


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    configure_text_buffers(spark)
    pseudonymized_df = pseudonymize(
        rename_columns_by_position(docs), get_pseudonym_secret(spark)
    ).drop("pii")
    return _refresh_char_counts(pseudonymized_df.toDF(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, each with its ``doc_ids``."""
    configure_text_buffers(spark)
    return build_training_sequences(docs).withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training sequences."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    with build_session("loadbay corpus pipeline") as spark:
        tune_shuffle_partitions(spark, filesystem.size_in_bytes(spark, args.data_dir))
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
