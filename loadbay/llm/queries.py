"""Predefined corpus jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text) and ``benchmark.parquet`` (item_id, text),
and is never modified. Each job applies one operator to all documents and reports checksums instead
of large outputs. Any files it writes go to a new directory under ``spark.checkpoint.dir``.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat_ws, crc32, lit, sha2, size

from loadbay import filesystem
from loadbay.llm import quality
from loadbay.llm.decontamination import find_contamination
from loadbay.llm.near_duplicates import cluster_near_duplicates
from loadbay.llm.packing import pack_sequences, explode_sequence_chunks
from loadbay.llm.pseudonyms import PII_KINDS, pseudonymize
from loadbay.llm.repeats import remove_repeats
from loadbay.llm.sharding import assign_shards, document_size
from loadbay.llm.tables import stored, text_digest, text_or_empty
from loadbay.llm.token_counts import UnigramVocabulary, count_tokens
from loadbay.llm.token_store import read_tokens, write_tokens
from loadbay.llm.tokenizing import get_tokenizer_path
from loadbay.operators.sizing import repartition_if_small
from loadbay.workspace import new_temp_path

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.loadbay.pseudonym.secret"
_INSECURE_DEFAULT_SECRET = "for trials only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a single small file so it is processed on all cores."""
    docs = spark.read.parquet(filesystem.join(data_dir, "documents.parquet"))
    return repartition_if_small(docs) if len(docs.inputFiles()) == 1 else docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return spark.read.parquet(filesystem.join(data_dir, "benchmark.parquet"))


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or warn and use an insecure default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"anyone can undo these pseudonyms: set {SECRET_CONFIG_KEY}", stacklevel=2
        )
    return (secret or _INSECURE_DEFAULT_SECRET).encode()


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the word-level BPE and pack them into 4096-token sequences."""
    return pack_sequences(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2, length=4096
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster by linking those that share 80% of five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to binary files, then read them back and summarize each document."""
    tokens_dir = new_temp_path(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_tokens(docs, tokens_dir, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return read_tokens(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms, and count the matches by kind."""

    def count_pii(kind: str) -> Column:
        matches = F.filter("pii", lambda finding: finding.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pii_count = size("pii").cast("long").alias("n_pii")
    pseudonymized = pseudonymize(docs, get_pseudonym_secret(spark))
    return pseudonymized.select("doc_id", "text", pii_count, *map(count_pii, PII_KINDS))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the results of all quality rules, and apply the standard policy."""
    rule_results = stored(quality.evaluate_rules(read_documents(spark, data_dir)))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(rule_results, quality.STANDARD_POLICY).select(
        *leading_cols,
        (quality.failed_rules_mask(quality.BASE_POLICY) != 0).alias("base_failed"),
        "kept",
        "policy",
        "rejected_by",
        *(name for name in rule_results.columns if name not in leading_cols),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, and report each chunk's position."""
    chunks = explode_sequence_chunks(
        build_training_sequences(read_documents(spark, data_dir))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring, and report removal statistics per document."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    assigned = assign_shards(
        stored(doc_metadata), shards=8, group=col("digest"), size=col("size")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard requires a full repack, so no assignment is guaranteed for that case.
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark, phrase_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
