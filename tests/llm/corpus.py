"""Documents that are made up for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
BENCHMARK_SCHEMA = "item_id long, text string"
# Names that collide with the operators' internal columns or are awkward to reference.
CLASHING_NAMES = """
    key row vertex group size count place first digest words lines windows carried failed_rules kept
    n_words word_spans item_ids is_cut is_dropped found start ids file _0 _2 a.b
""".split()


def generate_text(seed, num_words):
    """Generate random words from a vocabulary large enough that no two seeds share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrstéß", k=5)) for _ in range(num_words)
    )


def replace_words(text, seed, changes):
    """Return the text with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = generate_text(f"{seed}:{index}", 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "one"),
    (5, generate_text("repeated row", 70)),
    (5, generate_text("repeated row", 70)),
    (6, generate_text("same id", 60)),
    (6, generate_text("other text", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), "İstanbul ǅ ΣΑΣ é \U0001f600 ﻿￿ a b     c\0d"),
    (2**63 - 1, "it's  <|endoftext|> 'll\n\n  x ▁y 12.5\r\n"),
    (7, "ha " * 400),
    # Exceeds the chunk size that tasks use to process their input.
    (
        8,
        generate_text("very long", 2000)
        + " "
        + "-".join(["long"] * 9 + ["\n"]) * 48_000
        + "tail",
    ),
]


def make_documents_df(spark, rows, partitions=3):
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_clashing_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def read_corpus_rows(data_dir, table="documents"):
    """Read a table from the dataset as a list of ``(id, text)`` tuples."""
    ids, texts = pq.read_table(Path(data_dir) / f"{table}.parquet").columns[:2]
    return list(zip(ids.to_pylist(), texts.to_pylist()))


def write_corpus(data_dir, document_rows, benchmark_rows):
    pq.write_table(
        make_arrow_table(document_rows, DOCUMENTS_SCHEMA),
        Path(data_dir) / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark_rows, BENCHMARK_SCHEMA),
        Path(data_dir) / "benchmark.parquet",
    )
    return str(data_dir)
