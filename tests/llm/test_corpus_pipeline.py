import random
from collections import Counter
from string import ascii_letters

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, length, lit

import corpus_pipeline
from loadbay.llm.queries import SECRET_CONFIG_KEY
from loadbay.llm.tables import configure_text_buffers, stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_token_store import reference_token_ids
from tests.support import bag, collect_column, values

pytestmark = pytest.mark.usefixtures("with_secret")

# The benchmark item and email address are synthetic test data.
LEAK = generate_text("test item", 60)
ADDRESS = "jo.doe@example.com"
ROWS = [
    (10, generate_text("clean", 200)),
    (11, generate_text("clean", 200)),
    (12, replace_words(generate_text("clean", 200), 0, changes=2)),
    (13, generate_text("shouted", 200).upper()),
    (14, f"{generate_text('before', 80)} {LEAK} {generate_text('after', 80)}"),
    (15, LEAK),
    (16, f"{generate_text('letter', 80)} {ADDRESS}"),
]
BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
GROUP_BYTES = "parquet.block.size"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(1, LEAK)])
    ids_by_stage = []
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS + EDGE_CASE_ROWS))
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), "pii": lit("theirs")}
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        ids_by_stage.append(Counter(collect_column(docs_df.select("doc_id"))))
    final_ids = Counter([10, 14, 16, 5, 6, 6, None])
    assert ids_by_stage == [
        final_ids + Counter([11, 12, 5, 15]),
        final_ids + Counter([15]),
        final_ids,
        final_ids,
    ]

    rows = values(docs_df.select("doc_id", "text"))
    texts = dict(rows)
    assert (texts[10], texts[14]) == (
        ROWS[0][1],
        f"{generate_text('before', 80)} \n {generate_text('after', 80)}",
    )
    assert ADDRESS not in texts[16] and texts[16].endswith("@example.com")
    sequences_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert Counter(collect_column(sequences_df.select(explode("doc_ids")))) == final_ids
    token_stream = b"".join(collect_column(sequences_df.select("ids")))
    assert all(
        ids in token_stream
        for ids in reference_token_ids(texts.values(), "word_bpe_49k.json", 2)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.decontaminate, corpus_pipeline.hide_personal_data]
)
def test_text_rewriting_stages_preserve_edge_case_documents(
    spark, odd_docs, stage, tmp_path
):
    assert bag(stage(spark, odd_docs, write_corpus(tmp_path, [], [(1, LEAK)]))) == bag(
        odd_docs
    )


def test_low_quality_corpus_produces_no_sequences(spark, tmp_path):
    sequences_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [(1, "too short")], [])
    )
    assert sequences_df.isEmpty() and {"sequence_id", "doc_ids", "ids"} <= set(
        sequences_df.columns
    )


def test_long_texts_are_written_in_small_row_groups(spark, tmp_path):
    # Use synthetic random letters so the 20 MB of text does not compress.
    rows = [
        (n, "".join(random.Random(n).choices(ascii_letters, k=100_000)))
        for n in range(200)
    ]
    session = spark.newSession()
    data_dir = write_corpus(tmp_path, rows, [])
    session.conf.set(SECRET_CONFIG_KEY, spark.conf.get(SECRET_CONFIG_KEY))
    docs_df = session.read.parquet(f"{data_dir}/documents.parquet").coalesce(1)
    corpus_pipeline.hide_personal_data(session, docs_df, data_dir).write.parquet(
        f"{tmp_path}/out"
    )
    [parquet_file] = map(pq.ParquetFile, tmp_path.glob("out/*.parquet"))
    row_groups = [
        parquet_file.read_row_group(i) for i in range(parquet_file.num_row_groups)
    ]
    assert max(group.nbytes for group in row_groups) < 10 * 1024 * 1024
    assert [
        (row["doc_id"], row["text"])
        for group in row_groups
        for row in group.to_pylist()
    ] == rows


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_standalone_stage_sets_small_reader_batch_size(spark, tmp_path, stage):
    session = spark.newSession()
    data_dir = write_corpus(tmp_path, ROWS, [(1, LEAK)])
    session.conf.set(SECRET_CONFIG_KEY, spark.conf.get(SECRET_CONFIG_KEY))
    stage(session, session.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert int(session.conf.get(BATCH_ROWS)) <= 64


def test_preserves_user_configured_buffer_sizes(spark):
    session = spark.newSession()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    session.conf.set(BATCH_ROWS, 1000)
    hadoop_conf.set(GROUP_BYTES, "50000000")
    try:
        configure_text_buffers(session)
    finally:
        hadoop_conf.unset(GROUP_BYTES)
    assert (session.conf.get(BATCH_ROWS), session.conf.get(GROUP_BYTES, None)) == (
        "1000",
        None,
    )
