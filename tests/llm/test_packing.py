import random
import zlib
from collections import Counter, defaultdict

from loadbay.llm import queries
from loadbay.llm.packing import (
    DocumentChunk,
    best_fit,
    pack_sequences,
    explode_sequence_chunks,
)
from loadbay.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, read_corpus_rows
from tests.llm.test_token_store import reference_token_ids
from tests.support import bag, collect_column, failing_once, values

TOKENIZER = "word_bpe_49k.json"


def pack_lengths(chunk_lengths, length, open_windows):
    chunks = (
        DocumentChunk(doc_id, 0, size, size, b"")
        for doc_id, size in enumerate(chunk_lengths)
    )
    windows = best_fit(chunks, length, open_windows)
    return [
        ([chunk.length for chunk in window.pieces], window.is_leftover)
        for window in windows
    ]


def expected_pieces(rows, length):
    encoded_docs = reference_token_ids((text for _, text in rows), TOKENIZER, end_id=2)
    return Counter(
        (doc_id, start // 4, len(ids) // 4, zlib.crc32(ids[start : start + 4 * length]))
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for start in range(0, len(ids), 4 * length)
    )


def sequence_lengths(chunks_df):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    spans = values(chunks_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(spans):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return list(lengths.values())


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    assert pack_lengths([5, 7, 2, 10, 6, 4, 3], length=10, open_windows=2) == [
        ([10], False),
        ([7, 2], False),
        ([6, 4], False),
        ([5, 3], True),
    ]


def test_best_fit_respects_open_window_limit():
    rng, consumed, emitted = random.Random(0), [], 0

    def generate_chunks():
        for doc_id in range(500):
            consumed.append(doc_id)
            yield DocumentChunk(doc_id, 0, rng.randrange(51, 100), 0, b"")

    for window in best_fit(generate_chunks(), length=100, open_windows=4):
        emitted += len(window.pieces)
        assert len(consumed) - emitted <= 4


def test_edge_case_documents(odd_rows, odd_docs):
    chunks_df = explode_sequence_chunks(
        pack_sequences(odd_docs, get_tokenizer_path(TOKENIZER), 2, length=512)
    )
    checksums_df = chunks_df.selectExpr("doc_id", "start", "doc_tokens", "crc32(ids)")
    assert bag(checksums_df) == expected_pieces(odd_rows, 512)
    assert all(length <= 512 for length in sequence_lengths(chunks_df))


def test_merges_partial_windows_across_tasks_despite_retries(spark):
    docs_df = failing_once(
        make_documents_df(
            spark, [(n, generate_text(n, 2)) for n in range(24)], partitions=6
        )
    )
    sequences_df = pack_sequences(
        docs_df, get_tokenizer_path(TOKENIZER), end_id=2, length=512
    )
    assert [
        sorted(ids) for ids in collect_column(sequences_df.select("pieces.doc_id"))
    ] == [list(range(24))]


def test_job_packs_every_token_once_with_little_padding(spark, generated_dir):
    chunks_df = queries.packed_pieces(spark, generated_dir)
    checksums_df = chunks_df.select("doc_id", "start", "doc_tokens", "ids_crc32")
    assert bag(checksums_df) == expected_pieces(read_corpus_rows(generated_dir), 4096)
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)
