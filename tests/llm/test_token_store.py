import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from math import log2
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import elias_fano, queries, tokenizing
from loadbay.llm.token_store import TokenFile, read_manifest, read_tokens, write_tokens
from loadbay.llm.tokenizing import Encoder, get_tokenizer_path
from loadbay.session import temporary_settings
from tests.llm.corpus import make_documents_df, generate_text, read_corpus_rows
from tests.support import collect_column, values

EDGE_CASE_FRAGMENTS = [
    *" " * 4,
    *"\n\t\r\x0b\x85\xa0 　aZé́Σ7'.!\U0001f600",
    "'s",
    "<|endoftext|>",
]


def reference_token_ids(texts, tokenizer_name="byte_bpe_50k.json", end_id=0):
    """Return each text's token IDs as bytes, using the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def encode_to_bytes(tokenizer_path, texts):
    ids, offsets = Encoder(tokenizer_path, end_id=0).encode(pa.array(texts))
    return [part.tobytes() for part in np.split(ids.astype("<u4"), offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 14)) for n in range(8000)]
    texts += [
        f"{a}{mark}{b}"
        for a in ("a", "'s", "[")
        for mark in punctuation
        for b in EDGE_CASE_FRAGMENTS
    ]
    assert encode_to_bytes(get_tokenizer_path(name), texts) == reference_token_ids(
        texts, name
    )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    texts = ["one\ntwo three", "", "four"]
    path.write_text(json.dumps(config))
    assert encode_to_bytes(path, texts) == reference_token_ids(texts, str(path))


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    cache_misses = []
    cache = tokenizing.WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), pa.int32()
    )
    for words in (["a", "bb"], ["ccc", "a"], []):
        assert cache.lookup(pa.array(words, pa.binary())).to_pylist() == list(
            map(len, words)
        )
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 0)
    for words in (["bb"], ["a", "bb"]):
        assert cache.lookup(pa.array(words, pa.binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "a"]


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=700).map(sorted)
)
def test_elias_fano_round_trip(numbers):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(numbers, np.uint64)))
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == numbers[::-1]


def test_elias_fano_overhead_is_under_three_bits_per_value():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 900, 20_000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < log2(900) + 3
    assert np.array_equal(
        elias_fano.EliasFano(encoded).select(np.arange(len(offsets))), offsets
    )
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])


def test_edge_case_documents(spark, odd_rows, odd_docs, tmp_path):
    store_dir = tmp_path / "a store"
    write_tokens(odd_docs, store_dir, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    stored_rows = values(read_tokens(spark, store_dir).orderBy("start"))
    expected = zip(
        (doc_id for doc_id, _ in odd_rows),
        reference_token_ids(text for _, text in odd_rows),
    )
    assert Counter((doc_id, ids) for doc_id, _, _, ids in stored_rows) == Counter(
        expected
    )
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id, *_ in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows),
    ][:-1]


def test_store_supports_random_access_and_ignores_files_not_in_manifest(
    many_tasks, tmp_path
):
    rows = [(3 * n, generate_text(n, n % 50)) for n in range(400)]
    docs_df = make_documents_df(many_tasks, rows)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    with temporary_settings(
        many_tasks, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        write_tokens(docs_df, tmp_path, tokenizer_path, end_id=70_000, file_tokens=1500)
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "000000-0000-lost.tokens").write_bytes(b"cut short")
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.memory_map(str(tmp_path / "000000-0000-lost.tokens")))

    file_names = [
        row.file
        for row in read_manifest(many_tasks, tmp_path).orderBy("start").collect()
    ]
    files = [TokenFile(pa.memory_map(str(tmp_path / name))) for name in file_names]
    expected = reference_token_ids((text for _, text in rows), end_id=70_000)
    assert len(files) > 8
    assert [ids.tobytes() for file in files for ids in file] == expected
    assert (
        collect_column(read_tokens(many_tasks, tmp_path).orderBy("start").select("ids"))
        == expected
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, tmp_path, tokenizer_path, end_id=0)


def test_job_matches_reference_tokenizer(spark, generated_dir):
    doc_ids, texts = zip(*sorted(read_corpus_rows(generated_dir)))
    encoded_docs = reference_token_ids(texts)
    token_counts = [len(encoded) // 4 for encoded in encoded_docs]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_docs),
    )
    assert sorted(values(queries.stored_token_ids(spark, generated_dir))) == list(
        expected
    )
