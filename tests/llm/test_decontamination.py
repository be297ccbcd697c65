import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import arrays, queries, queries_sql
from loadbay.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    remove_contamination,
)
from loadbay.llm.fm_index import FmIndex
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_equals_sql, bag, make_df, values

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ?! "),
    (None, "ONE"),
    (10, generate_text("repeated row", 12)),
    (10, generate_text("repeated row", 12)),
    (9, generate_text("repeated row", 70)),
    (3, "long, tail"),
]


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(zip(*(words[k:] for k in range(size)))):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        span_count = sum(pos - 1 not in matched_positions for pos in matched_positions)
        yield doc_id, len(words), len(matched_positions), span_count, ",".join(
            sorted(map(str, matched_ids - {None}))
        )


def summarize_matches(matches_df):
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "size(word_spans)",
        "concat_ws(',', item_ids)",
    )
    return bag(matches_df.selectExpr(*columns))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=5), min_size=1, max_size=9
    ),
)
def test_fm_index_matches_naive_search(text, phrases):
    index = FmIndex(np.array(text, int))
    lengths = np.array(list(map(len, phrases)))
    matches = index.search(
        np.concatenate(phrases), arrays.sizes_to_offsets(lengths)[:-1], lengths
    )
    for phrase, range_start, count in zip(phrases, *matches):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
        ]
        assert (
            sorted(index.locate(np.arange(range_start, range_start + count)))
            == expected
        )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(0)
    fragments = ["a ", "A, ", "b\n", "c_", "é ", "É ", "7", "  "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)]
    items = [(n, "".join(rng.choices(fragments, k=3 + n % 9))) for n in range(25)]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    matches_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, 4, block_bytes
    )
    assert summarize_matches(matches_df) == Counter(brute_force(rows, items, 4))


def test_handles_edge_case_documents(spark, odd_rows, odd_docs):
    benchmark_df = with_clashing_columns(
        make_df(spark, BENCHMARK_SCHEMA, EDGE_CASE_ITEMS)
    )
    expected = Counter(brute_force(odd_rows, EDGE_CASE_ITEMS, 10))
    assert summarize_matches(find_contamination(odd_docs, benchmark_df)) == expected
    unchanged_df = remove_contamination(odd_docs, benchmark_df.limit(0))
    assert unchanged_df.columns == odd_docs.columns and bag(unchanged_df) == bag(
        odd_docs
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    words = generate_text("leak", 30).split()
    items = [(1, " ".join(words[:20])), (2, " ".join(words[15:]))]
    texts = [
        f"Écrit: {', '.join(words)}. Fin",
        " ".join(words[3:13]) + "!",
        " ".join(words[:9]),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    cleaned_df = remove_contamination(docs_df, make_df(spark, BENCHMARK_SCHEMA, items))
    assert sorted(values(cleaned_df)) == [(0, "Écrit: \n. Fin"), (2, texts[2])]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1])
def test_span_removal_does_not_introduce_new_contamination(spark, block_bytes):
    outer_words = generate_text("outer", 12).split()
    inner_text = generate_text("inner", 12)
    items = [(1, " ".join(outer_words)), (2, inner_text)]
    texts = [
        " ".join([*outer_words[:6], inner_text, *outer_words[6:]]),
        f"before {inner_text} after",
        inner_text,
        None,
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    cleaned_df = remove_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items), block_bytes=block_bytes
    )
    assert cleaned_df.columns == docs_df.columns
    assert dict(values(cleaned_df.select("doc_id", "text"))) == {
        1: "before \n after",
        3: None,
    }


def test_benchmark_overlap_matches_reference_sql(spark, generated_dir):
    overlap_df = queries.benchmark_overlap(spark, generated_dir)
    assert_equals_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, generated_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
