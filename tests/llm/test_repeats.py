import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import queries, suffix_sort
from loadbay.llm.repeats import remove_repeats
from tests.llm.corpus import make_documents_df, generate_text, read_corpus_rows
from tests.support import bag, values


def brute_force(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(c[i : i + length]) for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), content, doc_hashes in zip(rows, contents, window_hashes):
        starts = np.flatnonzero([counts[window_hash] > 1 for window_hash in doc_hashes])
        start_counts, end_counts = (
            np.bincount(starts + k, None, len(content) + 1) for k in (0, length)
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(content), tuple(bounds), np.frombuffer(content, "u1")[
            ~is_removed
        ].tobytes()


def summarize_result(result_df):
    return Counter(
        (
            doc_id,
            size,
            tuple(bound for span in spans for bound in span.values()),
            deduplicated,
        )
        for doc_id, size, spans, deduplicated, _ in values(result_df)
    )


def assert_sorted(content, groups, **options):
    starts = np.arange(len(content))
    ends = np.full(len(content), len(content))
    suffix_array, lcp_array = suffix_sort.sort_suffixes(
        content, starts, ends, groups, **options
    )
    assert suffix_array.tolist() == sorted(
        starts, key=lambda i: (groups[i], content[i:])
    )
    assert lcp_array[1:].tolist() == [
        len(commonprefix([content[a:], content[b:]])) if groups[a] == groups[b] else -1
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


@settings(deadline=None)
@given(st.text("ab\0", max_size=80).map(str.encode), st.integers(1, 80))
def test_suffixes_are_sorted_within_their_groups(content, group_size):
    assert_sorted(content, np.arange(len(content)) // group_size)


def test_suffix_sort_detects_hash_collisions_and_retries(monkeypatch):
    results = []
    original_confirm = suffix_sort._HashedSuffixes.confirm

    def spy_confirm(*args):
        results.append(original_confirm(*args))
        return results[-1]

    monkeypatch.setattr(suffix_sort._HashedSuffixes, "confirm", spy_confirm)
    for seed in range(10):
        content = generate_text(seed, 5).encode()
        assert_sorted(content, np.zeros(len(content), int), prime=211)
    assert not all(results)


@pytest.mark.parametrize(("length", "bucket_pieces"), [(1, 8192), (13, 8192), (13, 16)])
def test_removal_matches_brute_force_including_oversized_buckets(
    many_tasks, length, bucket_pieces
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aabé", k=n % 70))) for n in range(150)] + [
        (-1, "z")
    ]
    result_df = remove_repeats(
        make_documents_df(many_tasks, rows), length, bucket_pieces
    )
    assert summarize_result(result_df) == Counter(brute_force(rows, length))


def test_removes_repeats_of_at_least_200_bytes_when_most_documents_overlap(spark):
    passage = generate_text("passage", 70).encode("ascii", "replace").decode()
    rows = [
        (
            n,
            generate_text(n, 40)
            + passage[n % 90 : 420 - n % 70]
            + generate_text(-n, 9),
        )
        for n in range(160)
    ]
    for size in (199, 200):
        shared_text = generate_text(size, 40).encode("ascii", "replace").decode()[:size]
        rows += [(size, f"<{shared_text}>"), (-size, f"[{shared_text}]")]
    result_df = remove_repeats(make_documents_df(spark, rows), bucket_pieces=32)
    assert summarize_result(result_df) == Counter(brute_force(rows, 200))
    lengths = dict(values(result_df.selectExpr("doc_id", "length(text)")))
    assert (lengths[199], lengths[200]) == (201, 2)


def test_edge_case_documents(odd_rows, odd_docs):
    assert summarize_result(remove_repeats(odd_docs)) == Counter(
        brute_force(odd_rows, 200)
    )


def test_job_matches_brute_force(spark, generated_dir):
    assert bag(queries.repeats_removed(spark, generated_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(bounds) // 2,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, bounds, deduplicated in brute_force(
            read_corpus_rows(generated_dir), 200
        )
    )
