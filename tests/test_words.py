"""Tests for word counting and ranking."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loadbay.operators import words
from loadbay.operators.ordering import with_previous_value
from loadbay.plans.word_reports import write_vocabulary
from loadbay.queries.datasets import read_table
from loadbay.queries.words import approx_frequent_words
from tests.support import collect_column, list_data_files, make_df, values


def compute_exact_word_counts(lines):
    counts = Counter()
    for line in lines:
        tokens = line.split(" ")
        while line and tokens and not tokens[-1]:
            tokens.pop()
        counts.update(tokens)
    return counts


def generate_skewed_lines(num_lines):
    """Generate lines of synthetic words where a few are very frequent and most are rare."""
    rng = random.Random(5)
    return [
        " ".join(f"w{int(rng.paretovariate(0.15))}" for _ in range(20))
        for _ in range(num_lines)
    ]


def test_document_word_counts_match_text_file_semantics(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab  \t\r\n\x85", k=rng.randint(0, 8))) for _ in range(3000)
    ]
    lines = [
        line
        for text in texts
        for line in re.findall(r"(?=[\s\S])([^\r\n]*)(?:\r\n|\r|\n)?", text)
    ]
    documents_df = make_df(spark, "text string", [*texts, None])
    counts_df = words.count_words(words.split_documents(documents_df))
    assert dict(values(counts_df)) == compute_exact_word_counts(lines)


def test_top_words_breaks_ties_by_ascending_code_point(spark):
    # The last two words would sort in reverse order under UTF-16.
    sorted_words = ["B", "a", "\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}"]
    lines_df = make_df(spark, "line string", [" ".join(reversed(sorted_words)), "z z"])
    assert collect_column(
        words.get_top_words(lines_df, 4).orderBy("place").select("word")
    ) == ["z", *sorted_words[:3]]


def test_vocabulary_is_sorted_by_rank_across_files(many_tasks, tmp_path):
    lines = generate_skewed_lines(300)
    write_vocabulary(make_df(many_tasks, "line string", lines), tmp_path / "list")
    files = list_data_files(tmp_path / "list")
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    ranked_counts = sorted(
        compute_exact_word_counts(lines).items(), key=lambda item: (-item[1], item[0])
    )
    assert len(files) > 1
    assert written_rows == [
        (rank, *item) for rank, item in enumerate(ranked_counts, start=1)
    ]


def test_with_previous_value_crosses_partition_boundaries(many_tasks):
    rows = [("hot", value * 3) for value in range(500)] + [
        ("alone", 5),
        ("z", 2),
        ("z", 1),
    ]
    result_df = with_previous_value(
        make_df(many_tasks, "g string, v int", rows), "g", "v", "previous"
    )
    assert sorted(values(result_df)) == [
        (
            group,
            value,
            max((v for g, v in rows if g == group and v < value), default=None),
        )
        for group, value in sorted(rows)
    ]


def assert_within_error_bounds(estimates, lines, min_share=0.001, tolerance=0.0002):
    exact_counts = compute_exact_word_counts(lines)
    total = exact_counts.total()
    estimated_counts = {word: estimate for word, estimate, _ in estimates}
    assert len(estimated_counts) == len(estimates)
    assert all(total_words == total for *_, total_words in estimates)
    assert {
        word for word in exact_counts if exact_counts[word] >= min_share * total
    } <= estimated_counts.keys()
    for word, estimate in estimated_counts.items():
        assert exact_counts[word] >= (min_share - tolerance) * total
        assert abs(estimate - exact_counts[word]) <= tolerance / 2 * total


def test_error_bounds_hold_for_books_dataset(spark, data_dir):
    lines = collect_column(read_table(spark, data_dir, "book_lines").select("line"))
    assert_within_error_bounds(values(approx_frequent_words(spark, data_dir)), lines)


def test_error_bounds_hold_when_vocabulary_far_exceeds_sketch_size(spark):
    lines = generate_skewed_lines(10_000)
    lines_df = make_df(spark, "line string", lines).repartition(16)
    estimates = values(
        words.find_frequent_words(lines_df, min_share=0.02, tolerance=0.01)
    )
    assert estimates
    assert_within_error_bounds(estimates, lines, min_share=0.02, tolerance=0.01)


def test_rejects_tolerance_equal_to_min_share(spark):
    with pytest.raises(ValueError, match="tolerance"):
        words.find_frequent_words(
            make_df(spark, "line string", ["a"]), min_share=0.01, tolerance=0.01
        )
