import random
import re
from collections import Counter

import pytest

from loadbay.llm import quality, queries, queries_sql
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_equals_sql, bag, make_df, get_physical_plan, values

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_text("clean", 100)
# Synthetic low-quality texts, keyed by the single standard rule that each one fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text("short", 49),
    "mostly_repeated_words": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "short_words": " ".join(word[:2] for word in CLEAN_TEXT.split()),
    "long_words": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "many_letterless_words": CLEAN_TEXT
    + "".join(f" {1000 + number}" for number in range(30)),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "mostly_repeated_lines": CLEAN_TEXT + "\nhome" * 4,
}


def reference_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a\n",
        "\n",
        "#",
        "\U0001f600",
        " ",
        "\r\t",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)]
    metrics_df = quality.evaluate_rules(make_documents_df(spark, rows)).select(
        METRIC_COLUMNS
    )
    assert bag(metrics_df) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_edge_case_documents(odd_rows, odd_docs):
    metrics_df = quality.evaluate_rules(odd_docs).select(METRIC_COLUMNS)
    assert bag(metrics_df) == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in odd_rows
    )
    filtered_df = quality.filter_by_policy(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert bag(filtered_df) == bag(odd_docs.filter("length(text) BETWEEN 300 AND 500"))


def test_each_rule_rejects_its_low_quality_sample_and_accepts_clean_text(spark):
    texts = [
        CLEAN_TEXT,
        generate_text("just enough", 50),
        *LOW_QUALITY_TEXTS.values(),
        None,
    ]
    result_df = quality.apply_policy(
        quality.evaluate_rules(make_documents_df(spark, enumerate(texts)))
    )
    assert values(result_df.orderBy("doc_id").select("kept", "rejected_by")) == [
        (True, ""),
        (True, ""),
        *((False, rule) for rule in [*LOW_QUALITY_TEXTS, "too_few_words"]),
    ]


def test_ablations_match_toggling_each_rule(spark):
    rng = random.Random(2)
    policy = quality.STANDARD_POLICY
    bits = list(quality.RULE_BITS.values())[:-1]
    rows = [(sum(rng.sample(bits, rng.randrange(4))), n) for n in range(300)]
    ablations_df = quality.compute_rule_ablations(
        make_df(spark, "failed_rules long, n_words long", rows)
    )
    for (
        rule,
        in_policy,
        failed_docs,
        flipped_docs,
        flipped_words,
        implied_mask,
    ) in values(ablations_df):
        bit = quality.RULE_BITS[rule]
        flipped_sizes = [
            n
            for mask, n in rows
            if bool(mask & policy.mask) != bool(mask & (policy.mask ^ bit))
        ]
        assert (flipped_docs, flipped_words) == (len(flipped_sizes), sum(flipped_sizes))
        assert failed_docs == sum(bool(mask & bit) for mask, _ in rows)
        assert (in_policy, implied_mask) == (
            rule in policy.rules,
            bit if failed_docs else None,
        )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.BASE_POLICY.extended("typo", "no_such_rule")


def test_filter_splits_each_text_once_without_python_udfs_or_shuffle(
    spark, generated_dir
):
    plan = get_physical_plan(
        quality.filter_by_policy(
            spark.read.parquet(f"{generated_dir}/documents.parquet")
        )
    )
    assert plan.count(r"\S+") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_job_matches_reference_sql_and_agrees_with_labels(spark, generated_dir):
    result_df = queries.quality_verdicts(spark, generated_dir)
    base_df = result_df.select(*METRIC_COLUMNS, "base_failed")
    assert_equals_sql(base_df, queries_sql.BASE_QUALITY_MEASURES, generated_dir)
    assert result_df.filter("kept AND base_failed").isEmpty()
    labels_df = spark.read.parquet(f"{generated_dir}/labels.parquet")
    labeled_result_df = result_df.join(labels_df, "doc_id").filter("n_words >= 50")
    assert (
        labeled_result_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99
    )
