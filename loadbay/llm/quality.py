"""Document quality rules, with results stored as a bitmask of failures.

A single scan computes each document's metrics and sets one bit per failed rule. A policy is a
versioned mask over those bits, so evaluating another policy or running a rule ablation reads a few
bytes per document and never rescans the text. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from loadbay.llm.tables import text_or_empty
from loadbay.operators.frames import pushdown_barrier, summarize

_WINDOW_WORDS = 3


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


# The failure condition for each rule. A rule's position determines its bit in persisted results,
# so append new rules at the end, and add a new rule instead of changing a threshold.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 50,
    "mostly_repeated_words": lambda: _exceeds_percent("n_repeat_words", 50, "n_words"),
    "short_words": lambda: col("word_chars") < 3 * col("n_words"),
    "long_words": lambda: col("word_chars") > 10 * col("n_words"),
    "many_symbols": lambda: _exceeds_percent("n_symbols", 10, "n_words"),
    "many_letterless_words": lambda: _exceeds_percent(
        "n_letterless_words", 20, "n_words"
    ),
    "mostly_capitals": lambda: _exceeds_percent("n_capitals", 50, "word_chars"),
    "mostly_repeated_lines": lambda: _exceeds_percent("n_dup_lines", 50, "n_lines"),
    "many_repeated_lines": lambda: _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "many_repeated_words": lambda: _exceeds_percent("n_repeat_words", 20, "n_words"),
    "too_many_words": lambda: col("n_words") > 100_000,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown_rules := sorted(set(self.rules) - RULES.keys()):
            raise ValueError(f"unknown quality rules: {', '.join(unknown_rules)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        """Return a new policy version with the given rules added."""
        return Policy(version, (*self.rules, *rules))


BASE_POLICY = Policy("base-1", ("too_few_words", "mostly_repeated_words"))
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "short_words",
    "long_words",
    "many_symbols",
    "many_letterless_words",
    "mostly_capitals",
    "mostly_repeated_lines",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "many_repeated_lines", "many_repeated_words", "too_many_words"
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, its metrics and the ``failed_rules`` bitmask.

    Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored.

    - ``n_words``, ``n_lines``, ``word_chars`` (code points in words) and ``n_capitals``
    - ``n_symbols``: characters in the set ``#*$%&|<>``
    - ``n_letterless_words``: words without a letter of any script
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text

    Null or empty text has 0 for every metric and fails only ``too_few_words``. Duplicate rows and
    null ids are preserved, and other columns are dropped.
    """
    return _with_rule_results(docs, col("doc_id")).withColumnRenamed(
        "carried", "doc_id"
    )


def failed_rules_mask(policy: Policy) -> Column:
    """Return the ``failed_rules`` bitmask restricted to the policy's rules."""
    return col("failed_rules").bitwiseAND(policy.mask)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the failed rule names in ``rejected_by``."""
    failed_names = (
        when(failed_rules_mask(policy).bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    )
    return rule_results.withColumns(
        {
            "kept": failed_rules_mask(policy) == 0,
            "policy": lit(policy.version),
            "rejected_by": concat_ws(",", *failed_names),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the documents that pass the policy, with all their columns and without a shuffle."""
    rule_results = _with_rule_results(docs, struct("*"))
    return rule_results.filter(failed_rules_mask(policy) == 0).select("carried.*")


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report how enabling or disabling each rule on its own would change the policy's results.

    ``decided_docs`` and ``decided_words`` count the documents, and their words, that fail this rule
    and no other in the policy: removing the rule keeps them, and adding it rejects them.
    ``implied_rules`` is the bitwise AND of the failure masks of its ``failing_docs``, or null if
    there are none. Any other rule whose bit is set there makes this one redundant.
    """
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(metric: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(metric))), lit(0))

    def build_ablation_row(name: str, bit: int) -> dict[str, object]:
        fails_rule = col("failed_rules").bitwiseAND(bit) != 0
        is_only_failure = fails_rule & (failed_rules_mask(policy).bitwiseAND(~bit) == 0)
        return {
            "rule": name,
            "in_policy": name in policy.rules,
            "failing_docs": sum_if("docs", fails_rule),
            "decided_docs": sum_if("docs", is_only_failure),
            "decided_words": sum_if("words", is_only_failure),
            "implied_rules": bit_and(when(fails_rule, col("failed_rules"))),
        }

    return summarize(
        counts_by_mask,
        (build_ablation_row(name, bit) for name, bit in RULE_BITS.items()),
    )


def _with_rule_results(docs: DataFrame, passthrough: Column) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = (
        docs.select(passthrough.alias("carried"), text_or_empty().alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(r"\S+"), 0))
        .withColumn("windows", _sorted_windows(words))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_lines": size(lines),
        "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    long_metrics = {name: value.cast("long") for name, value in metrics.items()}
    failure_bits = (
        predicate().cast("long") * RULE_BITS[name] for name, predicate in RULES.items()
    )
    doc_metrics = tokenized.select("carried", pushdown_barrier(long_metrics))
    return doc_metrics.withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def _sorted_windows(words: Column) -> Column:
    """Return the sliding word windows with their positions, sorted so duplicates are adjacent.

    Trailing windows are padded with nulls, so they never match another window.
    """
    num_words = size(words)
    shifted = (
        F.slice(words, k + 1, num_words).alias(f"word{k}") for k in range(_WINDOW_WORDS)
    )
    return sort_array(
        arrays_zip(*shifted, sequence(lit(0), num_words).alias("position"))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def get_matching_positions(left: Column, right: Column) -> Column:
        matches = (
            left[f"word{k}"] == right[f"word{k}"]
            for k in reversed(range(_WINDOW_WORDS))
        )
        return when(
            reduce(lambda a, b: a & b, matches), array(left.position, right.position)
        )

    def accumulate_coverage(acc: Column, position: Column) -> Column:
        end = position + _WINDOW_WORDS
        num_words = acc.words + least(end - acc.end, lit(_WINDOW_WORDS))
        return struct(num_words.alias("words"), end.alias("end"))

    pairs = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_matching_positions
    )
    positions = sort_array(flatten(array_compact(pairs)))
    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(positions, initial, accumulate_coverage).words
