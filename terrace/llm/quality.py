"""Document quality rules stored as a failure bitmask, using only built-in DataFrame functions.

Texts are scanned once. ``compute_quality_metrics`` computes each text's metrics and sets one bit per
failed rule. A ``QualityPolicy`` decides whether to keep a document from that bitmask alone. Stored
metrics can therefore be evaluated under any policy version, and ``compute_rule_ablations`` reports
the impact of each rule, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    btrim,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from terrace.errors import TerraceError
from terrace.llm.frames import let, text_or_empty, split_words

REPEAT_WINDOW = 3

# Maps each rule name to its failure condition on the metrics. A rule's position is its bit index in
# stored bitmasks, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "mostly_repeated_words": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "many_letterless_words": "100 * n_letterless_words > 30 * n_words",
    "mostly_upper_case": "100 * n_upper_words > 50 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_repeated_words": "100 * n_repeat_words > 40 * n_words",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def rule_bits(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise TerraceError(f"unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` of the ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        hard_failures, soft_failures = (
            failed_bits.bitwiseAND(rule_bits(rules)) for rules in (self.hard, self.soft)
        )
        return (hard_failures == 0) & (bit_count(soft_failures) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, hard=("too_few_words", "mostly_repeated_words"))
PROSE_POLICY = QualityPolicy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "odd_word_length",
        "many_symbols",
        "many_letterless_words",
        "mostly_upper_case",
        "mostly_repeated_lines",
    ),
    soft=("many_repeated_words", "many_repeated_lines"),
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``failed_bits`` of each row, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_letterless_words`` and ``n_upper_words``: words with no letters, and with uppercase but no lowercase;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``n_lines`` and ``n_dup_lines``: the number of lines and of duplicates of an earlier line.

    All metrics are 0 for a null or empty text, so it fails ``too_few_words``. There is no maximum
    length. Null and duplicate ids are passed through unchanged.
    """
    return _compute_quality_metrics(docs, col("doc_id"))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add a ``kept`` flag to the quality metrics, along with the ``policy_version`` that produced it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, evaluating each row's text independently."""
    return (
        apply_policy(_compute_quality_metrics(docs, struct("*").alias("row")), policy)
        .filter("kept")
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy from a single aggregation of ``metrics`` by bitmask.

    Each row has the ``policy_version`` and ``rule``, the number of documents that pass the policy
    (``n_kept``) and that fail the rule (``n_failing``), and the documents and words that disabling the
    rule would recover (``n_regained``, ``words_regained``). Empty input returns no rows.
    """
    failed_bits = col("failed_bits")
    mask_counts = metrics.groupBy(failed_bits).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            policy.keeps(failed_bits).alias("kept"),
            (failed_bits.bitwiseAND(rule_bits([rule])) != 0).alias("failing"),
            policy.keeps(failed_bits.bitwiseAND(~rule_bits([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_regained = col("kept_without") & ~col("kept")
    return (
        mask_counts.select("n_docs", "n_words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", col("failing")).alias("n_failing"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
        )
    )


def _compute_quality_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    # Use a generator to block predicate pushdown. With a plain projection, a pushed-down filter would
    # duplicate the metric expressions for every rule.
    metrics = docs.select(
        passthrough, inline(transform(array(text_or_empty()), _measure_text))
    )
    bits = (
        when(expr(condition), rule_bits([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics.withColumn(
        "failed_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )


def _measure_text(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_letterless_words": _count_matching_words(words, r"\A\P{L}*\z"),
            "n_upper_words": _count_matching_words(
                words, r"\A[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*\z"
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_matching_words(words: Column, pattern: str) -> Column:
    """Count the words matching ``pattern``. Words starting with a-z are excluded without running the regex."""
    return size(
        F.filter(
            words, lambda word: ((word < "a") | (word >= "{")) & word.rlike(pattern)
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicates adjacent in ``O(n log n)``."""
    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))

    def build_ngram(_: Column, start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(ngrams, index - 1).text) | (
                ngram.text == get(ngrams, index + 1).text
            )

        starts = F.filter(ngrams, is_repeated).start
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(transform(first_words, build_ngram)), count_covered_words)
