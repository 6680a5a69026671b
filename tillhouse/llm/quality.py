"""Text quality rules, recorded as a table of metrics with a failure bitmask.

Scanning the text is the expensive step, so `compute_quality_metrics` does it once and records each
rule's result as one bit. A policy is just a mask over these bits: applying a policy, comparing two,
or running a rule ablation only reads the stored metrics, never the text. Everything here uses
built-in Spark functions, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_or,
    bitwise_not,
    btrim,
    concat_ws,
    endswith,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.frames import let, sanitise_text, with_fields
from tillhouse.llm.words import WHITESPACE

# Failure condition per rule. Order sets the bit position in stored metrics, so only append rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "stuttering": "100 * n_stutter_words > 30 * n_words",
    "repeated_lines": "100 * distinct_line_chars < 70 * line_chars",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "garbled": "100 * n_garbled > word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Bump the version whenever the rules change."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        """Return `failure_bits` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "stuttering",
        "repeated_lines",
        "shouting",
        "garbled",
    ),
)
PROSE_ONLY_POLICY = QualityPolicy(
    "prose-only-1",
    (
        *STANDARD_POLICY.rules,
        "mostly_bullets",
        "trailing_off",
        "few_sentences",
        "too_many_words",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics for each full text, plus `failure_bits` with one bit set per failed rule.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text gets 0
    for every metric and fails only `too_few_words`. Rows are evaluated independently, regardless
    of id. Existing columns with the same names as the output columns are overwritten.
    """
    metrics_df = reduce(with_fields, _text_metrics(sanitise_text()), docs)
    bits = (
        when(expr(RULES[rule]), bit).otherwise(0) for rule, bit in RULE_BITS.items()
    )
    return metrics_df.withColumn("failure_bits", sum(bits, lit(0).cast("long")))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `policy` version, the `failed_rules` under that policy, and a `kept` flag."""
    failed_rules = [
        when(_has_failure_bit(RULE_BITS[rule]), rule) for rule in policy.rules
    ]
    return metrics_df.withColumns(
        {
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)).cast("array<string>"),
            "kept": policy.keeps(),
        }
    )


def compute_rule_ablation(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those whose outcome depends on it alone.

    `decided_documents` would be kept if a rule that is `in_policy` were removed, or filtered out
    if a rule outside the policy were added. `fails_with_bits` is a bitmask of the other rules that
    fail together with it in at least one document. Empty input returns no rows.
    """
    rules = [
        struct(lit(r).alias("rule"), lit(bit).alias("bit"))
        for r, bit in RULE_BITS.items()
    ]
    bit = F.col("bit")
    is_sole_failure = _has_failure_bit(bit) & (
        policy.violations().bitwiseAND(bitwise_not(bit)) == 0
    )
    other_failures = when(
        _has_failure_bit(bit), F.col("failure_bits").bitwiseXOR(bit)
    ).otherwise(0)
    return (
        _aggregate_by_failure_bits(metrics_df)
        .select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            _sum_if("documents", _has_failure_bit(bit)).alias("failing_documents"),
            _sum_if("documents", is_sole_failure).alias("decided_documents"),
            _sum_if("words", is_sole_failure).alias("decided_words"),
            bit_or(other_failures).alias("fails_with_bits"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of `kept_before` and `kept_after`."""
    return (
        _aggregate_by_failure_bits(metrics_df)
        .groupBy(before.keeps().alias("kept_before"), after.keeps().alias("kept_after"))
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failure_bits(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _has_failure_bit(bit: Column | int) -> Column:
    return F.col("failure_bits").bitwiseAND(bit) != 0


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, F.col(column)).otherwise(0))


def _text_metrics(text: Column) -> list[Column]:
    """Build the structs of counts. Regexes are slow, so only one scans the full text."""
    normalized = text
    for char in WHITESPACE.replace(" ", ""):
        normalized = replace(normalized, lit(char), lit(" "))
    lines = F.filter(split(text, "\n"), lambda line: _trim_whitespace(line) != "")
    return [
        let(
            normalized,
            lambda col: let(split(col, " "), lambda parts: _word_counts(col, parts)),
        ),
        let(lines, _line_counts),
        let(_concat_matches(text, r"[^\p{Ll}\s]+"), _character_counts),
    ]


def _word_counts(text: Column, parts: Column) -> Column:
    def compute_counts(hashes: Column) -> Column:
        return _long_struct(
            n_words=size(hashes),
            word_chars=F.length(text) - size(parts) + 1,
            n_repeat_words=_count_repeated_words(hashes),
            n_stutter_words=size(
                F.filter(hashes, lambda x, i: x == get(hashes, i - 1))
            ),
        )

    words = F.filter(parts, lambda part: part != "")
    return let(transform(words, lambda word: xxhash64(word)), compute_counts)


def _line_counts(lines: Column) -> Column:
    def count_matching(
        predicate: Callable[[Column, Column], Column], *markers: str
    ) -> Column:
        def matches_any(line: Column) -> Column:
            return reduce(or_, (predicate(line, lit(marker)) for marker in markers))

        return size(F.filter(transform(lines, _trim_whitespace), matches_any))

    distinct = array_distinct(lines)
    return _long_struct(
        n_lines=size(lines),
        line_chars=_total_length(lines),
        n_dup_lines=size(lines) - size(distinct),
        distinct_line_chars=_total_length(distinct),
        n_bullet_lines=count_matching(startswith, "- ", "* ", "•"),
        n_ellipsis_lines=count_matching(endswith, "...", "…"),
        n_sentence_lines=count_matching(endswith, *'.!?"”。'),
    )


def _character_counts(unusual: Column) -> Column:
    """Count character classes in `unusual`, the text without whitespace or lowercase letters."""
    return _long_struct(
        n_symbols=F.length(_concat_matches(unusual, "[#*$%&|<>]+")),
        n_non_letters=F.length(_concat_matches(unusual, r"[^\p{L}\p{M}]+")),
        n_capitals=F.length(_concat_matches(unusual, r"\p{Lu}+")),
        n_garbled=F.length(_concat_matches(unusual, r"[\x00-\x1F\uFFFD]+")),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by an 8-gram that occurs more than once in the text.

    N-grams are compared by 64-bit hash. Most texts have no duplicates; only those that do are
    sorted, which makes equal n-grams adjacent.
    """

    def double_ngram_length(ngrams: Column, length: int) -> Column:
        def hash_pairs(col: Column) -> Column:
            return transform(
                col, lambda ngram, i: xxhash64(ngram, get(col, i + length))
            )

        return let(ngrams, hash_pairs)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = get(sorted_ngrams, i - 1)
            following = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == previous["hash"]) | (
                ngram["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda x, i: least(lit(8), x - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda x, i: struct(x.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    full_ngrams = F.slice(
        reduce(double_ngram_length, (1, 2, 4), hashes), 1, size(hashes) - 7
    )
    return when(size(hashes) > 8, let(full_ngrams, count_repeated)).otherwise(0)


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def _concat_matches(text: Column, pattern: str) -> Column:
    return concat_ws("", regexp_extract_all(text, lit(pattern), 0))


def _total_length(strings: Column) -> Column:
    return F.length(concat_ws("", strings))


def _long_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))
