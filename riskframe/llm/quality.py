"""Quality rules as a bitmask: metrics are computed once per text, and each failed rule sets one bit.

A policy is a mask over those bits. A stored quality report is therefore enough to evaluate any policy version,
and the impact of each of its rules, without rereading the texts. Everything here is a Spark SQL expression.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.columns import require_columns
from riskframe.execution import filter_without_pushdown
from riskframe.llm.expressions import WORD, let, null_to_empty, words

REPEAT_WINDOW = 8

# Each rule maps text metrics to a failure condition. Order determines bit position, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["dup_line_chars"] > 30 * m["line_chars"],
    "shouting": lambda m: 100 * m["n_capitals"] > 40 * m["n_letters"],
    "few_letters": lambda m: 100 * m["n_letters"] < 50 * m["word_chars"],
    "odd_word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 20 * m["n_words"]
    ),
    "stuttering": lambda m: 100 * m["n_stutters"] > 40 * m["n_words"],
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(rule) for rule in set(self.rules))

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failed_rules.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
        "stuttering",
    ),
)


def rule_bit(rule: str) -> int:
    """Return the bit that `rule` sets in `failed_rules`."""
    return 1 << list(RULES).index(rule)


def assess_quality(text: Column) -> Column:
    """Return a struct of a text's quality metrics and its `failed_rules` bitmask.

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_letters` and `n_capitals`: counts of `#*$%&|<>`, letters (including marks) and capitals.
    - `n_dup_lines` and `dup_line_chars`: the number and total length of non-blank lines that duplicate
      an earlier line. `line_chars` is the total length of all non-blank lines.
    - `n_repeat_words`: the number of words covered by any `REPEAT_WINDOW`-word window that repeats in the text.
    - `n_stutters`: the number of words equal to the preceding word.

    Null or blank text gets 0 for every metric and fails `too_short`. Texts are never truncated.
    """

    def add_failed_rules(metrics: Column) -> Column:
        bits = (
            when(predicate(metrics), rule_bit(rule)).otherwise(0)
            for rule, predicate in RULES.items()
        )
        return metrics.withField(
            "failed_rules",
            reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).cast("long"),
        )

    return let(_compute_text_metrics(null_to_empty(text)), add_failed_rules)


def build_quality_report(docs: DataFrame) -> DataFrame:
    """Return only `doc_id` and the `assess_quality` fields for every row, including rows with duplicate or null ids."""
    require_columns(docs, ["doc_id", "text"], "The document table")
    return docs.select("doc_id", inline(array(assess_quality(col("text")))))


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows whose `assess_quality` result passes the policy, unchanged and including duplicates."""
    require_columns(docs, ["text"], "The document table")
    return filter_without_pushdown(
        docs, policy.keeps(assess_quality(col("text"))["failed_rules"])
    )


def compute_ablations(
    report: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute ablation statistics from a quality report, with one row per policy `version` and `rule`.

    `failing` counts documents that fail the rule. `regained` counts those that fail no other rule of the policy
    and would pass without it, and `regained_words` their words. `fails_with` is the OR of the failing documents'
    bitmasks. `kept` counts documents that pass the whole policy. An empty report returns no rows.
    """
    bitmask_counts = report.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(*map(lit, (policy.version, rule, policy.mask, rule_bit(rule))))
        for policy in policies
        for rule in policy.rules
    ]
    exploded = bitmask_counts.select(
        "*", inline(array(*policy_rules)).alias("version", "rule", "mask", "bit")
    )
    policy_failures = col("failed_rules").bitwiseAND(col("mask"))
    fails_rule = policy_failures.bitwiseAND(col("bit")) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return exploded.groupBy("version", "rule").agg(
        sum_if("documents", policy_failures == 0).alias("kept"),
        sum_if("documents", fails_rule).alias("failing"),
        sum_if("documents", policy_failures == col("bit")).alias("regained"),
        sum_if("words", policy_failures == col("bit")).alias("regained_words"),
        bit_or(when(fails_rule, col("failed_rules")).otherwise(0)).alias("fails_with"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def sum_lengths(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]++", ""))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        metrics = {
            "n_words": size(tokens),
            "word_chars": sum_lengths(tokens),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "line_chars": sum_lengths(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": sum_lengths(lines) - sum_lengths(distinct_lines),
            "n_repeat_words": let(_window_hashes(tokens), _count_words_in_repeats),
            "n_stutters": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _window_hashes(tokens: Column) -> Column:
    """Compute a 64-bit hash of each `REPEAT_WINDOW`-word sliding window by repeatedly doubling the window width."""

    def double_width(hashes: Column, width: Column) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, width + 1, size(hashes)),
            lambda a, b: xxhash64(a, b),
        )

    widths = lit([2**step for step in range(REPEAT_WINDOW.bit_length() - 1)])
    hashes = aggregate(
        widths, transform(tokens, lambda word: xxhash64(word)), double_width
    )
    return F.slice(hashes, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0)))


def _count_words_in_repeats(windows: Column) -> Column:
    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_by_hash = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, let(let(sorted_by_hash, find_repeat_starts), count_covered_words)
    ).otherwise(0)
