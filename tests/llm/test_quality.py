"""Test the quality report against a Python reference, and policies and ablations against hand-computed cases."""

import random
import re
from collections import Counter

from riskframe.llm import quality
from riskframe.llm.quality import Policy, rule_bit
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    capture_query_plan,
    generate_text,
    create_dirty_documents_df,
)

CLEAN_TEXT = generate_text(random.Random(4), 60)


def compute_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9, 100_000)),
        "x\nx\r\nx\n \n \n\n\nx",
        "<a>|#*$%& é",
    ]
    texts += [generate_text(rng, length, vocabulary=2) for length in range(10, 60)] + [
        generate_text(rng, 100_000, vocabulary=5)
    ]
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    report_df = quality.build_quality_report(create_documents_df(spark, texts)).select(
        "doc_id", *metric_cols
    )
    assert_rows_equal(
        report_df,
        [
            (doc_id, *compute_quality_metrics(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_violation_sets_its_own_bit(spark):
    # Each variant of the same synthetic text deliberately violates one rule.
    words = CLEAN_TEXT.split()
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_phrases": f"{CLEAN_TEXT} {' '.join(words[:11])}",
        "symbols": "# ".join(words),
        "repeated_lines": "\nread more\n".join(
            " ".join(words[start : start + 2]) for start in range(0, 60, 2)
        ),
        "shouting": CLEAN_TEXT.upper(),
        "few_letters": "12345 ".join(words),
        "odd_word_length": " ".join(word * 9 for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    boundary_texts = [
        " ".join(words[:20]),
        f"{' '.join(words[:51])} {' '.join(words[:9])}",
    ]
    report_df = quality.build_quality_report(
        create_documents_df(spark, [*failing_texts.values(), *boundary_texts])
    ).select("doc_id", "failed_rules")
    assert_rows_equal(report_df, enumerate([*map(rule_bit, failing_texts), 0, 0]))
    assert set(failing_texts) == set(quality.CURRENT_POLICY.rules)


def test_ablations_are_computed_from_rule_bitmask(spark):
    too_short_bit, symbols_bit, uppercase_bit = map(
        rule_bit, ("too_short", "symbols", "shouting")
    )
    rows = [
        (0, 50),
        (too_short_bit, 5),
        (too_short_bit, 7),
        (too_short_bit | symbols_bit, 3),
        (symbols_bit | uppercase_bit, 40),
    ]
    policies = [Policy(1, ("too_short",)), Policy(2, ("too_short", "symbols"))]
    assert_rows_equal(
        quality.compute_ablations(
            create_small_df(spark, rows, "failed_rules long, n_words long"), policies
        ),
        [
            (1, "too_short", 2, 3, 3, 15, too_short_bit | symbols_bit),
            (2, "too_short", 1, 3, 2, 12, too_short_bit | symbols_bit),
            (2, "symbols", 1, 2, 1, 40, too_short_bit | symbols_bit | uppercase_bit),
        ],
    )


def test_filter_computes_metrics_once_without_udfs_and_preserves_valid_rows(
    spark, tmp_path, capsys
):
    create_dirty_documents_df(spark, CLEAN_TEXT).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    plan = capture_query_plan(quality.filter_by_policy(docs), capsys)
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Exchange", plan
    )
    assert_rows_equal(quality.filter_by_policy(docs), docs.filter("text IS NOT NULL"))
    assert quality.build_quality_report(docs).count() == docs.count()


def test_empty_input_returns_no_ablations(spark):
    assert (
        quality.compute_ablations(
            quality.build_quality_report(create_documents_df(spark, []))
        ).collect()
        == []
    )
