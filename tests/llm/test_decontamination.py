"""Test benchmark overlap detection against a brute-force n-gram search."""

import random
import re

import pytest

from riskframe.llm.decontamination import (
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    capture_query_plan,
    generate_text,
    create_dirty_documents_df,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def find_overlaps_brute_force(texts, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(1, len(item_tokens) - 12)):
            item_ids_by_ngram.setdefault(item_tokens[start : start + 13], set()).add(
                item_id
            )
    for doc_id, tokens in enumerate(map(tokenize, texts)):
        matched_positions, matched_item_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - width + 1):
                if tokens[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[tokens[start : start + width]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(tokens)


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 1_500, "shard_bytes": 2_000}])
def test_find_overlaps_matches_brute_force(spark, limits):
    rng = random.Random(3)
    passages = [
        generate_text(rng, length)
        for length in (1, 4, 12, 13, 14, 40, 40, 60, 60, 60, 60)
    ] + ["la " * 20, "É é 😀"]
    items = [
        *enumerate(passages),
        (100, passages[5]),
        (6, passages[6]),
        (None, "no id"),
        (50, None),
        (51, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 3_000,
        "No ID",
        "é é 😀",
        generate_text(rng, 30_000) + " " + passages[7],
    ]
    for passage in passages:
        texts += [
            passage.upper().replace(" ", ", "),
            make_near_duplicate(rng, passage, 1),
            *passage.partition(" "),
        ]
        texts += [
            f"{generate_text(rng, prefix_length)} {passage} {rng.choice(passages)}"
            for prefix_length in (5, 900)
        ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts), create_benchmark_df(spark, items), **limits
    )
    summary_df = overlaps_df.select(
        "doc_id",
        *(
            f"overlap.{name}"
            for name in ("n_words", "n_hit", "item_ids", "contaminated")
        ),
    )
    assert sorted(summary_df.collect()) == list(find_overlaps_brute_force(texts, items))


def test_drops_document_at_exactly_five_percent_overlap_without_shuffle(spark, capsys):
    docs = create_small_df(
        spark,
        [(0, "hit" + " x" * 19), (1, "hit" + " x" * 20)],
        "doc_id long, text string",
    )
    clean_df = drop_contaminated(
        with_clashing_columns(docs, "overlap"), create_benchmark_df(spark, [(0, "hit")])
    )
    plan = capture_query_plan(clean_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_rows_equal(
        clean_df, with_clashing_columns(docs, "overlap").filter("doc_id = 1")
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = create_documents_df(
        spark, ["Où est: red, GREEN blue? Là red green.", "red", None]
    )
    overlaps_df = find_overlaps(
        docs, create_benchmark_df(spark, [(0, "red green"), (1, "green blue")])
    )
    assert overlaps_df.filter("doc_id = 0").first().overlap.word_spans == [
        (2, 5),
        (6, 8),
    ]
    assert_rows_equal(
        remove_overlaps(overlaps_df).select("doc_id", "text"),
        enumerate(["Où est: ? Là .", "red", None]),
    )


def test_checks_dirty_rows_independently_and_handles_empty_inputs(spark):
    docs = create_dirty_documents_df(spark, "a leaked question")
    benchmark_df = create_benchmark_df(spark, [(0, "a leaked question")])
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), docs.filter("text IS NULL")
    )
    assert_rows_equal(drop_contaminated(docs, benchmark_df.limit(0)), docs)
    assert find_overlaps(create_documents_df(spark, []), benchmark_df).collect() == []
