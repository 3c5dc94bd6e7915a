"""Test exact substring deduplication against a brute-force sliding-window implementation."""

import random

import numpy as np
import pytest

from riskframe.llm.batches import find_true_runs
from riskframe.llm.repeats import decode_deduplicated_text, remove_repeats
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    capture_query_plan,
    generate_text,
    create_dirty_documents_df,
)


def build_corpus():
    rng = random.Random(2)
    original = generate_text(rng, 900)
    boilerplate = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 3_000,
        "é😀" * 200,
        long_text,
        make_near_duplicate(rng, long_text, 300),
    ]
    texts += [
        original[:2_000],
        original[2_000:],
        *(make_near_duplicate(rng, original, edits) for edits in (0, 0, 3, 20, 90)),
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {boilerplate} {generate_text(rng, rng.randrange(30))}"
        for _ in range(80)
    ]
    texts += [boilerplate[:100]] * 40 + [boilerplate[:99]] * 3
    return rng.sample(texts, len(texts))


def remove_repeats_brute_force(texts, length):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                duplicate_mask[start : start + length] = True
            seen_windows.add(data[start : start + length])
        yield doc_id, len(data), list(
            zip(*find_true_runs(duplicate_mask))
        ), np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 2**18), (100, 4_000), (9, 2**16)]
)
def test_remove_repeats_matches_brute_force(spark, length, shard_bytes):
    actual = remove_repeats(
        create_documents_df(spark, build_corpus()), length, shard_bytes
    ).collect()
    assert sorted(actual) == list(remove_repeats_brute_force(build_corpus(), length))


def test_texts_are_shuffled_only_once(spark, tmp_path, capsys):
    create_documents_df(spark, build_corpus()).repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(f"{tmp_path}/docs")
    result_df = remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    result_df.collect()
    final_plan, _ = capture_query_plan(result_df, capsys).split("== Initial Plan ==")
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_matches_respect_document_boundaries_and_partial_utf8_is_replaced(spark):
    result_df = remove_repeats(
        create_documents_df(spark, ["abc", "def", "bcde", "wxyé", "wxyè!"]),
        min_length=4,
    )
    assert_rows_equal(
        decode_deduplicated_text(result_df),
        enumerate(["abc", "def", "bcde", "wxyé", "\ufffd!"]),
    )


def test_duplicate_row_does_not_match_itself(spark):
    assert_rows_equal(
        remove_repeats(create_dirty_documents_df(spark, "abcdefgh"), min_length=4),
        [(7, 8, [], b"abcdefgh")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
