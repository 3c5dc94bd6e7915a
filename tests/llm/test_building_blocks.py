"""Test suffix arrays, FM-index search, postings, connected components and array expressions against brute force."""

import os
import random
import re
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.llm import batches, bwt
from riskframe.llm.components import connected_components
from riskframe.llm.expressions import merge_spans, prefix_scan
from riskframe.llm.postings import (
    POSTINGS_SCHEMA,
    build_posting_batch,
    find_shared_postings,
)
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal

piece_strategy = st.lists(st.sampled_from([0, 1, 1, 1, 2, 300]), max_size=25)
shard_strategy = st.builds(
    lambda piece, repeats, tail: np.array(piece * repeats + tail + [0]),
    piece_strategy,
    st.integers(1, 9),
    piece_strategy,
)


def get_suffix(symbols, start):
    return list(takewhile(bool, symbols[start:]))


@given(shard_strategy, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_suffix_array_and_bounded_lcp_match_brute_force(symbols, max_lcp):
    suffix_array = bwt.suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: get_suffix(symbols, start)
    )
    lcp_lengths = [
        len(os.path.commonprefix([get_suffix(symbols, a), get_suffix(symbols, b)]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert bwt.bounded_lcp(symbols[suffix_array - 1], max_lcp).tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


def test_suffix_array_sorts_shard_too_large_for_packed_keys():
    symbols = np.append(np.random.default_rng(0).integers(1, 3, 2**21 + 5), 0)
    suffix_array = bwt.suffix_array(symbols)
    data = symbols.astype(np.uint8).tobytes()
    assert all(
        data[a : a + 80] < data[b : b + 80]
        for a, b in zip(suffix_array[::97], suffix_array[1::97])
    )


@given(
    shard_strategy,
    st.lists(st.sampled_from([1, 1, 2, 300, 1025]), min_size=1, max_size=5),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = bwt.FmIndex(symbols, sample_rate=4)
    rows = batches.concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)].tolist() == pattern
    ]
    assert sorted(index.locate(rows)) == expected


@given(st.lists(st.none() | st.text("aB É\t\n.😀\x1c"), min_size=2))
@settings(deadline=None, database=None)
def test_split_words_respects_text_boundaries(texts):
    words = batches.split_words(
        pa.array(texts, pa.string())[1:], batches.PUNCTUATION_TABLE
    )
    actual = [
        words.tokens[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts[1:]
    ]


def test_hot_key_sends_one_posting_per_batch_to_its_task(spark):
    keys = np.array([5, 5, 6, 5, 7, 5, 5, 7], np.uint64)
    posting_batches = [
        build_posting_batch(keys[rows], np.arange(8)[::-1][rows], np.arange(8)[rows])
        for rows in np.s_[:5, 5:]
    ]
    assert [batch["copies"].to_pylist() for batch in posting_batches] == [
        [0, 0, 1, 3, 1],
        [0, 2, 1],
    ]
    shared_df = find_shared_postings(
        spark.createDataFrame(pa.Table.from_batches(posting_batches), POSTINGS_SCHEMA)
    )
    hot_key_rows = [(5, doc_id, 7 - doc_id, 5, 1, 6) for doc_id in (7, 6, 4, 2, 1)]
    assert_rows_equal(
        shared_df, [*hot_key_rows, (7, 3, 4, 2, 0, 7), (7, 0, 7, 2, 0, 7)]
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (600, 600),
        (700, 701),
        (701, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in (*range(201, 500), 900)),
        (701, 700),
    ]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "one long, other long")),
        expected,
    )


def test_prefix_scan_and_merge_spans(spark):
    arrays = [list(range(size)) for size in (0, 1, 2, 3, 4, 5, 64, 65)]
    sums_df = create_small_df(spark, zip(arrays), "xs array<int>").select(
        prefix_scan(col("xs"), lambda a, b: a + b)
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]
    spans_df = create_small_df(
        spark,
        [([(9, 10), (0, 6), (1, 2), (6, 7)],), ([],)],
        "xs array<struct<start: int, end: int>>",
    )
    assert [row[0] for row in spans_df.select(merge_spans(col("xs"))).collect()] == [
        [(0, 7), (9, 10)],
        [],
    ]
