"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from riskframe.llm.shingles import JaccardThreshold
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    create_dirty_documents_df,
)


def build_corpus():
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2
    for length in (6, 20, 46, 70, 115, 300):
        original = generate_text(rng, length)
        texts += [
            make_near_duplicate(rng, original, rng.randrange(2 + length // 40))
            for _ in range(8)
        ]
        texts += [
            f"{original} {generate_text(rng, suffix_length)}"
            for suffix_length in (1, length // 8, length // 5, length // 3)
        ]
    chain = [generate_text(rng, 100)]
    frequent_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    texts += [
        *chain,
        *[frequent_text] * 30,
        *(make_near_duplicate(rng, frequent_text, rng.randrange(6)) for _ in range(70)),
    ]
    texts += [long_text, make_near_duplicate(rng, long_text, 100)]
    return rng.sample(texts, len(texts))


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, min_percent):
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= min_percent * union_size:
            yield right_id, left_id, intersection_size / union_size


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(4, 85, 2**18), (5, 80, 2_000)]
)
def test_groups_match_connected_components_of_similar_pairs(
    spark, width, percent, block_shingles
):
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in enumerate(build_corpus())
    }
    group_labels = list(shingle_sets)
    for left_id, right_id, _ in links(shingle_sets, percent):
        min_label, max_label = sorted([group_labels[left_id], group_labels[right_id]])
        group_labels = [
            min_label if label == max_label else label for label in group_labels
        ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, build_corpus()), width, percent, block_shingles
    )
    assert_rows_equal(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), group_labels[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_distinct_sets_and_one_pair_per_duplicate(spark):
    shingle_sets = {
        doc_id: get_shingles(text, 5) for doc_id, text in enumerate(build_corpus())
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    duplicate_pairs = [
        (doc_id, canonical_ids[shingles], 1.0)
        for doc_id, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != doc_id
    ]
    similar_pairs = links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 80
    )
    assert_rows_equal(
        find_similar_pairs(
            create_documents_df(spark, build_corpus()), block_shingles=3_000
        ),
        [*duplicate_pairs, *similar_pairs],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [str(i) for i in range(60)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[30:50], words[30:46])
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), shingle_words=1, min_percent=85
    )
    assert_rows_equal(groups_df, [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)])


@given(
    st.integers(1, 400), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
@settings(deadline=None, database=None, max_examples=500)
def test_sets_at_similarity_threshold_share_a_join_key(
    intersection_size, percent, split_fraction, seed
):
    union = np.random.default_rng(seed).integers(
        0, 2**64, intersection_size * 100 // percent, np.uint64
    )
    left_only_size = int(split_fraction * (len(union) - intersection_size))
    pair = union[: left_only_size + intersection_size], union[left_only_size:]
    left_keys, right_keys = (
        {
            key
            for _, keys in JaccardThreshold(percent).keys(np.sort(hashes))
            for key in keys
        }
        for hashes in pair
    )
    assert left_keys & right_keys


def test_deduplicates_repeated_rows_and_preserves_null_ids(spark):
    docs = create_dirty_documents_df(spark, "one two three four five six")
    assert_rows_equal(find_near_duplicate_groups(docs), [(7, 2, 7)])
    assert_rows_equal(drop_near_duplicates(docs), docs.distinct())


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
