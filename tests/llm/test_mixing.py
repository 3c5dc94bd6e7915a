"""Test apportionment against seat-by-seat allocation, and source mixing against its targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.mixing import (
    allocate_capped_targets,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
)
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 60)), min_size=1, max_size=8),
    st.integers(0, 150),
)
@settings(deadline=None, database=None, max_examples=300)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, seats):
    votes, limits = zip(*parties)
    quotients = [
        (-Fraction(votes[p], 2 * seats_won + 1), p)
        for p, limit in enumerate(limits)
        for seats_won in range(limit)
    ]
    expected_seats = Counter(
        party for quotient, party in sorted(quotients)[:seats] if quotient
    )
    assert allocate_sainte_lague(votes, seats, limits) == [
        expected_seats[party] for party in range(len(parties))
    ]


def test_redistributes_budget_above_source_cap():
    assert allocate_capped_targets([3, 1, 2, 0], [10, 500, 50, 9], Fraction(120)) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_capped_targets([3, 1], [10, 20], Fraction(100)) == [10, 20]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, rng.randrange(200)) for _ in range(1_500)),
    ]
    sources = ["hot"] * 12 + ["Zed", "é", "é", "b", "b", "b", None]
    rows = [
        (doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ] + [(-1, None, "wordless")]
    return create_small_df(spark, rows, "doc_id long, text string, source string")


def test_mix_meets_source_targets_and_planned_word_counts(docs):
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert list(weights.items()) == [
        ("Zed", 3),
        ("b", 1),
        ("hot", 2),
        ("wordless", 3),
        ("é", 1),
        (None, 2),
    ]
    plan_rows = plan_mix(docs, weights, 1.5).collect()
    source_sizes = Counter()
    allocated_words = Counter()
    for row in plan_rows:
        assert (
            row.mix.size == len((row.text or "").encode().split())
            and 0 <= row.mix.taken <= 2 * row.mix.size
        )
        source_sizes[row.source] += row.mix.size
        allocated_words[row.source] += row.mix.taken
    limits = [2 * source_sizes[source] for source in weights]
    targets = dict(
        zip(
            weights,
            allocate_capped_targets(
                list(weights.values()), limits, Fraction(3, 2) * source_sizes.total()
            ),
        )
    )
    source_stats = {
        (row.source, row.mix.source_size, row.mix.target) for row in plan_rows
    }
    assert source_stats == {
        (source, source_sizes[source], float(target))
        for source, target in targets.items()
    }
    assert all(
        abs(allocated_words[source] - target) <= 96
        for source, target in targets.items()
    )

    original_texts = {row.doc_id: row.text for row in plan_rows}
    output_word_counts = Counter()
    for row in mix_documents(docs.repartition(5), weights, budget_share=1.5).collect():
        assert row.text in original_texts[row.doc_id] and row.epoch in (0, 1)
        output_word_counts[row.doc_id] += len(row.text.encode().split())
    assert output_word_counts == Counter(
        {row.doc_id: row.mix.taken for row in plan_rows}
    )


def test_seed_controls_sampling_and_unweighted_sources_are_excluded(docs):
    first_sample, second_sample = (
        plan_mix(docs, {"hot": 1}, 0.2, seed=seed).filter("mix.taken > 0").collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first_sample} == {"hot"}
    assert {row.doc_id for row in first_sample} != {row.doc_id for row in second_sample}


def test_counts_each_dirty_row_and_handles_empty_input(spark):
    dirty_df = create_dirty_documents_df(spark, "one two three four")
    mixed_df = mix_documents(dirty_df, {"a": 1, None: 1}, budget_share=2, block_words=1)
    assert_rows_equal(
        mixed_df,
        [
            (*row, epoch)
            for row in dirty_df.filter("text IS NOT NULL").collect()
            for epoch in (0, 1)
        ],
    )
    assert_rows_equal(plan_mix(dirty_df, {"a": 1}).drop("mix"), dirty_df)
    assert mix_documents(create_documents_df(spark, []), {}).collect() == []
