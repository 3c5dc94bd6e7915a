"""Test the built-in corpus queries against their SQL equivalents and expected behaviour."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from riskframe.llm import queries
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import test_repeats


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_data):
    return dict(
        queries.table(spark, small_data, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "quality_verdicts", "benchmark_overlap"]
)
def test_queries_match_their_sql(spark, small_data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_data),
        getattr(queries, f"{name.upper()}_SQL"),
        small_data,
    )


def test_repeated_passages_are_aggregated_per_document(spark, small_data, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, (_, size, spans, retained_bytes) in zip(
            texts, test_repeats.remove_repeats_brute_force(texts.values(), 100)
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_data), expected)


def test_default_mix_is_150_percent_of_corpus_size(spark, small_data):
    corpus_size, mix_size = (
        queries.source_mix(spark, small_data).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert mix_size == pytest.approx(1.5 * corpus_size, rel=0.01)


def test_quality_policy_agrees_with_labels(spark, medium_data):
    labelled_df = queries.quality_verdicts(spark, medium_data).join(
        queries.table(spark, medium_data, "labels"), "doc_id"
    )
    matches_label = col("kept") == (col("quality") == 1)
    assert (
        labelled_df.filter("NOT base_failed")
        .agg(avg(matches_label.cast("int")))
        .first()[0]
        >= 0.97
    )
