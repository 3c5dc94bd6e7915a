"""Tests for RFM, behavioural features and the feature matrix, using hand-calculated examples."""

from datetime import datetime

import pytest

from riskframe.operators import encoding, rfm
from riskframe.operators.transactions import clean
from riskframe.sources.small import TooLargeError, create_small_df
from tests.comparing import assert_rows_equal

SNAPSHOT_DATE = datetime(2018, 11, 16)


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        (1, "T1", "C1", "2018-11-10T23:00:00Z", 100.0, "airtime"),
        (2, "T2", "C1", "2018-11-11T01:00:00Z", 200.0, "airtime"),
        (3, "T3", "C1", "2018-11-14T06:00:00Z", 300.0, "tv"),
        (4, "T4", "C2", "2018-11-16T02:00:00Z", 50.0, "tv"),
        (5, "T5", "C3", "2018-11-12T12:00:00Z", 70.0, None),
        (6, None, "C3", "2018-11-12T12:00:00Z", 70.0, None),
        (7, "T7", "C4", "not a date", 40.0, "airtime"),
        (8, "T8", "C4", "2018-11-01T00:00:00Z", None, "utility"),
        (9, "T9", None, "2018-11-20T00:00:00Z", 10.0, "tv"),
    ]
    schema = (
        "row_no bigint, transactionid string, customerid string, "
        "transactionstarttime string, value double, productcategory string"
    )
    return clean(create_small_df(spark, rows, schema))


def test_rfm_at_snapshot_counts_ids_and_allows_negative_recency(transactions):
    expected = [
        ("C1", 1, 3, 200.0),
        ("C2", -1, 1, 50.0),
        ("C3", 3, 1, 70.0),
        ("C4", 15, 2, 40.0),
    ]
    assert_rows_equal(
        rfm.compute_customer_rfm(transactions, SNAPSHOT_DATE, rfm.FrequencyMode.IDS),
        expected,
    )


def test_default_rfm_counts_rows_and_includes_null_customers_when_inferring_snapshot(
    transactions,
):
    expected = [
        ("C1", 5, 3, 200.0),
        ("C2", 3, 1, 50.0),
        ("C3", 7, 2, 70.0),
        ("C4", 19, 2, 40.0),
    ]
    assert_rows_equal(rfm.compute_customer_rfm(transactions), expected)


def test_one_hot_levels_are_sorted_with_null_last_and_unseen_values_are_zeros(spark):
    (levels,) = encoding.fit_levels(
        create_small_df(spark, [("b",), (None,), ("a",)], "kind string"), ["kind"]
    ).values()
    new_df = create_small_df(spark, [("b",), (None,), ("z",)], "kind string")
    expected = [("b", [0, 1, 0]), (None, [0, 0, 1]), ("z", [0, 0, 0])]
    assert_rows_equal(
        new_df.select("kind", encoding.one_hot("kind", levels, "encoded")), expected
    )


def test_too_many_levels_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 3)
    with pytest.raises(TooLargeError, match="category levels"):
        encoding.fit_levels(spark.range(4), ["id"])
