"""Train/test splits and folds have exact sizes and are independent of partitioning."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from riskframe.operators import sampling
from riskframe.queries import training
from riskframe.queries.inputs import table
from tests.comparing import assert_rows_equal

class_counts = st.fixed_dictionaries(
    {0: st.integers(0, 10**13), 1: st.integers(0, 10**13)}
)


def make_labelled_df(spark, num_rows):
    label_expr = "CASE id % 7 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE 0 END"
    return spark.range(num_rows).selectExpr(
        "id AS row_no", f"{label_expr} AS is_high_risk"
    )


@given(class_counts)
def test_allocated_test_counts_preserve_class_proportions(counts):
    test_counts = sampling.allocate_test_counts(counts, 0.3)
    total_rows = sum(counts.values())
    test_size = -(-3 * total_rows // 10)
    assert sum(test_counts.values()) == test_size
    assert all(
        abs(test_counts[label] * total_rows - test_size * counts[label])
        <= total_rows / 2
        for label in counts
    )


def test_allocation_breaks_ties_in_favour_of_class_zero():
    assert sampling.allocate_test_counts({0: 2, 1: 2}, 0.2) == {0: 1, 1: 0}


@given(class_counts, st.integers(1, 10))
def test_fold_sizes_differ_by_at_most_one(counts, folds):
    fold_counts = sampling.fold_counts(counts, folds)
    for sizes in (
        [fold[0] for fold in fold_counts],
        [fold[1] for fold in fold_counts],
        [fold[0] + fold[1] for fold in fold_counts],
    ):
        assert max(sizes) - min(sizes) <= 1
    assert {
        label: sum(fold[label] for fold in fold_counts) for label in counts
    } == counts


@pytest.mark.parametrize("rows", [0, 1, 3, 30, 20_000])
def test_split_and_fold_sizes_match_reported_counts(spark, rows):
    split = sampling.split_rows(make_labelled_df(spark, rows), test_share=0.3, folds=3)
    reported_counts = {None: split.test_counts, **dict(enumerate(split.fold_counts))}
    assert_rows_equal(
        split.rows.groupBy("split_name", "fold_no", "is_high_risk").count(),
        [
            ("test" if fold is None else "train", fold, label, count)
            for fold, counts in reported_counts.items()
            for label, count in counts.items()
            if count
        ],
    )
    assert split.train_rows + split.test_rows == sum(
        row_no % 7 != 1 for row_no in range(rows)
    )


def test_split_is_random_and_deterministic_per_seed(spark, monkeypatch):
    df = make_labelled_df(spark, 40_000)
    test_df = sampling.split_rows(df).test
    assert all(
        600 < count < 780
        for _, count in test_df.groupBy(floor(col("row_no") / 4000)).count().collect()
    )
    assert (
        test_df.intersect(sampling.split_rows(df, seed=1).test).count()
        < test_df.count() / 3
    )

    # Lower the limit to force the second boundary search pass that billions of rows would need.
    monkeypatch.setattr(sampling, "_MAX_KEYS_PER_BOUNDARY", 1)
    assert_rows_equal(sampling.split_rows(df.repartition(5)).test, test_df)


def test_customer_split_assigns_each_customer_to_one_split(
    spark, awkward_data, tiny_slices
):
    split_df = training.customer_split(spark, awkward_data)
    customers = (
        split_df.groupBy("customerid", "split_name")
        .agg(F.max("is_high_risk").alias("label"))
        .collect()
    )
    assert len({row.customerid for row in customers}) == len(customers)
    test_counts = Counter(row.label for row in customers if row.split_name == "test")
    assert test_counts.total() == math.ceil(len(customers) / 5)
    assert test_counts == Counter(
        sampling.allocate_test_counts(Counter(row.label for row in customers), 0.2)
    )
    eligible_df = table(spark, awkward_data, "labelled_features").filter(
        "is_high_risk < 2 AND customerid IS NOT NULL"
    )
    assert_rows_equal(split_df.select("row_no"), eligible_df.select("row_no"))
