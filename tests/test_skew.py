"""Skew handling distributes hot keys across partitions without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskframe.operators import quantiles
from riskframe.operators.skew import join_skewed, with_running_totals

ROWS = 180_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one customer ID (half at the same timestamp) and a third have a null ID."""
    return spark.range(ROWS).selectExpr(
        "id AS row_no",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('c', id % 1000) END AS customerid",
        "TIMESTAMP_NTZ '2018-01-01' + make_dt_interval(0, if(id % 2 = 0, 0, hash(id) % 99999)) AS transactionstarttime",
        "double(hash(id, 1) % 1000) AS value",
        "if(hash(id, 2) % 9 = 0, 'b', 'a') AS productcategory",
    )


def assert_dataframes_equal(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


def test_running_totals_match_standard_window(skewed):
    window = Window.partitionBy("customerid")
    expected_df = skewed.select(
        "row_no",
        F.sum("value").over(window.orderBy(desc("row_no"))),
        F.sum("value").over(window),
    )
    totals_df = with_running_totals(skewed, ["customerid"], [-col("row_no")], ["value"])
    assert_dataframes_equal(
        totals_df.select("row_no", "value_so_far", "value_in_all"), expected_df
    )


def test_skew_join_matches_standard_left_join(skewed):
    counts_df = skewed.groupBy("customerid").count()
    assert_dataframes_equal(
        join_skewed(skewed, counts_df, ["customerid"], "row_no"),
        skewed.join(counts_df, "customerid", "left"),
    )


@pytest.mark.parametrize("rows", [1, 2, 4, 9_999, 10_000, 10_001, 120_002])
@pytest.mark.parametrize("brackets", ["sound", "too narrow"])
def test_quartiles_are_exact_regardless_of_sampled_bounds(
    spark, monkeypatch, rows, brackets
):
    monkeypatch.setattr(quantiles, "_SAMPLE_ROWS", 10_000)
    if brackets == "too narrow":
        monkeypatch.setattr(quantiles, "_STANDARD_ERRORS", 0)
    distributions = {
        "spread": "hash(id) / 7",
        "sorted": "id * id",
        "tied": "if(id % 3 = 0, 5, id % 11)",
        "two": "id % 2",
    }
    df = spark.range(rows, numPartitions=13).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in distributions.items())
    )
    arrow_table = df.toArrow()
    summary_rows = quantiles.describe(
        df, quantiles.finite_columns(df.columns)
    ).collect()
    assert {row.column_name: [row.q1, row.median, row.q3] for row in summary_rows} == {
        name: pytest.approx(
            np.quantile(arrow_table[name], [0.25, 0.5, 0.75]).tolist(), rel=1e-14
        )
        for name in distributions
    }
