"""Check that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from riskframe import execution
from riskframe.operators import evaluation, quantiles, transactions
from riskframe.queries import profiling, sql
from riskframe.queries import evaluation as evaluation_queries
from riskframe.sources.small import create_small_df
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_approximate_quartiles_stay_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=11).selectExpr(
        "if(id % 50 = 0, 'rare', 'usual') AS kind",
        "if(id % 9 = 0, double('nan'), exp(hash(id) / 1e8)) AS size",
    )
    pdf = df.toPandas().dropna()
    for row in quantiles.approximate_quartiles(df, ["size"], by=["kind"]).collect():
        sizes = pdf[pdf.kind == row.kind]["size"]
        assert (row.value_count, row.minimum, row.maximum) == (
            len(sizes),
            sizes.min(),
            sizes.max(),
        )
        for name, quantile in quantiles.QUARTILES.items():
            assert (
                abs((sizes <= row[name]).sum() - quantile * len(sizes))
                <= 0.001 * len(sizes) + 1
            )


def test_active_customer_estimate_is_exact_at_low_cardinality(spark, awkward_data):
    expected_sql = f"""SELECT period_name, count(*) AS transaction_count, count(DISTINCT customerid) AS customer_estimate
        FROM (SELECT customerid, unnest([strftime(t, '%Y-%m-%d'), strftime(t, '%Y-%m'), 'all']) AS period_name
            FROM {sql.HISTORY} WHERE t IS NOT NULL AND customerid IS NOT NULL) GROUP BY 1"""
    assert_matches_sql(
        profiling.approx_active_customers(spark, awkward_data),
        expected_sql,
        awkward_data,
    )


def test_active_customer_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    df = spark.range(600_000).selectExpr(
        "string(id) AS customerid",
        "TIMESTAMP_NTZ '2018-01-31' + make_dt_interval(int(id % 3)) AS transactionstarttime",
    )
    baseline_df = transactions.estimate_active_customers(df)
    assert all(
        row.customer_estimate == pytest.approx(row.transaction_count, rel=0.05)
        for row in baseline_df.collect()
    )
    with_duplicates_df = transactions.estimate_active_customers(
        df.union(df.sample(0.5, seed=0)).repartition(5)
    )
    assert_rows_equal(
        with_duplicates_df.drop("transaction_count"),
        baseline_df.drop("transaction_count"),
    )


def test_approximate_auc_is_accurate_for_tied_and_clustered_scores(spark):
    signal = "(hash(id) / 4e9 + is_high_risk / 4)"
    score_exprs = [
        signal,
        f"0.5 + 1e-12 * {signal}",
        f"floor(3 * {signal})",
        f"if(id % 2 = 0, 0.1, {signal})",
        f"-{signal}",
    ]
    scored_df = (
        spark.range(60_000)
        .selectExpr("id", "int(id % 5 = 0) AS is_high_risk")
        .selectExpr(
            "is_high_risk",
            f"posexplode(array({', '.join(score_exprs)})) AS (run, risk_probability)",
        )
    )
    exact_df = evaluation.Ranking.of(scored_df, by=["run"]).roc_auc()
    approx_df = evaluation.approximate_roc_auc(scored_df, by=["run"])
    assert np.allclose(
        sorted(approx_df.collect()), sorted(exact_df.collect()), rtol=0, atol=0.0011
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
def test_approximate_auc_is_exact_for_small_runs_with_or_without_broadcast(
    spark, awkward_data, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_rows_equal(
        evaluation_queries.approx_roc_auc(spark, awkward_data),
        evaluation_queries.roc_auc(spark, awkward_data),
    )


def test_exact_auc_handles_pair_counts_that_overflow_int64(spark):
    rows = [
        (size, positives * size, negatives * size, cumulative_positives * size)
        for size in (1, 333_333_333_331)
        for positives, negatives, cumulative_positives in [
            (1, 0, 1),
            (1, 1, 2),
            (1, 0, 3),
            (0, 2, 3),
        ]
    ]
    counts_df = create_small_df(
        spark,
        rows,
        "size bigint, positives bigint, negatives bigint, positives_so_far bigint",
    )
    (auc,) = {
        row.roc_auc
        for row in evaluation.Ranking(counts_df, ["size"]).roc_auc().collect()
    }
    assert auc == pytest.approx(7.5 / 9, rel=1e-15)
