"""Validate clustering and proxy labels against a NumPy reference."""

import json
import random
from pathlib import Path

import numpy as np
import pytest

from riskframe.columns import RFM
from riskframe.operators.segments import Segmentation, sweep_segment_counts
from riskframe.queries import features, sql
from riskframe.queries.inputs import table
from riskframe.sources.small import create_small_df
from riskframe.sources.tables import read_matrix
from tests.comparing import assert_matches_sql, assert_rows_equal

CUSTOMERS = "customerid string, recency bigint, frequency bigint, monetary double"


def assert_proxy_labels(df, cluster_col="cluster_id", standardise=True, k=3):
    """Assert that complete RFM rows map to their nearest centroid and the most dormant cluster is high risk."""
    customers = (
        df.where("customerid IS NOT NULL")
        .select("customerid", *RFM, cluster_col, "is_high_risk")
        .distinct()
    )
    customers = customers.toPandas()
    assert customers.customerid.is_unique
    has_rfm = customers[list(RFM)].notna().all(axis=1)
    assert (customers[cluster_col].notna() == has_rfm).all() and (
        customers.is_high_risk.notna() == has_rfm
    ).all()

    customers = customers[has_rfm]
    points = customers[list(RFM)].astype(float)
    scale = points.std(ddof=0).replace(0, 1) if standardise else 1
    centroids = (points / scale).groupby(customers[cluster_col]).mean()
    assert list(centroids.index) == list(range(k))
    nearest_cluster = (
        (((points / scale).to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == customers[cluster_col]).mean() >= 0.999
    assert (
        customers.is_high_risk == (customers[cluster_col] == centroids.recency.idxmax())
    ).all()


def test_labels_are_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (f"c{n}", rng.randrange(300), rng.randrange(50), rng.random())
        for n in range(9000)
    ]
    coalesced_df = create_small_df(spark, rows, CUSTOMERS).coalesce(1)
    shuffled_df = create_small_df(spark, rows[::-1], CUSTOMERS).repartition(7)
    assert_rows_equal(
        Segmentation.fit(coalesced_df).assign(coalesced_df),
        Segmentation.fit(shuffled_df).assign(shuffled_df),
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_each_distinct_point_gets_a_cluster_despite_duplicates(spark, distinct):
    points = [(5, 1, 0.1)] * 500 + [(6, 1, 0.1), (900, 1, 0.1)][: distinct - 1]
    customers_df = create_small_df(
        spark, [(f"c{n}", *point) for n, point in enumerate(points)], CUSTOMERS
    )
    assert_proxy_labels(Segmentation.fit(customers_df).assign(customers_df), k=distinct)
    assert {
        row.k for row in sweep_segment_counts(customers_df, [2, 3, 4]).collect()
    } == set(range(2, distinct + 1))


@pytest.mark.parametrize("point", [(0, 0, 0.0), (0, 1, 25.0)])
def test_single_customer_forms_high_risk_segment(spark, point):
    customers_df = create_small_df(spark, [("only", *point)], CUSTOMERS)
    assert_rows_equal(
        Segmentation.fit(customers_df).assign(customers_df), [("only", *point, 0, 1)]
    )


def test_clustering_converges_with_extreme_outlier(spark):
    rng = random.Random(0)
    rows = [
        (f"c{n}", rng.randrange(300), rng.randrange(50), rng.expovariate(1e-3))
        for n in range(600)
    ]
    customers_df = create_small_df(spark, [*rows, ("outlier", 1, 1, 1e13)], CUSTOMERS)
    assert_proxy_labels(
        Segmentation.fit(customers_df, standardise=False).assign(customers_df),
        standardise=False,
    )


def test_frequency_and_monetary_only_break_recency_ties(spark):
    customers_df = create_small_df(
        spark, [("a", 5, 2, 1.0), ("b", 9, 3, 1.0), ("c", 9, 1, 8.0)], CUSTOMERS
    )
    high_risk_df = (
        Segmentation.fit(customers_df).assign(customers_df).where("is_high_risk = 1")
    )
    assert_rows_equal(high_risk_df.select("customerid"), [("c",)])


def test_enrichment_clusters_unscaled_rfm_and_applies_to_new_batch(
    spark, awkward_data, tiny_slices
):
    def build_expected_sql(source_sql):
        rfm_sql = sql.rfm(source_sql, sql.SNAPSHOT_TIME, "transactionid")
        return f"""SELECT row_no, customerid, recency, frequency, monetary, days_since_last, value_zscore,
            category_change_count, {sql.cyclical()}
        FROM {sql.with_behavior_features(source_sql)} LEFT JOIN {rfm_sql} USING (customerid)"""

    enriched_df = features.enrich_transactions(spark, awkward_data)
    new_batch_df = features.enrich_new_batch(spark, awkward_data)
    assert_proxy_labels(enriched_df, "rfm_cluster", standardise=False)
    assert_matches_sql(
        enriched_df.drop("rfm_cluster", "is_high_risk"),
        build_expected_sql(sql.HISTORY),
        awkward_data,
    )
    assert_matches_sql(
        new_batch_df.drop("rfm_cluster", "is_high_risk"),
        build_expected_sql(sql.DELIVERY),
        awkward_data,
    )
    assert new_batch_df.where(
        "(rfm_cluster IS NULL) != (recency + monetary IS NULL)"
    ).isEmpty()
