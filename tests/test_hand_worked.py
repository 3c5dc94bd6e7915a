"""Tests for report and chart data, using hand-calculated examples."""

import math
from datetime import date, datetime

from pyspark.sql.functions import col, floor, lit, when

from riskframe.models.trees import TreeEnsemble
from riskframe.operators import binning, rfm, segments
from riskframe.operators.evaluation import Ranking, build_leaderboard
from riskframe.operators.segments import Segment, Segmentation
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal

TRANSACTION_SCHEMA = "transactionid string, customerid string, transactionstarttime timestamp_ntz, value double"


def test_roc_points_and_score_bands(spark):
    scored_df = create_small_df(
        spark,
        [(0.9, 1), (0.9, 0), (0.4, 1), (0.1, 0)],
        "risk_probability double, is_high_risk int",
    )
    ranking = Ranking.of(scored_df)
    expected_points = [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.5, 0.5),
        (2, 0.4, 1.0, 0.5),
        (3, 0.1, 1.0, 1.0),
    ]
    assert_rows_equal(
        ranking.roc_curve().select("point_no", "threshold", "tpr", "fpr"),
        expected_points,
    )
    expected_bands = [
        (1, 2, 1, 0.9, 0.9, 0.9, 0.5, 0.5),
        (6, 1, 1, 0.4, 0.4, 0.4, 1.0, 1.0),
        (8, 1, 0, 0.1, 0.1, 0.1, 0.0, 1.0),
    ]
    assert_rows_equal(ranking.bands(), expected_bands)


def test_leaderboard_breaks_ties_by_earliest_run(spark):
    runs_df = create_small_df(
        spark, [(1, None), (2, 0.7), (3, 0.8), (4, 0.8)], "run int, roc_auc double"
    )
    assert_rows_equal(
        build_leaderboard(runs_df, "run").drop("roc_auc"),
        [(3, 1, True), (4, 2, False), (2, 3, False), (1, 4, False)],
    )


def test_monthly_snapshots_are_point_in_time_correct(spark):
    rows = [
        ("t", "a", datetime(2018, 1, 30), 10.0),
        ("t", "a", datetime(2018, 3, 1), 30.0),
    ]
    snapshots_df = rfm.compute_monthly_snapshots(
        create_small_df(
            spark, [*rows, ("t", "b", datetime(2018, 2, 27), 5.0)], TRANSACTION_SCHEMA
        )
    )
    expected_by_month = {
        2: [("a", 2, 1, 10.0)],
        3: [("a", 30, 1, 10.0), ("b", 2, 1, 5.0)],
        4: [("a", 31, 2, 20.0), ("b", 33, 1, 5.0)],
    }
    assert_rows_equal(
        snapshots_df,
        [
            (date(2018, month, 1), *row)
            for month, month_rows in expected_by_month.items()
            for row in month_rows
        ],
    )


def test_migration_between_recent_and_dormant_segments(spark):
    segmentation = Segmentation(
        [Segment(0, [0, 0, 0], [1, 1e9, 1e9]), Segment(1, [100, 0, 0], [1, 1e9, 1e9])],
        1,
    )
    history = [
        ("t", "returns", datetime(2018, 1, 1), 1.0),
        ("t", "fades", datetime(2018, 6, 1), 1.0),
    ]
    new_batch = [
        ("t", customer, datetime(2018, 9, 1), 1.0)
        for customer in ("returns", "joins", "joins too")
    ]
    migration_df = segments.compute_segment_migration(
        *(
            create_small_df(spark, rows, TRANSACTION_SCHEMA)
            for rows in (history, new_batch)
        ),
        segmentation,
    )
    assert_rows_equal(migration_df, [(1, 0, 1), (0, 1, 1), (-1, 0, 2)])


def test_decile_edges_are_exact_and_distinct(spark, tiny_slices):
    value = col("id") + 1.0
    measures = {
        "even": value,
        "few": when(value <= 3, value),
        "tied": floor(value / 90_000),
    }
    assert binning.compute_decile_edges(
        spark.range(100_001, numPartitions=5), measures | {"none": lit(None)}
    ) == {
        "even": [10_000 * decile + 1 for decile in range(1, 10)],
        "few": [1, 2, 3],
        "tied": [0, 1],
        "none": [],
    }


def test_forest_explain_decomposes_score_into_feature_contributions(spark):
    splits = [(0, 1, "a", 0.0, True, 0.5), (0, 3, "b", 0.0, False, 0.75)]
    leaves = [
        (0, node_no, None, None, False, risk_share)
        for node_no, risk_share in ((2, 0.25), (6, 0.5), (7, 1.0))
    ]
    schema = "tree_id int, node_no int, feature string, threshold double, missing_left boolean, risk_share double"
    forest = TreeEnsemble.from_heap_table(
        create_small_df(spark, splits + leaves, schema)
    )
    explained_df = forest.explain(
        create_small_df(spark, [(1, None), (None, 1)], "a int, b int")
    )
    assert_rows_equal(
        explained_df,
        [
            (1, None, 0.5, 1.0, [0.25, 0.25], "a"),
            (None, 1, 0.5, 0.25, [-0.25, 0.0], None),
        ],
    )
