"""Tests for training jobs: model quality, test set isolation and reported results."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col

from riskframe.columns import RFM
from riskframe.models.learners import Forest
from riskframe.queries import sql
from riskframe.queries import training as queries
from riskframe.queries.inputs import location, table
from tests.comparing import assert_matches_sql, assert_rows_equal

SMALL_GRID = [Forest(10, 3), Forest(10, 6, min_split=5)]


def compute_pairwise_auc(df, score_col="risk_probability"):
    """Compute ROC AUC by comparing every positive/negative pair, counting ties as half."""
    pdf = df.select("is_high_risk", score_col).toPandas().fillna({score_col: 0})
    positive_scores, negative_scores = (
        pdf[score_col][pdf.is_high_risk == label].to_numpy() for label in (1, 0)
    )
    return (positive_scores[:, None] > negative_scores).mean() + (
        positive_scores[:, None] == negative_scores
    ).mean() / 2


def held_out(predictions_df):
    return predictions_df.where("split_name = 'test'")


@pytest.mark.parametrize(
    ("query", "test_share"),
    [
        (queries.train_production_forest, 0.2),
        (queries.balanced_random_forest, 0.3),
        (queries.gradient_boosting, 0.3),
    ],
)
def test_models_meet_recency_baseline_on_test_split(
    spark, medium_data, query, test_share
):
    labelled_df = table(spark, medium_data, "labelled_features").where(
        "is_high_risk IN (0, 1)"
    )
    predictions_df = query(spark, medium_data)
    assert_rows_equal(
        predictions_df.select("row_no", "is_high_risk"),
        labelled_df.select("row_no", "is_high_risk"),
    )
    assert held_out(predictions_df).count() == math.ceil(
        test_share * labelled_df.count()
    )
    assert compute_pairwise_auc(held_out(predictions_df)) >= compute_pairwise_auc(
        labelled_df.join(held_out(predictions_df), "row_no", "semi"), "num__recency"
    )


@pytest.mark.parametrize(
    ("query", "settings"),
    [(queries.forest_grid_search, 8), (queries.logistic_random_search, 5)],
)
def test_hyperparameter_search_selects_one_best_trial_meeting_recency_baseline(
    spark, medium_data, query, settings
):
    trials = query(spark, medium_data).collect()
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert len(trials) == settings and best_trial.mean_auc == max(
        trial.mean_auc for trial in trials
    )
    assert best_trial.mean_auc >= compute_pairwise_auc(
        table(spark, medium_data, "labelled_features"), "num__recency"
    )


def test_recency_is_among_the_most_important_features(spark, medium_data):
    top_features = (
        queries.feature_importance(spark, medium_data).orderBy("place").collect()
    )
    assert len(top_features) == 15 and "num__recency" in [
        row.feature_name for row in top_features[:3]
    ]
    assert 15 / 21 <= sum(row.importance for row in top_features) <= 1


def test_end_to_end_pipeline_reproduces_proxy_label(spark, medium_data):
    scores_df = queries.transactions_to_risk_scores(spark, medium_data)
    rfm_sql = f"FROM {sql.rfm(sql.HISTORY, counted='transactionid')}"
    assert_matches_sql(scores_df.select("customerid", *RFM), rfm_sql, medium_data)
    assert scores_df.where("risk_probability IS NULL").isEmpty()
    assert (
        scores_df.agg(
            avg((col("risk_class") == col("is_high_risk")).cast("int"))
        ).first()[0]
        >= 0.9
    )
