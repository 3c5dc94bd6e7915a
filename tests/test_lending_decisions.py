"""Tests for credit scores, discrimination metrics and cut-offs, using hand-calculated examples."""

import math

import pytest

from riskframe.models.linear import LinearModel
from riskframe.models.scorecard import Bin, PointScale, Scorecard
from riskframe.operators.evaluation import Ranking
from riskframe.queries import training
from riskframe.queries.inputs import table
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def ranking(spark):
    rows = [
        (0, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.4),
        (1, 0.4),
        (0, 0.2),
        (0, 0.1),
        (None, 0.5),
        (1, math.nan),
    ]
    return Ranking.of(
        create_small_df(spark, rows, "is_high_risk int, risk_probability double")
    )


def test_discrimination_metrics(ranking):
    assert_rows_equal(
        ranking.separation(),
        [(2 * 8.5 / 12 - 1, (1 / 2 + 2 / 3 + 3 / 5) / 3, 0.5, 0.4)],
    )


@pytest.mark.parametrize(
    ("miss_cost", "refusal_cost", "expected"),
    [
        (5, 1, (0.4, 2 / 7, 0, 2, 2, 15)),
        (1, 1, (0.7, 4 / 7, 1, 1, 2, 3)),
        (1, 2, (None, 1.0, 3, 0, 3, 3)),
    ],
    ids=["dear_misses", "tie_between_cutoffs", "no_cutoff_pays"],
)
def test_cutoff_minimises_misclassification_cost(
    ranking, miss_cost, refusal_cost, expected
):
    assert_rows_equal(ranking.cheapest_cutoff(miss_cost, refusal_cost), [expected])


def test_scorecard_applies_point_scale_and_ranks_reason_codes_by_points_lost(spark):
    def make_bins(odds_doublings):
        return [
            Bin(0, 0.0, 60, 5, odds_doublings * math.log(2), 0.0),
            Bin(1, None, 20, 15, -math.log(2), 0.0),
        ]

    scorecard = Scorecard(
        {"a": make_bins(1), "b": make_bins(2)},
        LinearModel(["a", "b"], [-1.0, -1.0], 0.0),
    )
    df = create_small_df(
        spark, [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (1.0, None)], "a double, b double"
    )
    scored_df = scorecard.award_points(
        df, PointScale(points=500, odds=4, points_to_double=10)
    )
    expected = [(530, []), (510, ["a"]), (480, ["b", "a"]), (490, ["a", "b"])]
    assert_rows_equal(scored_df.select("credit_score", "reasons"), expected)
    empty_scorecard = Scorecard({}, LinearModel([], [], 0.0))
    assert_rows_equal(
        empty_scorecard.award_points(df).select("credit_score", "reasons"),
        [(None, [])] * 4,
    )


def test_credit_scores_cover_all_rows_and_correlate_negatively_with_recency(
    spark, small_data, empty_data
):
    matrix_df = table(spark, small_data, "model_features")
    scored_pdf = (
        training.credit_scores(spark, small_data).join(matrix_df, "row_no").toPandas()
    )
    assert (
        len(scored_pdf) == matrix_df.count() and scored_pdf.credit_score.notna().all()
    )
    assert scored_pdf.credit_score.rank().corr(scored_pdf.num__recency.rank()) < -0.5
    assert training.credit_scores(spark, empty_data).collect() == []
