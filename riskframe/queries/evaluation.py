"""Queries that evaluate past training runs from their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskframe.operators import evaluation
from riskframe.queries import sql
from riskframe.queries.inputs import table

_RUN = ["run_id"]
_USED = "(FROM holdout_scores WHERE is_high_risk IN (0, 1) AND isfinite(score))"


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "holdout_scores")


CLASSIFICATION_METRICS_SQL = (
    f"SELECT run_id, {sql.CLASSIFICATION_METRICS} FROM {_USED} GROUP BY run_id"
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run."""
    return evaluation.classification_metrics(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    )


CONFUSION_MATRIX_SQL = f"""SELECT run_id, is_high_risk, predicted_class, count(score) AS row_count,
    coalesce(row_count / nullif(sum(row_count) OVER (PARTITION BY run_id, is_high_risk), 0), 0) AS share
FROM (SELECT run_id, unnest([0, 0, 1, 1]) AS is_high_risk, unnest([0, 1, 0, 1]) AS predicted_class
    FROM (SELECT DISTINCT run_id FROM {_USED}))
LEFT JOIN (SELECT *, (score > 0.5)::INT AS predicted_class FROM {_USED}) USING (run_id, is_high_risk, predicted_class)
GROUP BY run_id, is_high_risk, predicted_class"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, both as counts and normalised by true class."""
    return evaluation.confusion_matrix(classification_metrics(spark, data_dir), _RUN)


ROC_AUC_SQL = f"""SELECT run_id, count(*) FILTER (is_high_risk = 1) AS positives,
    count(*) FILTER (is_high_risk = 0) AS negatives, {sql.ROC_AUC}
FROM {sql.with_midranks(_USED, "run_id")} GROUP BY run_id"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return evaluation.Ranking.of(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    ).roc_auc()


ROC_CURVE_SQL = f"""WITH points AS (
    SELECT run_id, row_number() OVER falling AS point_no, score AS threshold,
        (sum(sum(is_high_risk)) OVER falling)::BIGINT AS tp, (sum(sum(1 - is_high_risk)) OVER falling)::BIGINT AS fp
    FROM {_USED} GROUP BY run_id, score WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    UNION ALL SELECT DISTINCT run_id, 0, NULL::DOUBLE, 0, 0 FROM {_USED})
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY run_id), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY run_id), 0) AS fpr FROM points"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each run's ROC curve, for threshold selection."""
    return evaluation.Ranking.of(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    ).roc_curve()


MODEL_LEADERBOARD_SQL = f"""SELECT run_id, model, params, coalesce(positives + negatives, 0) AS test_rows, roc_auc,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id))::INT AS place,
    coalesce(place = 1 AND roc_auc > 0, false) AS is_champion
FROM training_runs LEFT JOIN ({ROC_AUC_SQL}) USING (run_id)"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training runs by holdout ROC AUC and flag the champion model."""
    test_row_count = coalesce(col("positives") + col("negatives"), lit(0))
    runs_df = table(spark, data_dir, "training_runs").join(
        roc_auc(spark, data_dir), _RUN, "left"
    )
    return evaluation.build_leaderboard(
        runs_df.select(
            *_RUN, "model", "params", test_row_count.alias("test_rows"), "roc_auc"
        ),
        *_RUN,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC without ranking its scores, with a guaranteed error bound of 0.002."""
    estimates_df = evaluation.approximate_roc_auc(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    )
    return estimates_df.withColumnRenamed("roc_auc", "auc_estimate")


RISK_BAND_CALIBRATION_SQL = f"""SELECT run_id, band_no, count(*) AS row_count,
    sum(is_high_risk)::BIGINT AS high_risk_count, min(score) AS min_score, avg(score) AS mean_score,
    max(score) AS max_score, high_risk_count / row_count AS observed_rate,
    sum(high_risk_count) OVER (PARTITION BY run_id ORDER BY band_no)
        / nullif(sum(high_risk_count) OVER (PARTITION BY run_id), 0) AS captured_share
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1)
    // count(*) OVER (PARTITION BY run_id))::INT AS band_no FROM {_USED})
GROUP BY run_id, band_no"""


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk by score decile to check each run's calibration."""
    return evaluation.Ranking.of(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    ).bands()


SCORE_SEPARATION_SQL = f"""SELECT run_id, 2 * any_value(roc_auc) - 1 AS gini,
    sum(gained * tp / (tp + fp)) / nullif(max(tp), 0) AS average_precision, max(abs(tpr - fpr)) AS ks_statistic,
    first(threshold ORDER BY abs(tp * negatives - fp * positives) DESC, point_no)
        FILTER (positives * negatives > 0) AS ks_threshold
FROM (SELECT *, tp - lag(tp) OVER (PARTITION BY run_id ORDER BY point_no) AS gained FROM ({ROC_CURVE_SQL}))
JOIN ({ROC_AUC_SQL}) USING (run_id) WHERE point_no > 0 GROUP BY run_id"""


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Gini coefficient, average precision and Kolmogorov-Smirnov statistic for model validation."""
    return evaluation.Ranking.of(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    ).separation()


CHEAPEST_CUTOFF_SQL = f"""SELECT run_id, threshold, 1 - (tp + fp) / (positives + negatives) AS approval_rate,
    positives - tp AS missed_count, fp AS refused_count, 5 * missed_count + refused_count AS total_cost,
    5 * positives AS cost_of_approving_all
FROM ({ROC_CURVE_SQL}) JOIN ({ROC_AUC_SQL}) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total_cost, point_no) = 1"""


def cheapest_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's minimum-cost decline threshold when a false negative costs five times a false positive."""
    return evaluation.Ranking.of(
        _read_holdout_scores(spark, data_dir), "score", _RUN
    ).cheapest_cutoff(miss_cost=5, refusal_cost=1)
