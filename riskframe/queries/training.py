"""Queries for training data preparation, model training and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.columns import CUSTOMER, LABEL, ROW_NO, SPLIT
from riskframe.models import inputs, learners, tuning
from riskframe.models.learners import Boosting, Forest, Learner, Logistic
from riskframe.operators import sampling
from riskframe.operators.upkeep import DELIVERY_NO
from riskframe.plans import end_to_end, scoring, training, whole_model
from riskframe.queries.inputs import location, table
from riskframe.sources.small import create_small_df
from riskframe.sources.storage import new_scratch_path

_LABELLED = "labelled_features"


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, _LABELLED)


LABEL_DISTRIBUTION_SQL = """SELECT is_high_risk, count(row_no) AS row_count,
    coalesce(row_count / nullif(sum(row_count) OVER (), 0), 0) AS share
FROM (VALUES (0), (1)) classes(is_high_risk) LEFT JOIN labelled_features USING (is_high_risk) GROUP BY is_high_risk"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of high-risk and low-risk rows in the training data."""
    return sampling.label_distribution(_matrix(spark, data_dir))


TRAINING_FRAME_SQL = """SELECT row_no, is_high_risk::DOUBLE AS label,
    [if(isfinite(x), x, 0) FOR x IN stored] AS features,
    len([1 FOR x IN stored IF NOT coalesce(isfinite(x), false)])::INT AS missing_count
FROM (SELECT row_no, is_high_risk, list_value(*COLUMNS(* EXCLUDE (row_no, customerid, is_high_risk))) AS stored
    FROM labelled_features WHERE is_high_risk IN (0, 1))"""


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each labelled row to a numeric label and a zero-imputed feature vector that excludes key columns."""
    return inputs.build_training_frame(_matrix(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the labelled rows for testing, using exact stratification by class."""
    return sampling.split_rows(_matrix(spark, data_dir), test_share=0.2).rows.select(
        ROW_NO, LABEL, SPLIT
    )


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the customers for testing, keeping each customer's rows in the same split."""
    split = sampling.split_customers(_matrix(spark, data_dir), test_share=0.2)
    return split.rows.select(ROW_NO, CUSTOMER, LABEL, SPLIT)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five folds, stratified by class."""
    split = sampling.split_rows(_matrix(spark, data_dir), test_share=0, folds=5)
    return split.rows.select(ROW_NO, LABEL, sampling.FOLD)


CLASS_WEIGHTS_SQL = """SELECT row_no, is_high_risk,
    count(*) OVER () / (count(DISTINCT is_high_risk) OVER () * count(*) OVER (PARTITION BY is_high_risk)) AS weight
FROM labelled_features WHERE is_high_risk IN (0, 1)"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weight for each labelled row so that both classes have the same total weight."""
    rows = sampling.filter_labelled_rows(_matrix(spark, data_dir))
    return rows.select(
        ROW_NO,
        LABEL,
        sampling.balanced_weight(sampling.count_by_class(rows)).alias("weight"),
    )


def balanced_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced L2 logistic regression, or no rows if either class is missing."""
    matrix = _matrix(spark, data_dir)
    train_only_split = sampling.split_rows(matrix, test_share=0)
    coefficients = learners.fit(
        Logistic(), train_only_split, inputs.feature_columns(matrix)
    ).coefficients(spark)
    return (
        coefficients
        if all(train_only_split.train_counts().values())
        else coefficients.limit(0)
    )


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorecard and return its bins, weights of evidence, information values and coefficients."""
    return training.train_scorecard(
        spark, location(data_dir, _LABELLED), new_scratch_path(spark, "scorecard")
    )


def credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a credit score in points for each unlabelled row and the features that lower it most."""
    model_path = new_scratch_path(spark, "scorecard")
    output_path = new_scratch_path(spark, "credit-scores")
    training.train_scorecard(spark, location(data_dir, _LABELLED), model_path)
    return scoring.award_credit_scores(
        spark,
        location(data_dir, "model_features"),
        f"{model_path}/scorecard.json",
        output_path,
    )


def _fit_and_predict(matrix: DataFrame, learner: Learner) -> DataFrame:
    split = sampling.split_rows(matrix, test_share=0.3)
    return training.predict(
        learners.fit(learner, split, inputs.feature_columns(matrix)), split.rows
    )


def balanced_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest on 70% of the labelled rows and score all of them."""
    return _fit_and_predict(_matrix(spark, data_dir), Forest(balanced=True))


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on 70% of the labelled rows and score all of them."""
    return _fit_and_predict(_matrix(spark, data_dir), Boosting())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance in a class-balanced random forest."""
    matrix = _matrix(spark, data_dir)
    train_only_split = sampling.split_rows(matrix, test_share=0)
    return learners.fit(
        Forest(balanced=True), train_only_split, inputs.feature_columns(matrix)
    ).importances(top=15)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUCs for each hyperparameter combination in the production forest's grid."""
    matrix = _matrix(spark, data_dir)
    split = sampling.split_rows(matrix, test_share=0.2, folds=3)
    with learners.training_set(split, inputs.feature_columns(matrix)) as training_data:
        trials = tuning.cross_validate(tuning.PRODUCTION_GRID, split, training_data)
    best = tuning.best(trials)
    rows = [
        (
            *trial.setting.cut,
            split.train_rows,
            *trial.aucs,
            trial.mean_auc,
            trial is best,
        )
        for trial in trials
    ]
    schema = (
        "tree_count int, max_depth int, min_split int, train_rows bigint, "
        "auc_fold_0 double, auc_fold_1 double, auc_fold_2 double, mean_auc double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def logistic_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated logistic regression AUCs for five randomly sampled regularisation strengths."""
    matrix = _matrix(spark, data_dir)
    split = sampling.split_rows(matrix, test_share=0.3, folds=5)
    with learners.training_set(split, inputs.feature_columns(matrix)) as training_data:
        trials = tuning.cross_validate(
            tuning.draw(tuning.LOGISTIC_GRID), split, training_data
        )
    best = tuning.best(trials)
    rows = [
        (
            trial_no,
            trial.setting.c,
            split.train_rows,
            trial.min_auc,
            trial.mean_auc,
            trial.max_auc,
            trial is best,
        )
        for trial_no, trial in enumerate(trials, start=1)
    ]
    schema = (
        "draw_no int, c_value double, train_rows bigint, "
        "min_auc double, mean_auc double, max_auc double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def train_production_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and reload the production forest, then score every labelled row."""
    return training.train_forest(
        spark, location(data_dir, _LABELLED), new_scratch_path(spark, "forest")
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters and test metrics for each of the three model families, and the champion."""
    return training.compare_families(
        spark, location(data_dir, _LABELLED), new_scratch_path(spark, "comparison")
    )


def train_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with a forest trained without the RFM features or test customers, to avoid leakage."""
    return training.train_on_unseen_customers(
        spark, location(data_dir, _LABELLED), new_scratch_path(spark, "forest")
    )


def train_request_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the three raw RFM fields used in scoring requests, then score each customer."""
    return training.train_request_model(
        spark,
        location(data_dir, "raw_transactions"),
        new_scratch_path(spark, "requests"),
    )


def transactions_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with the end-to-end pipeline: feature engineering, proxy labelling and a tuned forest."""
    return end_to_end.run_all(
        spark, location(data_dir, "raw_transactions"), new_scratch_path(spark, "chain")
    )


def score_with_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full pipeline model on the history, then reload it to score the history and new batch together."""
    history_path = location(data_dir, "raw_transactions")
    batch_path = location(data_dir, "new_transactions")
    model_path = new_scratch_path(spark, "stages")
    whole_model.fit_stages(spark, history_path, model_path)
    scored = whole_model.score_with_stages(
        spark, history_path, model_path, new_scratch_path(spark, "scores"), batch_path
    )
    origin = when(col(DELIVERY_NO) == 0, "history").otherwise("batch")
    return scored.select(origin.alias("origin"), "*").drop(DELIVERY_NO)
