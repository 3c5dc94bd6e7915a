"""Tests for model training, pruning, persistence and scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col, lit

from riskframe import stages
from riskframe.columns import MissingColumnsError
from riskframe.models import inputs, learners, newton, serving, trees
from riskframe.models.learners import Boosting, Forest, Logistic
from riskframe.models.trees import PruningParams, TreeEnsemble
from riskframe.operators.encoding import expand_one_hot_columns
from riskframe.operators.evaluation import Ranking
from riskframe.operators.sampling import split_rows
from riskframe.queries import features, scoring, training
from riskframe.queries.inputs import table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def split(spark, awkward_data):
    return split_rows(table(spark, awkward_data, "labelled_features"), folds=2)


@pytest.fixture(scope="module")
def data(split):
    with learners.training_set(
        split, inputs.feature_columns(split.rows)
    ) as training_set:
        yield training_set


def predict_probabilities(model, df):
    return model.score(df).select("row_no", "risk_probability")


def test_logistic_coefficients_minimise_class_weighted_objective(spark, medium_data):
    training_pdf = training.training_frame(spark, medium_data).toPandas()
    x = np.column_stack([np.stack(training_pdf.features), np.ones(len(training_pdf))])
    y = training_pdf.label.to_numpy()
    weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    beta = np.array(
        [
            row.coefficient
            for row in training.balanced_logistic_regression(
                spark, medium_data
            ).collect()
        ]
    )
    gradient = (weights * (np.exp(-np.logaddexp(0, -x @ beta)) - y)) @ x + np.append(
        beta[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-6


@pytest.mark.parametrize("c", [0.01, 100.0])
def test_both_logistic_solvers_agree(data, c):
    newton_model, lbfgs_model = (
        Logistic(c, solver=solver).fit(data) for solver in ("newton", "lbfgs")
    )
    assert [*lbfgs_model.weights, lbfgs_model.intercept] == pytest.approx(
        [*newton_model.weights, newton_model.intercept], abs=2e-3
    )


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_logistic_fit_raises_on_non_convergence(data, monkeypatch, solver):
    monkeypatch.setattr(newton, "_MAX_PASSES", 2)
    monkeypatch.setattr(learners, "_MAX_LBFGS_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        Logistic(solver=solver).fit(data)


def test_logistic_fits_separable_constant_and_badly_scaled_features(spark):
    df = spark.range(500).selectExpr(
        "id AS row_no",
        "id AS days",
        "id AS twin",
        "hash(id) * 1e3 AS money",
        "7 AS same",
        "int(id > 400) is_high_risk",
    )
    model = learners.fit(
        Logistic(1000.0), split_rows(df, test_share=0), inputs.feature_columns(df)
    )
    assert (
        model.score(df).where("int(risk_probability > 0.5) != is_high_risk").isEmpty()
    )


@pytest.mark.parametrize("boosted", [False, True])
def test_tree_ensemble_matches_mllib_scores_and_feature_importances(
    spark, split, data, boosted
):
    estimator = (
        GBTClassifier(maxIter=4, stepSize=0.3)
        if boosted
        else RandomForestClassifier(weightCol="weight")
    )
    mllib_model = estimator.fit(data.for_mllib(balanced=True))
    model = TreeEnsemble.from_mllib(spark, mllib_model, data.features)
    mllib_scored_df = mllib_model.transform(
        stages.FeatureVectorAssembler().transform(split.rows)
    )
    assert_rows_equal(
        predict_probabilities(model, split.rows),
        mllib_scored_df.select("row_no", vector_to_array("probability")[1]),
    )
    assert_rows_equal(
        model.importances().drop("place"),
        zip(data.features, mllib_model.featureImportances.toArray().tolist()),
    )


@pytest.mark.parametrize(
    ("large", "small", "cut"),
    [
        (Boosting(stages=5), Boosting(stages=2), PruningParams(trees=2)),
        (
            Forest(8, None, min_split=2),
            Forest(8, None, min_split=12),
            PruningParams(min_split=12),
        ),
        (Forest(100, 3), Forest(50, 3), PruningParams(trees=50)),
        (Forest(8, 6), Forest(8, 2, grown_to=6), PruningParams(depth=2)),
    ],
)
def test_pruned_large_ensemble_matches_small_ensemble(split, data, large, small, cut):
    feature_array = array(*inputs.feature_values(split.rows, data.features))
    pruned_scores_df = (
        large.fit(data)
        .score_cuts(split.rows, feature_array, [PruningParams(), cut])
        .select("row_no", col("scores")[1])
    )
    assert_rows_equal(
        pruned_scores_df, predict_probabilities(small.fit(data), split.rows)
    )


def test_forest_hyperparameters_are_independent_of_row_count(data):
    def get_batch_params(row_count):
        batches = Forest(100, None).batches(
            replace(data, counts={0: row_count // 2, 1: row_count // 2})
        )
        return [
            {param.name: value for param, value in batch.extractParamMap().items()}
            for batch in batches.values()
        ]

    assert get_batch_params(10**3) == get_batch_params(10**9)
    assert {
        (batch["maxDepth"], batch["minInstancesPerNode"])
        for batch in get_batch_params(10**9)
    } == {(30, 1)}
    assert sum(batch["numTrees"] for batch in get_batch_params(10**9)) == 100
    assert Forest(100, None).parameters["max_depth"] == 30


def test_depth_pruning_predicts_from_internal_nodes(spark, awkward_data):
    forest = TreeEnsemble.from_heap_table(table(spark, awkward_data, "forest_nodes"))
    scored_df = forest.score_cuts(
        spark.range(1),
        lit([1.0, 1.0]),
        [PruningParams(depth=1), PruningParams(depth=2), PruningParams(trees=1)],
    )
    assert scored_df.first().scores == [0.5, 0.75, 0.5]


def test_forest_over_broadcast_limit_scores_in_multiple_passes(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 900)
    scored_df = scoring.score_matrix_saved_forest(spark, small_data)
    assert_matches_sql(scored_df, scoring.SCORE_MATRIX_SAVED_FOREST_SQL, small_data)


def test_forest_raises_on_missing_features_or_nodes(spark, awkward_data):
    nodes_df = table(spark, awkward_data, "forest_nodes")
    matrix_df = table(spark, awkward_data, "model_features")
    with pytest.raises(MissingColumnsError, match="num__amount"):
        TreeEnsemble.from_heap_table(nodes_df).score(matrix_df.drop("num__amount"))
    with pytest.raises(ValueError, match="lacks a child"):
        TreeEnsemble.from_heap_table(nodes_df.where("node_no != 6")).score(matrix_df)


def test_missing_production_version_raises_on_load_and_gives_null_comparison(
    spark, awkward_data
):
    non_production_df = table(spark, awkward_data, "model_versions").where(
        "stage != 'Production'"
    )
    with pytest.raises(serving.NoProductionModelError):
        serving.ProductionModel.load(non_production_df)
    request_df = spark.range(1).selectExpr(
        "30D AS recency", "5D AS frequency", "1000D AS monetary"
    )
    assert_rows_equal(
        serving.compare_versions(request_df, non_production_df),
        [(3, "Staging", 1, 0.5, 1, None, None)],
    )


def test_compact_and_expanded_matrices_match_feature_mapping(spark, small_data):
    matrix_df = features.build_feature_matrix(spark, small_data)
    *feature_names, key_column = (
        row.feature_name
        for row in features.feature_mapping(spark, small_data).collect()
    )
    assert inputs.feature_columns(matrix_df) == feature_names
    assert expand_one_hot_columns(matrix_df).columns == [
        "row_no",
        *feature_names,
        key_column,
    ]


def test_pipeline_stages_work_after_save_and_load(spark, awkward_data, tmp_path):
    history_df, new_batch_df = (
        table(spark, awkward_data, name)
        for name in ("raw_transactions", "new_transactions")
    )

    def round_trip_and_transform(name, *pipeline_stages):
        Pipeline(stages=list(pipeline_stages)).fit(history_df).save(
            f"{tmp_path}/{name}"
        )
        return PipelineModel.load(f"{tmp_path}/{name}").transform(new_batch_df)

    matrix_df = round_trip_and_transform(
        "matrix", stages.MatrixBuilder(), stages.FeatureVectorAssembler()
    )
    assert_matches_sql(
        matrix_df.drop("features"), features.TRANSFORM_NEW_BATCH_SQL, awkward_data
    )
    assert (
        len(matrix_df.first().features)
        == features.feature_mapping(spark, awkward_data).count() - 1
    )

    enriched_df = round_trip_and_transform(
        "enriched", stages.Enricher(snapshot="2018-11-16", k=2)
    )
    stepwise_df = round_trip_and_transform(
        "stepwise", stages.BehaviorFeatures(), stages.TimeFeatures()
    )
    assert_rows_equal(enriched_df.select(*stepwise_df.columns), stepwise_df)
