"""Physical plan tests, with automatic broadcast joins disabled to simulate large inputs."""

import re

import pytest

from riskframe.models.trees import TreeEnsemble
from riskframe.operators.evaluation import classification_metrics
from riskframe.queries import features, ingest, profiling, scoring, training
from riskframe.queries.inputs import table
from riskframe.sources import exports


@pytest.fixture(autouse=True)
def as_if_large(spark, tiny_slices):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (\S+.*)", plan)


@pytest.mark.parametrize(
    "query",
    [
        ingest.parse_start_times,
        features.time_features,
        features.standard_scale,
        features.one_hot_encode,
        profiling.amount_outliers,
        training.stratified_split,
        training.stratified_folds,
        training.class_weights,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert not find_shuffles(plan) and "Python" not in plan


def test_files_are_split_once_and_only_large_files_are_shuffled(
    spark, small_data, plan_of
):
    plan = plan_of(exports.parse_transactions(table(spark, small_data, "export_files")))
    small_files_plan, large_files_plan, _ = plan.split("FileScan")
    assert (
        not find_shuffles(small_files_plan)
        and len(find_shuffles(large_files_plan)) == 1
    )
    assert (
        small_files_plan.count("split(replace(")
        == large_files_plan.count("split(replace(")
        == 1
    )


def test_rfm_partially_aggregates_before_single_shuffle_and_prunes_columns(
    spark, small_data, plan_of
):
    plan = plan_of(features.rfm_at_snapshot(spark, small_data))
    assert len(find_shuffles(plan)) == 1 and "partial_max" in plan
    assert re.search(r"FileScan parquet \[(.*?)\]", plan)[1].count(",") == 3
    assert "PushedFilters: [IsNotNull(customerid)]" in plan


def test_preview_uses_top_k_without_shuffle(spark, small_data, plan_of):
    plan = plan_of(profiling.ordered_preview(spark, small_data))
    assert "TakeOrderedAndProject" in plan and not find_shuffles(plan)


@pytest.mark.parametrize(
    "query", [scoring.validate_requests, scoring.compare_model_versions]
)
def test_each_request_body_is_parsed_once(spark, small_data, plan_of, query):
    assert plan_of(query(spark, small_data)).count("from_json") == 1


def test_forest_evaluation_runs_scoring_udf_once(spark, small_data, plan_of):
    forest = TreeEnsemble.from_heap_table(table(spark, small_data, "forest_nodes"))
    metrics_df = classification_metrics(
        forest.score(table(spark, small_data, "labelled_features"))
    )
    assert plan_of(metrics_df).count("ArrowEvalPython") == 1


def test_skew_handling_adds_one_scan_filtered_to_hot_keys(spark, small_data, plan_of):
    plan = plan_of(features.category_change_count(spark, small_data))
    assert plan.count("FileScan") == 2 and len(find_shuffles(plan)) <= 4
    assert re.search(
        r"Filter .*xxhash64\(0, customerid#\d+, 42\) (IN|=)", plan.split("FileScan")[1]
    )
