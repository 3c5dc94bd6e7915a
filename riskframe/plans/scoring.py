"""Batch scoring jobs that use saved models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from riskframe.columns import (
    CUSTOMER,
    PROBABILITY,
    RISK_CLASS,
    ROW_NO,
    TIME,
    VALUE,
    require_columns,
)
from riskframe.execution import ensure_min_partitions
from riskframe.functions.risk import risk_class
from riskframe.models.inputs import feature_columns, feature_values
from riskframe.models.learners import Model
from riskframe.models.scorecard import CREDIT_SCORE, REASONS, PointScale, Scorecard
from riskframe.models.serving import VERSION, ProductionModel
from riskframe.models.store import load_model
from riskframe.models.trees import TreeEnsemble
from riskframe.operators import binning, rfm
from riskframe.operators.evaluation import Ranking
from riskframe.operators.quantiles import NAME
from riskframe.operators.sampling import filter_labelled_rows
from riskframe.operators.transactions import clean
from riskframe.sources import storage
from riskframe.sources.tables import (
    read_matrix,
    read_parquet,
    read_transactions,
    write_parquet,
)


def _load_model_or_scorecard(
    spark: SparkSession, model_path: str, node_table: bool
) -> Model | Scorecard:
    if node_table:
        return TreeEnsemble.from_heap_table(read_parquet(spark, model_path))
    return (
        Scorecard.load(spark, model_path)
        if model_path.endswith(".json")
        else load_model(spark, model_path)
    )


def score_matrix(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    node_table: bool = False,
) -> DataFrame:
    """Score every row of a feature matrix with a saved model. Writes and returns `scores`.

    `model_path` is a versioned model directory (the latest version is used), a scorecard JSON file,
    or a forest's node table if `node_table` is set.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    matrix_df = rfm.with_customer_key(read_matrix(spark, input_path))
    scored_df = _load_model_or_scorecard(spark, model_path, node_table).score(
        ensure_min_partitions(matrix_df, ROW_NO)
    )
    risk_class_col = risk_class(col(PROBABILITY)).alias(RISK_CLASS)
    return write_parquet(
        scored_df.select(ROW_NO, CUSTOMER, PROBABILITY, risk_class_col),
        f"{output_path}/scores",
    )


def award_credit_scores(
    spark: SparkSession,
    input_path: str,
    scorecard_path: str,
    output_path: str,
    points: float = 600,
    odds: float = 50,
    points_to_double: float = 20,
) -> DataFrame:
    """Compute a credit score and reason codes for every row of a feature matrix with a saved scorecard.

    A score of `points` corresponds to low-risk odds of `odds` to 1, and the odds double every `points_to_double`
    points. Writes and returns `credit_scores`, where `reasons` lists the three features that lower the score most.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    matrix_df = ensure_min_partitions(
        rfm.with_customer_key(read_matrix(spark, input_path)), ROW_NO
    )
    scored_df = Scorecard.load(spark, scorecard_path).award_points(
        matrix_df, PointScale(points, odds, points_to_double)
    )
    return write_parquet(
        scored_df.select(ROW_NO, CUSTOMER, CREDIT_SCORE, REASONS),
        f"{output_path}/credit_scores",
    )


def explain_scores(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    node_table: bool = False,
) -> DataFrame:
    """Decompose each score from a saved forest into per-feature contributions for auditing.

    Writes and returns `explanations`. Contributions follow the order of the matrix's feature columns.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    matrix_df = rfm.with_customer_key(read_matrix(spark, input_path))
    forest = _load_model_or_scorecard(spark, model_path, node_table)
    if not isinstance(forest, TreeEnsemble):
        raise ValueError(f"The model at {model_path} is not a forest")
    features = list(dict.fromkeys([*feature_columns(matrix_df), *forest.features]))
    explanations_df = replace(forest, features=features).explain(
        ensure_min_partitions(matrix_df, ROW_NO)
    )
    output_columns = [
        ROW_NO,
        CUSTOMER,
        "base_probability",
        PROBABILITY,
        "contributions",
        "main_reason",
    ]
    return write_parquet(
        explanations_df.select(output_columns), f"{output_path}/explanations"
    )


def check_stability(
    spark: SparkSession,
    base_path: str,
    current_path: str,
    model_path: str,
    output_path: str,
    node_table: bool = False,
) -> DataFrame:
    """Measure feature and score drift between a baseline and a current feature matrix.

    Features are binned at the baseline deciles, and scores in steps of 0.1. Writes and returns `stability`,
    with the population stability index (PSI). Lenders commonly review a model at a PSI of 0.1 or higher.
    """
    for path in (base_path, current_path):
        storage.require_disjoint_paths(spark, path, output_path)
    base_df = read_matrix(spark, base_path)
    current_df = read_matrix(spark, current_path)
    model = _load_model_or_scorecard(spark, model_path, node_table)
    features = feature_columns(base_df)
    bin_edges = binning.compute_decile_edges(
        base_df, dict(zip(features, feature_values(base_df, features)))
    )
    bin_edges[PROBABILITY] = [step / binning.BINS for step in range(1, binning.BINS)]

    def build_drift_inputs(matrix_df: DataFrame) -> DataFrame:
        values_col = array(*feature_values(matrix_df, features), PROBABILITY).alias(
            "values"
        )
        return model.score(ensure_min_partitions(matrix_df, ROW_NO)).select(
            values_col, lit(matrix_df is base_df).alias("is_base")
        )

    variable_cols = {name: col("values")[index] for index, name in enumerate(bin_edges)}
    population_filters = {"base": col("is_base"), "current": ~col("is_base")}
    bin_counts_df = binning.compute_bin_counts(
        build_drift_inputs(base_df).union(build_drift_inputs(current_df)),
        variable_cols,
        bin_edges,
        population_filters,
    )
    stability_df = bin_counts_df.drop("log_ratio").withColumnsRenamed(
        {NAME: "variable_name", "divergence": "stability_index"}
    )
    return write_parquet(stability_df, f"{output_path}/stability")


def evaluate_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    node_table: bool = False,
) -> DataFrame:
    """Revalidate a saved model on a newly labelled matrix. Writes and returns one row of `metrics`."""
    storage.require_disjoint_paths(spark, input_path, output_path)
    labelled_df = filter_labelled_rows(read_matrix(spark, input_path))
    scored_df = _load_model_or_scorecard(spark, model_path, node_table).score(
        ensure_min_partitions(labelled_df, ROW_NO)
    )
    return write_parquet(Ranking.of(scored_df).metrics(), f"{output_path}/metrics")


def score_customers(
    spark: SparkSession,
    input_path: str,
    versions_path: str,
    output_path: str,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Compute each customer's RFM and apply the production model. Writes and returns `customer_scores`."""
    storage.require_disjoint_paths(spark, input_path, output_path)
    production_model = ProductionModel.load(read_parquet(spark, versions_path))
    raw_df = read_transactions(spark, input_path)
    require_columns(raw_df, [CUSTOMER, TIME, VALUE])
    rfm_df = rfm.compute_customer_rfm(clean(raw_df), snapshot).withColumn(
        VERSION, lit(production_model.version).cast("bigint")
    )
    return write_parquet(
        production_model.score(rfm_df), f"{output_path}/customer_scores"
    )
