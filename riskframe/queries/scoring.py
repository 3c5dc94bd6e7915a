"""Queries that validate scoring requests and apply saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.columns import RFM
from riskframe.execution import filter_without_pushdown
from riskframe.models import serving
from riskframe.operators import requests
from riskframe.plans import scoring
from riskframe.queries import sql
from riskframe.queries.inputs import location, table
from riskframe.sources.storage import new_scratch_path


def _last_json_field_sql(key: str) -> str:
    return f"(SELECT arg_max_null(field.value ->> '$', field.id) FROM json_each(object) field WHERE key = '{key}')"


VALIDATE_REQUESTS_SQL = f"""WITH objects AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM score_requests),
texts AS (SELECT *, {_last_json_field_sql("recency")} AS r, {_last_json_field_sql("frequency")} AS f, {_last_json_field_sql("monetary")} AS m
    FROM objects),
numbers AS (SELECT *, [{sql.number("r")}, {sql.number("f")}, {sql.number("m")}] AS xs FROM texts)
SELECT request_id, CASE WHEN object IS NULL THEN 'malformed' WHEN r || f || m IS NULL THEN 'missing_field'
        WHEN list_count(xs) < 3 THEN 'not_a_number' ELSE 'ok' END AS status,
    if(status = 'ok', xs[1], NULL) AS recency, if(status = 'ok', xs[2], NULL) AS frequency,
    if(status = 'ok', xs[3], NULL) AS monetary
FROM numbers"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged requests and return the parsed fields or rejection reason for each."""
    return requests.decode_and_deduplicate(
        table(spark, data_dir, "score_requests").select(requests.REQUEST_ID, "body")
    )


def _unpivot_features_sql(table_name: str) -> str:
    return f"""(FROM (SELECT row_no, COLUMNS('^(num|cat|time|behavioral)__') FROM {table_name})
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_no)))))"""


def _tree_traversal_cte(table_name: str) -> str:
    return f"""WITH RECURSIVE cells AS MATERIALIZED {_unpivot_features_sql(table_name)},
    walk AS (
        SELECT row_no, unnest((SELECT list(DISTINCT tree_id) FROM forest_nodes)) AS tree_id, 1::BIGINT AS node_no
        FROM {table_name}
        UNION ALL
        SELECT row_no, tree_id, 2 * node_no + if(if(isfinite(x), x <= threshold, missing_left), 0, 1)
        FROM walk JOIN forest_nodes USING (tree_id, node_no) JOIN cells USING (row_no, feature))"""


def _forest_scores_sql(table_name: str) -> str:
    return f"""({_tree_traversal_cte(table_name)}
    SELECT row_no, sum(risk_share ORDER BY tree_id) / count(*) AS score
    FROM walk JOIN forest_nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY row_no)"""


SCORE_MATRIX_SAVED_FOREST_SQL = f"""SELECT row_no, id__customerid AS customerid, score AS risk_probability,
    (score >= 0.5)::INT AS risk_class FROM model_features JOIN {_forest_scores_sql("model_features")} USING (row_no)"""


def score_matrix_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row of the feature matrix with the saved random forest."""
    matrix_path = location(data_dir, "model_features")
    forest_path = location(data_dir, "forest_nodes")
    return scoring.score_matrix(
        spark,
        matrix_path,
        forest_path,
        new_scratch_path(spark, "scores"),
        node_table=True,
    )


EXPLAIN_FOREST_SCORES_SQL = f"""{_tree_traversal_cte("model_features")},
credits AS (
    SELECT row_no, parent.feature, sum(child.risk_share - parent.risk_share) AS credit
    FROM walk JOIN forest_nodes child USING (tree_id, node_no)
    JOIN forest_nodes parent ON parent.tree_id = walk.tree_id AND parent.node_no = walk.node_no // 2 GROUP BY ALL),
shares AS (
    SELECT row_no, feature, column_index,
        coalesce(credit, 0) / (SELECT count(DISTINCT tree_id) FROM forest_nodes) AS share
    FROM cells LEFT JOIN credits USING (row_no, feature)
    JOIN duckdb_columns() ON table_name = 'model_features' AND column_name = feature),
ranked AS (SELECT *, share > 1e-9 AND share >= max(share) OVER (PARTITION BY row_no) - 1e-12 AS leads FROM shares)
SELECT row_no, id__customerid AS customerid,
    (SELECT avg(risk_share) FROM forest_nodes WHERE node_no = 1) AS base_probability, score AS risk_probability,
    list(share ORDER BY column_index) AS contributions, arg_min(feature, column_index) FILTER (leads) AS main_reason
FROM model_features JOIN ranked USING (row_no) JOIN {_forest_scores_sql("model_features")} USING (row_no)
GROUP BY row_no, id__customerid, score"""


def explain_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's feature contributions per row and the feature that increases risk most."""
    matrix_path = location(data_dir, "model_features")
    forest_path = location(data_dir, "forest_nodes")
    return scoring.explain_scores(
        spark,
        matrix_path,
        forest_path,
        new_scratch_path(spark, "explanations"),
        node_table=True,
    )


def _drift_variables_sql(table_name: str) -> str:
    return f"""SELECT feature AS variable_name, {sql.finite_or_null("x")} AS x, '{table_name}' AS side FROM {_unpivot_features_sql(table_name)}
    UNION ALL SELECT 'risk_probability', score, '{table_name}' FROM {_forest_scores_sql(table_name)}"""


POPULATION_STABILITY_SQL = f"""WITH variables AS MATERIALIZED (
    {_drift_variables_sql("labelled_features")} UNION ALL {_drift_variables_sql("model_features")}),
cuts AS (
    SELECT variable_name, list_distinct([xs[(j * len(xs) + 9) // 10] FOR j IN range(1, 10)]) AS cuts
    FROM (SELECT variable_name, list(x ORDER BY x) AS xs FROM variables
        WHERE side = 'labelled_features' AND x IS NOT NULL AND variable_name != 'risk_probability' GROUP BY 1)
    UNION ALL SELECT 'risk_probability', [j / 10 FOR j IN range(1, 10)]),
counts AS (
    SELECT variable_name, if(x IS NULL, -1, coalesce(len([cut FOR cut IN cuts IF cut < x]), 0))::INT AS bin_no,
        count(*) FILTER (side = 'labelled_features') AS base_count,
        count(*) FILTER (side = 'model_features') AS current_count
    FROM variables LEFT JOIN cuts USING (variable_name) GROUP BY ALL),
shares AS (
    SELECT *, (base_count + 0.5::DOUBLE) / sum(base_count + 0.5::DOUBLE) OVER bins AS base_share,
        (current_count + 0.5::DOUBLE) / sum(current_count + 0.5::DOUBLE) OVER bins AS current_share
    FROM counts WINDOW bins AS (PARTITION BY variable_name))
SELECT *, sum((current_share - base_share) * ln(current_share / base_share)) OVER (PARTITION BY variable_name)
    AS stability_index
FROM shares"""


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bin proportions and PSI for each feature and the saved forest's score against the training matrix."""
    input_paths = (
        location(data_dir, name)
        for name in ("labelled_features", "model_features", "forest_nodes")
    )
    return scoring.check_stability(
        spark, *input_paths, new_scratch_path(spark, "stability"), node_table=True
    )


_FOREST_ON_LABELLED = f"""(FROM labelled_features JOIN {_forest_scores_sql("labelled_features")} USING (row_no)
    WHERE is_high_risk IN (0, 1))"""
EVALUATE_SAVED_FOREST_SQL = f"""SELECT {sql.CLASSIFICATION_METRICS}, {sql.ROC_AUC}
FROM {sql.with_midranks(_FOREST_ON_LABELLED)}"""


def evaluate_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the saved forest on the labelled feature matrix."""
    matrix_path = location(data_dir, "labelled_features")
    forest_path = location(data_dir, "forest_nodes")
    return scoring.evaluate_model(
        spark,
        matrix_path,
        forest_path,
        new_scratch_path(spark, "evaluation"),
        node_table=True,
    )


SCORE_CUSTOMERS_SQL = f"FROM {sql.with_scores(sql.rfm(sql.HISTORY))}"


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM measures and score them with the production model."""
    source_path = location(data_dir, "raw_transactions")
    versions_path = location(data_dir, "model_versions")
    return scoring.score_customers(
        spark, source_path, versions_path, new_scratch_path(spark, "scores")
    )


COMPARE_MODEL_VERSIONS_SQL = f"""WITH valid AS MATERIALIZED (FROM ({VALIDATE_REQUESTS_SQL}) WHERE status = 'ok'),
production AS (SELECT request_id, risk_class FROM {sql.with_scores("valid")}),
replayed AS (SELECT model_version, stage, request_id, {sql.PROBABILITY} AS p
    FROM model_versions LEFT JOIN valid ON true)
SELECT model_version, stage, count(p) AS request_count, avg(p) AS mean_probability,
    count(*) FILTER (p >= 0.5) AS high_risk_count,
    if(bool_or(stage = 'Production') OVER (), count(*) FILTER (p >= 0.5 AND risk_class = 0), NULL) AS newly_high,
    if(bool_or(stage = 'Production') OVER (), count(*) FILTER (p < 0.5 AND risk_class = 1), NULL) AS newly_low
FROM replayed LEFT JOIN production USING (request_id) GROUP BY model_version, stage"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid logged requests against each model version and count predictions that differ from production."""
    valid_requests = filter_without_pushdown(
        validate_requests(spark, data_dir), col("status") == requests.OK
    ).select(*RFM)
    return serving.compare_versions(
        valid_requests, table(spark, data_dir, "model_versions")
    )
