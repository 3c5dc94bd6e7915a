"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskframe.columns import (
    CLUSTER,
    CUSTOMER,
    LABEL,
    PROBABILITY,
    RISK_CLASS,
    ROW_NO,
    TIME,
    TRANSACTION,
)
from riskframe.models.serving import VERSION
from riskframe.operators.requests import REQUEST_ID
from riskframe.operators.transactions import total_value
from riskframe.plans import labels
from riskframe.queries import sql
from riskframe.queries.ingest import LOADED_FILES
from riskframe.queries.inputs import SNAPSHOT, location
from riskframe.queries.scoring import VALIDATE_REQUESTS_SQL
from riskframe.sources.storage import new_scratch_path
from riskframe.streaming import files, requests, transactions

STREAM_LOAD_FILES_SQL = f"""SELECT file_id, count(*) AS row_count, coalesce(sum(value), 0) AS total_value,
    min(t) AS first_time, max(t) AS last_time FROM {LOADED_FILES} GROUP BY file_id"""


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as a stream and return the row count, total value and time range per file."""
    output_path = new_scratch_path(spark, "load-stream")
    files.stream_exports(
        spark, location(data_dir, "export_files"), output_path, packed=True
    ).awaitTermination()
    return (
        files.read_loaded(spark, output_path)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            total_value(),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )


STREAM_HOURLY_VOLUME_SQL = f"""SELECT date_trunc('hour', t) AS hour_start, count(*) AS transaction_count,
    coalesce(sum(value), 0) AS total_value, count(*) FILTER (fraudresult = 1) AS fraud_count
FROM {sql.DELIVERY} WHERE t IS NOT NULL GROUP BY 1"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total value and fraud count of incoming transactions per event-time hour."""
    output_path = new_scratch_path(spark, "volume-stream")
    transactions.stream_volume(
        spark, location(data_dir, "new_transactions"), output_path
    ).awaitTermination()
    return transactions.read_volume(spark, output_path)


STREAM_BEHAVIOR_FEATURES_SQL = f"""SELECT row_no, customerid, days_since_last, category_change_count
FROM {sql.with_behavior_features(sql.DELIVERY)}"""


def stream_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since the previous transaction and category change counts for incoming transactions.

    Late-arriving transactions are placed in event-time order.
    """
    output_path = new_scratch_path(spark, "behavior-stream")
    transactions.stream_behavior(
        spark, location(data_dir, "new_transactions"), output_path
    ).awaitTermination()
    return transactions.read_behavior(spark, output_path)


STREAM_LABEL_TRANSACTIONS_SQL = f"""SELECT row_no, transactionid, customerid, cluster_id, is_high_risk
FROM new_transactions LEFT JOIN {sql.SEGMENTED_CUSTOMERS} USING (customerid)"""


def stream_label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming transactions with the segment and risk label derived from each customer's history."""
    assignments_path = new_scratch_path(spark, "segments")
    output_path = new_scratch_path(spark, "label-stream")
    history_path = location(data_dir, "raw_transactions")
    segments_path = location(data_dir, "saved_segments")
    labels.assign_segments(
        spark, history_path, segments_path, assignments_path, SNAPSHOT
    )
    source_path = location(data_dir, "new_transactions")
    customers_path = f"{assignments_path}/{labels.CUSTOMERS}"
    transactions.stream_labels(
        spark, source_path, customers_path, output_path
    ).awaitTermination()
    return transactions.read_labelled(spark, output_path).select(
        ROW_NO, TRANSACTION, CUSTOMER, CLUSTER, LABEL
    )


STREAM_CUSTOMER_RISK_SQL = f"SELECT * EXCLUDE (model_version) FROM {sql.with_scores(sql.rfm(sql.ALL_TRANSACTIONS))}"


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM and production score, initialised from the history and updated incrementally."""
    output_path = new_scratch_path(spark, "risk-stream")
    input_paths = (
        location(data_dir, name)
        for name in ("new_transactions", "raw_transactions", "model_versions")
    )
    transactions.stream_customer_risk(
        spark, *input_paths, output_path
    ).awaitTermination()
    return transactions.read_customer_risk(spark, output_path)


_ANSWERS = sql.with_scores(f"({VALIDATE_REQUESTS_SQL})")
SCORE_REQUEST_STREAM_SQL = f"""SELECT request_id, if(a.status = 'ok', 'scored', 'rejected') AS status,
    if(a.status = 'ok', model_version, NULL) AS model_version, risk_probability, risk_class
FROM score_requests JOIN {_ANSWERS} a USING (request_id)"""


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring service's response to each incoming request."""
    output_path = new_scratch_path(spark, "score-stream")
    requests_path = location(data_dir, "score_requests")
    versions_path = location(data_dir, "model_versions")
    requests.stream_scores(
        spark, requests_path, versions_path, output_path
    ).awaitTermination()
    return requests.read_responses(spark, output_path).select(
        REQUEST_ID, "status", VERSION, PROBABILITY, RISK_CLASS
    )


STREAM_REQUEST_MONITOR_SQL = f"""SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status <> 'ok') AS rejected_count, count(*) FILTER (risk_class = 1) AS high_risk_count,
    avg(risk_probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM score_requests) JOIN {_ANSWERS} USING (request_id) GROUP BY 1"""


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scoring metrics: request, rejection and high-risk counts, and mean risk probability."""
    output_path = new_scratch_path(spark, "monitor-stream")
    requests_path = location(data_dir, "score_requests")
    versions_path = location(data_dir, "model_versions")
    requests.stream_monitor(
        spark, requests_path, versions_path, output_path
    ).awaitTermination()
    return requests.read_monitor(spark, output_path)
