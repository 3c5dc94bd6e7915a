"""Streaming jobs for raw transactions.

Transactions can arrive months late and must not be dropped, so there are no watermarks. Per-customer
state is kept in the output tables rather than in a state store, where a high-volume customer's
history would be a single value that one task has to load.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.columns import (
    CLUSTER,
    CUSTOMER,
    LABEL,
    PROBABILITY,
    RFM,
    RISK_CLASS,
    ROW_NO,
    require_columns,
)
from riskframe.execution import broadcast_if_small
from riskframe.models.serving import ProductionModel
from riskframe.operators import rfm, upkeep
from riskframe.operators.behavior import GAP, RUNS
from riskframe.operators.segments import join_customer_columns
from riskframe.operators.transactions import clean, volume_by_calendar_hour
from riskframe.sources import storage
from riskframe.sources.revisions import REVISION, RevisionTable
from riskframe.sources.tables import read_parquet, read_transactions
from riskframe.streaming import runner

# The state is small: a decade has fewer than 90,000 hours.
_HOURLY_STATE_PARTITIONS = 8


def _read_transaction_stream(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    storage.require_disjoint_paths(spark, input_path, output_path)
    return runner.read_parquet_stream(spark, input_path, runner.RAW_TRANSACTION_SCHEMA)


def _hourly_volume_table(spark: SparkSession, output_path: str) -> RevisionTable:
    return RevisionTable(spark, f"{output_path}/hourly_volume", ["hour_start"])


def stream_volume(
    spark: SparkSession, input_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert transaction count, value and fraud metrics per calendar hour. The state holds one row per hour."""
    query_session = runner.with_state_partitions(spark, _HOURLY_STATE_PARTITIONS)
    hourly_volume = volume_by_calendar_hour(
        clean(_read_transaction_stream(query_session, input_path, output_path))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _hourly_volume_table(spark, output_path).commit(
            runner.delivery_name(batch_id), batch_df
        )

    return runner.start_foreach_batch(
        hourly_volume, upsert_batch, output_path, interval, output_mode="update"
    )


def read_volume(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current hourly metrics written by `stream_volume`."""
    return _hourly_volume_table(spark, output_path).read().drop(REVISION)


def _behavior_table(spark: SparkSession, output_path: str) -> RevisionTable:
    layout = {"bucket_by": CUSTOMER, "partition_by": [upkeep.NEEDED_UNTIL]}
    return RevisionTable(spark, f"{output_path}/behavior", [ROW_NO], **layout)


def stream_behavior(
    spark: SparkSession, input_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each transaction's time gap and category run count, correcting subsequent rows when late data arrives.

    `row_no` must be unique across the stream.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _behavior_table(spark, output_path)
        commit_key = runner.delivery_name(batch_id)
        if not table.has(commit_key):
            table.commit(commit_key, upkeep.compute_sequence_upserts(table, batch_df))

    stream_df = clean(
        _read_transaction_stream(spark, input_path, output_path).select(
            *upkeep.SEQUENCE_INPUTS
        )
    )
    return runner.start_foreach_batch(stream_df, upsert_batch, output_path, interval)


def read_behavior(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current features written by `stream_behavior`."""
    return (
        _behavior_table(spark, output_path).read().select(ROW_NO, CUSTOMER, GAP, RUNS)
    )


def stream_labels(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming transactions with the segment and risk flag from a stored customer table.

    The table is reloaded for each batch, so relabelling takes effect without a restart. It is
    filtered to the batch's customers during the scan, so only their labels are shuffled.
    """
    require_columns(
        read_parquet(spark, customers_path),
        [CUSTOMER, CLUSTER, LABEL],
        "The customer table",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = broadcast_if_small(batch_df.select(CUSTOMER).distinct())
        labels = (
            read_parquet(spark, customers_path)
            .select(CUSTOMER, CLUSTER, LABEL)
            .join(keys_df, CUSTOMER, "semi")
        )
        table = RevisionTable(spark, f"{output_path}/labelled")
        table.commit(
            runner.delivery_name(batch_id), join_customer_columns(batch_df, labels)
        )

    return runner.start_foreach_batch(
        _read_transaction_stream(spark, input_path, output_path),
        append_batch,
        output_path,
        interval,
    )


def read_labelled(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the transactions labelled by `stream_labels`."""
    return RevisionTable(spark, f"{output_path}/labelled").read().drop(REVISION)


def _customer_risk_table(spark: SparkSession, output_path: str) -> RevisionTable:
    return RevisionTable(
        spark, f"{output_path}/customer_risk", [CUSTOMER], bucket_by=CUSTOMER
    )


def stream_customer_risk(
    spark: SparkSession,
    input_path: str,
    history_path: str,
    versions_path: str,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each customer's RFM and production risk score, bootstrapping from historical data.

    Each batch upserts new totals and scores for its customers. Inactive customers are never rewritten:
    the table metadata stores the latest timestamp and the model, and `read_customer_risk` recomputes
    their recency and score on read.
    """
    model = ProductionModel.load(read_parquet(spark, versions_path))
    stream_df = _read_transaction_stream(spark, input_path, output_path).select(
        *rfm.INPUT_COLUMNS
    )
    table = _customer_risk_table(spark, output_path)

    def merge_transactions(commit_key: str, raw_df: DataFrame) -> None:
        totals, latest_time = upkeep.merge_totals(table, clean(raw_df))
        metadata = {upkeep.LATEST_TIME_KEY: latest_time, "production": asdict(model)}
        table.commit(
            commit_key, model.score(rfm.with_measures(totals, latest_time)), metadata
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(runner.delivery_name(batch_id)):
            merge_transactions(runner.delivery_name(batch_id), batch_df)

    if not table.has("history"):
        merge_transactions("history", read_transactions(spark, history_path))
    return runner.start_foreach_batch(stream_df, upsert_batch, output_path, interval)


def read_customer_risk(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all customers written by `stream_customer_risk`, with RFM and scores as of the latest transaction."""
    table = _customer_risk_table(spark, output_path)
    model = ProductionModel.from_dict(table.notes()["production"])
    scored = model.score(rfm.with_measures(table.read(), upkeep.clock(table)))
    return scored.select(CUSTOMER, *RFM, PROBABILITY, RISK_CLASS)
