"""Streaming jobs for request scoring and hourly monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from riskframe.columns import PROBABILITY, RISK_CLASS
from riskframe.execution import fits_broadcast
from riskframe.functions.times import truncate_to_hour
from riskframe.models.serving import VERSION, ProductionModel
from riskframe.operators.requests import OK, REQUEST_ID, REQUEST_SCHEMA, decode
from riskframe.sources import storage
from riskframe.sources.revisions import RevisionTable
from riskframe.sources.small import collect_at_most
from riskframe.sources.tables import read_parquet
from riskframe.streaming import runner

RESPONSE_SCHEMA = (
    f"{REQUEST_ID} bigint, received_at timestamp_ntz, status string, {VERSION} bigint, "
    f"{PROBABILITY} double, {RISK_CLASS} int, reason string, body string"
)

_HOUR = "hour_start"
_COUNT_COLUMNS = ("request_count", "rejected_count", "high_risk_count")
_CALENDAR_DAYS = 10_000 * 366


def _read_scored_request_stream(
    spark: SparkSession, input_path: str, versions_path: str
) -> DataFrame:
    """Read and decode the request stream, scoring valid requests with the current production model."""
    model = ProductionModel.load(read_parquet(spark, versions_path))
    scored = model.score(
        decode(runner.read_parquet_stream(spark, input_path, REQUEST_SCHEMA))
    )
    return scored.withColumn(
        VERSION, when(col("status") == OK, model.version).cast("bigint")
    )


def stream_scores(
    spark: SparkSession,
    input_path: str,
    versions_path: str,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a response for each incoming request with the production model's risk probability and class.

    Appends to `answers`; rejected requests include their body and a reason. The query is stateless and shuffle-free.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    is_rejected = col("status") != OK
    responses = _read_scored_request_stream(spark, input_path, versions_path).select(
        REQUEST_ID,
        "received_at",
        when(is_rejected, "rejected").otherwise("scored").alias("status"),
        VERSION,
        PROBABILITY,
        RISK_CLASS,
        when(is_rejected, col("status")).alias("reason"),
        when(is_rejected, col("body")).alias("body"),
    )
    writer = responses.writeStream.format("parquet").option(
        "path", f"{output_path}/answers"
    )
    return runner.start(writer, output_path, interval)


def read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the responses written by `stream_scores`."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{output_path}/answers")


def _hourly_requests_table(spark: SparkSession, output_path: str) -> RevisionTable:
    return RevisionTable(spark, f"{output_path}/hourly_requests", [_HOUR])


def stream_monitor(
    spark: SparkSession,
    input_path: str,
    versions_path: str,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert hourly counts of requests, rejections and high-risk decisions, along with the mean probability.

    Each request is counted once, even if it is redelivered or arrives late.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    request_metrics = _read_scored_request_stream(
        spark, input_path, versions_path
    ).select(
        REQUEST_ID,
        truncate_to_hour(col("received_at")).alias(_HOUR),
        lit(1).alias("request_count"),
        (col("status") != OK).cast("int").alias("rejected_count"),
        coalesce(RISK_CLASS, lit(0)).alias("high_risk_count"),
        col(PROBABILITY).alias("probability_sum"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "probability_sum")
    ]
    mean_probability = try_divide(
        "probability_sum", col("request_count") - col("rejected_count")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _hourly_requests_table(spark, output_path)
        commit_key = runner.delivery_name(batch_id)
        if table.has(commit_key):
            return
        hourly_df = (
            _deduplicate_requests(batch_df, batch_id, f"{output_path}/seen")
            .groupBy(_HOUR)
            .agg(*sum_exprs)
        )
        if table.revision_count():
            existing_df = (
                table.read()
                .join(hourly_df, _HOUR, "left_semi")
                .select(*hourly_df.columns)
            )
            hourly_df = (
                existing_df.unionByName(hourly_df).groupBy(_HOUR).agg(*sum_exprs)
            )
        table.commit(
            commit_key, hourly_df.withColumn("mean_probability", mean_probability)
        )

    return runner.start_foreach_batch(
        request_metrics, upsert_batch, output_path, interval
    )


def _deduplicate_requests(
    batch_df: DataFrame, batch_id: int, seen_ids_path: str
) -> DataFrame:
    """Deduplicate requests within and across batches, and append the new IDs to the seen-IDs table.

    `dropDuplicates` without a watermark would keep every ID in the state store indefinitely. Duplicates
    share a timestamp, so the table is partitioned by day and a batch reads only the partitions for its
    own days. A replayed batch ignores the IDs written by its earlier attempt.
    """
    spark = batch_df.sparkSession
    requests = storage.checkpoint(batch_df.distinct()).withColumn(
        "day", col(_HOUR).cast("date").cast("string")
    )
    day_dirs = {
        f"day={row.day}"
        for row in collect_at_most(
            requests.select("day").distinct(), _CALENDAR_DAYS, "days"
        )
    }
    day_paths = [
        f"{seen_ids_path}/{name}"
        for name in storage.list_names(spark, seen_ids_path)
        if name in day_dirs
    ]
    if day_paths:
        stored_ids = spark.read.schema(f"{REQUEST_ID} bigint, batch_id bigint").parquet(
            *day_paths
        )
        seen_ids = stored_ids.filter(col("batch_id") < batch_id)
        request_ids = requests.select(REQUEST_ID)
        if fits_broadcast(request_ids):
            # Prefilter so that only IDs matching this batch are shuffled, rather than entire day partitions.
            seen_ids = seen_ids.join(broadcast(request_ids), REQUEST_ID, "left_semi")
        requests = storage.checkpoint(requests.join(seen_ids, REQUEST_ID, "left_anti"))
    new_ids = requests.select(
        REQUEST_ID, lit(batch_id).cast("bigint").alias("batch_id"), "day"
    )
    new_ids.write.mode("append").partitionBy("day").parquet(seen_ids_path)
    return requests


def read_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current hourly metrics written by `stream_monitor`."""
    return (
        _hourly_requests_table(spark, output_path)
        .read()
        .select(_HOUR, *_COUNT_COLUMNS, "mean_probability")
    )
