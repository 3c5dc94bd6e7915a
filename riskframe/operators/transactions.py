"""Raw transaction cleaning, and reports that depend only on the standard transaction columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    lit,
    row_number,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from riskframe.columns import AMOUNT, CUSTOMER, FRAUD, ROW_NO, TIME, TRANSACTION, VALUE
from riskframe.execution import limit_sketch_partitions
from riskframe.functions.numbers import finite_or_null
from riskframe.functions.times import (
    epoch_seconds,
    truncate_to_hour,
    is_invalid_time,
    to_wall_clock,
)
from riskframe.operators.quantiles import QUARTILES, describe


def clean(raw_df: DataFrame, strict_times: bool = False) -> DataFrame:
    """Parse timestamps and replace non-finite values and amounts with null, keeping every row.

    The other operators expect cleaned input. Cleaning is idempotent. With `strict_times`, an
    unparseable timestamp fails the job instead of becoming null.
    """
    cleaned_cols = {
        name: finite_or_null(col(name))
        for name in (VALUE, AMOUNT)
        if name in raw_df.columns
    }
    if TIME in raw_df.columns:
        cleaned_cols[TIME] = to_wall_clock(raw_df, TIME, strict_times)
    return raw_df.withColumns(cleaned_cols)


def total_value() -> Column:
    """Return an aggregate expression for the total transaction value, or 0 if there are no values."""
    return coalesce(F.sum(VALUE), lit(0.0)).alias("total_value")


def find_invalid_times(raw_df: DataFrame) -> DataFrame:
    """Return each timestamp string that would fail a strict load, with its row count and first row number."""
    return (
        raw_df.filter(is_invalid_time(col(TIME)))
        .groupBy(col(TIME).alias("bad_text"))
        .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no"))
    )


def preview(transactions: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` transactions by customer and time, using a top-k instead of a full sort."""
    order_cols = [asc_nulls_last(CUSTOMER), asc_nulls_last(TIME), asc(ROW_NO)]
    rank = row_number().over(Window.orderBy(*order_cols))
    top_df = transactions.orderBy(*order_cols).limit(limit)
    return top_df.select(
        rank.alias("place"),
        ROW_NO,
        CUSTOMER,
        TRANSACTION,
        col(TIME).alias("start_time"),
        VALUE,
    )


def compute_overview(transactions: DataFrame) -> DataFrame:
    """Return one row with the transaction count, exact distinct customer count, time range and fraud rate."""
    return transactions.agg(
        count("*").alias("transaction_count"),
        count_distinct(CUSTOMER).alias("customer_count"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        avg(FRAUD).alias("fraud_rate"),
    )


def _volume_by(
    transactions: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Count transactions per period. Null timestamps are dropped after grouping, as filtering first would parse twice."""
    volume_df = transactions.groupBy(period).agg(
        count(TIME).alias("transaction_count"), *extra_aggs
    )
    return volume_df.filter(col("transaction_count") > 0)


def volume_by_hour_of_day(transactions: DataFrame) -> DataFrame:
    """Count transactions per hour of the day (0 to 23)."""
    return _volume_by(transactions, hour(TIME).alias("hour_of_day"))


def volume_by_calendar_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, total value and fraud count per calendar hour. Supports streaming DataFrames."""
    fraud_count = count_if(col(FRAUD) == 1).alias("fraud_count")
    return _volume_by(
        transactions,
        truncate_to_hour(col(TIME)).alias("hour_start"),
        total_value(),
        fraud_count,
    )


def aggregate_customer_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, total and mean value, and fraud rate per customer."""
    return (
        transactions.filter(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("transaction_count"),
            total_value(),
            avg(VALUE).alias("mean_value"),
            avg(FRAUD).alias("fraud_rate"),
        )
    )


def compute_time_statistics(transactions: DataFrame) -> DataFrame:
    """Return one row of timestamp statistics: counts, range, and the mean and quartiles in epoch seconds."""
    extra_aggs = {
        "missing": count("*") - count(TIME),
        "earliest": F.min(TIME),
        "latest": F.max(TIME),
    }
    stats_df = describe(
        transactions,
        {TIME: epoch_seconds(col(TIME))},
        also=lambda _: [
            aggregate.alias(name) for name, aggregate in extra_aggs.items()
        ],
    )
    seconds_cols = (col(name).alias(f"{name}_seconds") for name in ("mean", *QUARTILES))
    return stats_df.select(
        col("value_count").alias("present"), *extra_aggs, *seconds_cols
    )


def estimate_active_customers(
    transactions: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count transactions and estimate distinct customers per day, per month and overall (`all`).

    A single scan builds daily theta sketches, which are merged for longer periods. A merged sketch keeps
    the `2 ** sketch_bits` smallest hashes, so estimates are unaffected by row order and duplicates.
    Counts up to that size are exact; above it the relative standard error is `2 ** (-sketch_bits / 2)`.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64(CUSTOMER), sketch_bits).alias("customers")
    identified_df = limit_sketch_partitions(transactions).filter(
        col(CUSTOMER).isNotNull()
    )
    daily_df = _volume_by(identified_df, col(TIME).cast("date").alias("day"), sketch)
    day = col("day").cast("string")
    return (
        daily_df.withColumn(
            "period_name", explode(array(day, substring(day, 1, 7), lit("all")))
        )
        .groupBy("period_name")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            theta_sketch_estimate(theta_union_agg("customers", sketch_bits)).alias(
                "customer_estimate"
            ),
        )
    )
