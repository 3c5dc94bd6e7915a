"""Recency, frequency and monetary value (RFM) per customer.

Transactions are first aggregated into *totals*, one row per customer. Totals are combined map-side,
so high-volume customers cause no skew, and they can be merged across batches and months.
Rows with a null customer are aggregated too, because their timestamps count towards the snapshot time.
"""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    trunc,
    try_divide,
    when,
)

from riskframe.columns import (
    CUSTOMER,
    MATRIX_CUSTOMER,
    RFM,
    ROW_NO,
    TIME,
    TRANSACTION,
    VALUE,
    MissingColumnsError,
    quoted_col,
    require_columns,
)
from riskframe.functions.numbers import finite_or_null
from riskframe.functions.times import time_literal, to_wall_clock, whole_days
from riskframe.sources.storage import checkpoint

INPUT_COLUMNS = (TRANSACTION, CUSTOMER, TIME, VALUE)
LAST_TIME = "last_time"
MATRIX_RFM = {measure: f"num__{measure}" for measure in RFM}

# The aggregate function that merges each column of a customer's partial totals.
TOTALS_MERGE_FUNCTIONS = {
    LAST_TIME: F.max,
    "row_count": F.sum,
    "id_count": F.sum,
    "value_count": F.sum,
    "value_sum": F.sum,
    "value_min": F.min,
    "value_max": F.max,
}


class FrequencyMode(StrEnum):
    """Whether frequency counts all rows or only those with a transaction id."""

    ROWS = "row_count"
    IDS = "id_count"


def aggregate_customer_totals(
    transactions_df: DataFrame, *extra_aggs: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate cleaned transactions into totals and any `extra_aggs`, grouped by customer and `by`."""
    return transactions_df.groupBy(CUSTOMER, *by).agg(
        F.max(TIME).alias(LAST_TIME),
        count("*").alias("row_count"),
        count(
            TRANSACTION if TRANSACTION in transactions_df.columns else lit(None)
        ).alias("id_count"),
        count(VALUE).alias("value_count"),
        F.sum(VALUE).alias("value_sum"),
        F.min(VALUE).alias("value_min"),
        F.max(VALUE).alias("value_max"),
        *extra_aggs,
    )


def combine_totals(totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals into one row per customer."""
    return totals_df.groupBy(CUSTOMER).agg(
        *(merge(name).alias(name) for name, merge in TOTALS_MERGE_FUNCTIONS.items()),
        *extra_aggs,
    )


def get_latest_time(totals_df: DataFrame) -> datetime | None:
    """Return the latest transaction timestamp, which is the default snapshot time."""
    return totals_df.agg(F.max(LAST_TIME)).first()[0]


def measure_exprs(
    snapshot: Column, frequency: FrequencyMode = FrequencyMode.ROWS
) -> dict[str, Column]:
    """Build the RFM expressions over totals. Recency is negative if the last transaction is after `snapshot`."""
    return {
        "recency": whole_days(col(LAST_TIME), snapshot),
        "frequency": col(frequency.value),
        # Clamp to [min, max] so the mean of equal values is exact. Standardising would amplify any rounding error.
        "monetary": least(
            greatest(try_divide("value_sum", "value_count"), "value_min"), "value_max"
        ),
    }


def with_measures(
    totals_df: DataFrame,
    snapshot: datetime | None,
    frequency: FrequencyMode = FrequencyMode.ROWS,
) -> DataFrame:
    """Drop rows with a null customer and add the RFM measures as of `snapshot`."""
    return totals_df.filter(col(CUSTOMER).isNotNull()).withColumns(
        measure_exprs(time_literal(snapshot), frequency)
    )


def compute_customer_rfm(
    transactions_df: DataFrame,
    snapshot: datetime | None = None,
    frequency: FrequencyMode = FrequencyMode.ROWS,
    force_checkpoint: bool = False,
) -> DataFrame:
    """Compute each customer's RFM as of `snapshot`, which defaults to the latest transaction time.

    The transactions are scanned once: the totals are checkpointed if the snapshot must be derived from
    them, or if `force_checkpoint` is set because the result will be reused.
    """
    totals_df = aggregate_customer_totals(transactions_df).drop(
        *(mode.value for mode in FrequencyMode if mode != frequency)
    )
    if force_checkpoint or snapshot is None:
        totals_df = checkpoint(totals_df)
    return with_measures(
        totals_df, snapshot or get_latest_time(totals_df), frequency
    ).select(CUSTOMER, *RFM)


def compute_rfm_from_columns(
    df: DataFrame,
    customer_col: str,
    time_col: str,
    value_col: str,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Compute RFM for any DataFrame, given the names of its customer, time and value columns."""
    require_columns(df, [customer_col, time_col, value_col])
    transactions_df = df.select(
        quoted_col(customer_col).alias(CUSTOMER),
        to_wall_clock(df, time_col).alias(TIME),
        finite_or_null(quoted_col(value_col)).alias(VALUE),
    )
    return compute_customer_rfm(transactions_df, snapshot).withColumnRenamed(
        CUSTOMER, customer_col
    )


def compute_monthly_snapshots(transactions_df: DataFrame) -> DataFrame:
    """Compute each customer's point-in-time RFM at the end of every month that has transactions.

    The window runs over monthly totals, so each partition holds at most one row per calendar month.
    """
    next_month = add_months(trunc(col(TIME).cast("date"), "month"), 1)
    monthly_df = checkpoint(
        aggregate_customer_totals(
            transactions_df.drop(TRANSACTION), by=[next_month.alias("since")]
        )
    )
    monthly_df = monthly_df.filter(col("since").isNotNull())
    snapshot_dates = monthly_df.agg(collect_set("since")).scalar()

    customer_window = Window.partitionBy(CUSTOMER).orderBy("since")
    running_totals = {
        name: merge(name).over(customer_window)
        for name, merge in TOTALS_MERGE_FUNCTIONS.items()
    }
    forward_fill_dates = F.filter(
        "dates",
        lambda day: (day >= col("since")) & coalesce(day < col("until"), lit(True)),
    )
    return (
        monthly_df.filter(col(CUSTOMER).isNotNull())
        .withColumns({**running_totals, "until": lead("since").over(customer_window)})
        .withColumn("dates", snapshot_dates)
        .withColumn("snapshot_date", explode(forward_fill_dates))
        .withColumns(measure_exprs(col("snapshot_date").cast("timestamp_ntz")))
        .select("snapshot_date", CUSTOMER, *RFM)
    )


def with_customer_key(matrix_df: DataFrame) -> DataFrame:
    """Normalise the customer key column name to `customerid`, using `id__customerid` if present."""
    if MATRIX_CUSTOMER in matrix_df.columns:
        return matrix_df.drop(CUSTOMER).withColumnRenamed(MATRIX_CUSTOMER, CUSTOMER)
    if CUSTOMER not in matrix_df.columns:
        raise MissingColumnsError(
            f"The feature matrix has neither {MATRIX_CUSTOMER} nor {CUSTOMER}"
        )
    return matrix_df


def extract_rfm_from_matrix(matrix_df: DataFrame) -> DataFrame:
    """Extract each customer's RFM from a feature matrix, taking the first finite value of each measure."""
    matrix_df = with_customer_key(matrix_df)
    require_columns(matrix_df, [ROW_NO, *MATRIX_RFM.values()], "The feature matrix")

    def first_finite(name: str) -> Column:
        x = finite_or_null(col(name))
        return min_by(x, when(x.isNotNull(), col(ROW_NO)))

    valid_df = matrix_df.filter(col(CUSTOMER).isNotNull())
    return valid_df.groupBy(CUSTOMER).agg(
        *(first_finite(name).alias(measure) for measure, name in MATRIX_RFM.items())
    )
