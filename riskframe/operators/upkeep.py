"""Incremental updates to stored customer totals and behavioural features.

Each update function returns the rows to upsert for one delivery. Whatever order the deliveries
arrive in, the resulting table matches a full recomputation over all rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    month,
    struct,
    when,
    year,
)

from riskframe.columns import CATEGORY, CUSTOMER, ROW_NO, TIME, VALUE
from riskframe.execution import broadcast_if_small, fits_broadcast
from riskframe.operators import behavior, rfm
from riskframe.operators.behavior import BEHAVIOR_FEATURES, GAP, RUNS
from riskframe.operators.skew import join_skewed
from riskframe.sources.revisions import REVISION, RevisionTable
from riskframe.sources.storage import checkpoint, stage

LATEST_TIME_KEY = "latest_time"
DELIVERY_NO = "delivery_no"
FIRST_REVISION = "first_revision"
BEHAVIOR_KEYS = (DELIVERY_NO, ROW_NO)
SEQUENCE_INPUTS = (ROW_NO, CUSTOMER, TIME, CATEGORY)
# The month of the customer's next row. Updates for later months can skip this row.
NEEDED_UNTIL = "needed_until"
_OPEN_ENDED_MONTH = 999_999


def clock(table: RevisionTable) -> datetime | None:
    """Return the latest transaction time merged into a totals table, including transactions with no customer."""
    iso_time = table.notes()[LATEST_TIME_KEY] if table.revision_count() else None
    return datetime.fromisoformat(iso_time) if iso_time else None


def merge_totals(
    table: RevisionTable, transactions: DataFrame
) -> tuple[DataFrame, datetime | None]:
    """Return updated totals for the delivery's customers, and the timestamp to store under `LATEST_TIME_KEY`."""
    revision = table.revision_count()
    delivery_totals_df = checkpoint(rfm.aggregate_customer_totals(transactions))
    latest_time = max(
        filter(None, [clock(table), rfm.get_latest_time(delivery_totals_df)]),
        default=None,
    )
    totals_df = delivery_totals_df.filter(col(CUSTOMER).isNotNull()).withColumn(
        FIRST_REVISION, lit(revision)
    )
    if revision:
        customers = totals_df.select(CUSTOMER)
        versions_df = table.versions_for(customers).join(
            broadcast_if_small(customers), CUSTOMER, "left_semi"
        )
        existing_df = table.newest(versions_df).select(*totals_df.columns)
        totals_df = rfm.combine_totals(
            existing_df.unionByName(totals_df),
            F.min(FIRST_REVISION).alias(FIRST_REVISION),
        )
    return totals_df, latest_time


def _read_customer_rows(
    table: RevisionTable, customers: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Read all stored row versions matching the optional `predicate` and inner join them with `customers`.

    A small customer set is broadcast so its buckets are scanned without a shuffle; otherwise a skew join is used.
    """
    customers = checkpoint(customers.filter(col(CUSTOMER).isNotNull()))
    versions_df = table.versions_for(customers)
    if predicate is not None:
        versions_df = versions_df.filter(predicate)
    if fits_broadcast(customers):
        return versions_df.join(broadcast(customers), CUSTOMER)
    return join_skewed(versions_df, customers, [CUSTOMER], ROW_NO, "inner")


def _month_key(timestamp: Column) -> Column:
    """Return the month as a yyyyMM integer, such as 201811. Null timestamps map to a sentinel that sorts last."""
    return coalesce(100 * year(timestamp) + month(timestamp), lit(_OPEN_ENDED_MONTH))


def _filter_changed_rows(
    recomputed_df: DataFrame, feature_cols: tuple[str, ...]
) -> DataFrame:
    """Keep rows whose `feature_cols` differ from their `stored` struct, including new rows, where it is null."""
    return recomputed_df.filter(~struct(*feature_cols).eqNullSafe(col("stored")))


def compute_behavior_upserts(
    table: RevisionTable, transactions: DataFrame
) -> DataFrame:
    """Return the incoming rows with all behavioural features, plus existing rows whose features changed.

    A new value affects all of that customer's z-scores, so affected customers are recomputed in full.
    Timestamp ties are broken by delivery order.
    """
    delivery_no = table.revision_count()
    input_cols = [*BEHAVIOR_KEYS, CUSTOMER, TIME, VALUE, CATEGORY]
    incoming_df = transactions.withColumn(DELIVERY_NO, lit(delivery_no)).select(
        *input_cols
    )
    if delivery_no == 0:
        return behavior.with_behavior_features(
            incoming_df, position=BEHAVIOR_KEYS
        ).select(*input_cols, *BEHAVIOR_FEATURES)

    existing_df = table.newest(
        _read_customer_rows(table, incoming_df.select(CUSTOMER).distinct())
    )
    existing_df = existing_df.select(
        *input_cols, struct(*BEHAVIOR_FEATURES).alias("stored")
    )
    combined_df = stage(existing_df.unionByName(incoming_df, allowMissingColumns=True))
    recomputed_df = behavior.with_behavior_features(combined_df, position=BEHAVIOR_KEYS)
    return _filter_changed_rows(recomputed_df, BEHAVIOR_FEATURES).select(
        *input_cols, *BEHAVIOR_FEATURES
    )


def compute_sequence_upserts(
    table: RevisionTable, transactions: DataFrame
) -> DataFrame:
    """Return the incoming rows with time gaps and run counts, plus existing rows they change, e.g. by arriving late.

    Gaps and run counts before a customer's earliest new row cannot change, so computation resumes from the
    last stored row before it. If the table is partitioned by `NEEDED_UNTIL`, older partitions are pruned.
    """
    input_cols = SEQUENCE_INPUTS
    feature_cols = (GAP, RUNS, NEEDED_UNTIL)

    def with_features(df: DataFrame, run_offset: Column | None = None) -> DataFrame:
        features_df = behavior.with_sequence_features(
            df, earlier_runs=run_offset, next_time=NEEDED_UNTIL
        )
        return features_df.withColumn(NEEDED_UNTIL, _month_key(col(NEEDED_UNTIL)))

    incoming_df = transactions.select(*input_cols)
    if table.revision_count() == 0:
        return with_features(incoming_df).select(*input_cols, *feature_cols)

    sort_key = struct(
        *(column.alias(f"part{i}") for i, column in enumerate(behavior.history_order()))
    )
    first_month = (
        incoming_df.filter(col(CUSTOMER).isNotNull())
        .agg(F.min(_month_key(col(TIME))))
        .first()[0]
    )
    earliest_df = incoming_df.groupBy(CUSTOMER).agg(F.min(sort_key).alias("since"))
    history_df = _read_customer_rows(
        table, earliest_df, col(NEEDED_UNTIL) >= first_month
    )
    # In one scan, get the latest version of every row after the earliest new row and of the last row before it.
    needs_recompute = sort_key > col("since")
    latest_row = F.max(
        struct(
            sort_key.alias("position"), REVISION, "since", *input_cols, *feature_cols
        )
    ).alias("row")
    latest_df = (
        history_df.groupBy(CUSTOMER, when(needs_recompute, col(ROW_NO)))
        .agg(latest_row)
        .select("row.*")
    )
    existing_df = latest_df.select(
        *input_cols,
        struct(*feature_cols).alias("stored"),
        when(~needs_recompute, col(RUNS) - 1).alias("earlier_runs"),
    )
    combined_df = checkpoint(
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
    )
    run_offset = col("earlier_runs")
    gap = when(run_offset.isNull(), col(GAP)).otherwise(col("stored")[GAP])
    recomputed_df = with_features(combined_df, coalesce(run_offset, lit(0))).withColumn(
        GAP, gap
    )
    return _filter_changed_rows(recomputed_df, feature_cols).select(
        *input_cols, *feature_cols
    )
