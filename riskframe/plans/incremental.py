"""Incremental jobs that merge deliveries into stored tables. The first delivery is the initial historical load.

A delivery is identified by a content fingerprint unless it is given a name, so merges are
idempotent, even when rerun from a different path or after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, when, xxhash64

from riskframe.columns import (
    CATEGORY,
    CUSTOMER,
    RFM,
    ROW_NO,
    TIME,
    VALUE,
    quoted_col,
    require_columns,
)
from riskframe.operators import rfm, upkeep
from riskframe.operators.behavior import BEHAVIOR_FEATURES
from riskframe.operators.transactions import clean
from riskframe.sources import storage
from riskframe.sources.revisions import REVISION, RevisionTable
from riskframe.sources.tables import read_transactions


def _fingerprint(raw_df: DataFrame) -> str:
    """Return a content fingerprint for a delivery that is independent of row order and file layout."""
    row_json = to_json(
        struct(*(quoted_col(name) for name in sorted(raw_df.columns) if name != ROW_NO))
    )
    row_count, checksum = raw_df.agg(
        count("*"), F.sum(xxhash64(row_json).cast("decimal(28,0)"))
    ).first()
    return f"{row_count} rows with checksum {checksum}"


def merge_rfm(
    spark: SparkSession, input_path: str, table_path: str, delivery: str | None = None
) -> DataFrame:
    """Merge transactions into a stored customer table without rereading earlier deliveries.

    Returns every customer's RFM as of the latest merged transaction, with the `change_type` from the last
    merge. Only the delivery's customers are written, since recency is derived at read time.
    """
    storage.require_disjoint_paths(spark, input_path, table_path)
    raw_df = read_transactions(spark, input_path)
    require_columns(raw_df, [CUSTOMER, TIME, VALUE])
    table = RevisionTable(spark, table_path, [CUSTOMER], bucket_by=CUSTOMER)
    delivery = delivery or _fingerprint(raw_df)
    if not table.has(delivery):
        totals_df, latest_time = upkeep.merge_totals(table, clean(raw_df))
        table.commit(delivery, totals_df, {upkeep.LATEST_TIME_KEY: latest_time})

    latest_revision = table.revision_count() - 1
    change_type = (
        when(col(upkeep.FIRST_REVISION) == latest_revision, "inserted")
        .when(col(REVISION) == latest_revision, "updated")
        .otherwise("untouched")
    )
    customers = rfm.with_measures(table.read(), upkeep.clock(table))
    return customers.select(
        CUSTOMER, rfm.LAST_TIME, *RFM, change_type.alias("change_type")
    )


def merge_behavior(
    spark: SparkSession, input_path: str, table_path: str, delivery: str | None = None
) -> DataFrame:
    """Merge transactions into a behavioural feature table, updating any existing rows they affect.

    Returns the features of all merged rows, keyed by `delivery_no` (0-based) and `row_no`.
    """
    storage.require_disjoint_paths(spark, input_path, table_path)
    raw_df = read_transactions(spark, input_path)
    require_columns(raw_df, [CUSTOMER, TIME, VALUE, CATEGORY])
    table = RevisionTable(spark, table_path, upkeep.BEHAVIOR_KEYS, bucket_by=CUSTOMER)
    delivery = delivery or _fingerprint(raw_df)
    if not table.has(delivery):
        table.commit(delivery, upkeep.compute_behavior_upserts(table, clean(raw_df)))
    return table.read().select(*upkeep.BEHAVIOR_KEYS, CUSTOMER, *BEHAVIOR_FEATURES)
