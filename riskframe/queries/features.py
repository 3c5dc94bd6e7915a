"""Queries for RFM, behavioural features and the feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.columns import CUSTOMER, LABEL, RFM, ROW_NO, TIME
from riskframe.functions.times import CYCLICAL_FEATURES, cyclical_features
from riskframe.operators import behavior, encoding, rfm
from riskframe.operators.features import (
    ENCODED,
    SCALED,
    SUMS,
    Enrichment,
    MatrixEncoder,
    feature_names,
)
from riskframe.operators.upkeep import DELIVERY_NO
from riskframe.plans import features, incremental
from riskframe.queries import sql
from riskframe.queries.inputs import (
    SNAPSHOT,
    load_delivery,
    load_history,
    location,
    table,
)
from riskframe.sources.storage import new_scratch_path, write_text

ENRICHED_COLUMNS = (
    ROW_NO,
    CUSTOMER,
    *RFM,
    "rfm_cluster",
    LABEL,
    *behavior.BEHAVIOR_FEATURES,
    *CYCLICAL_FEATURES,
)

RFM_AT_SNAPSHOT_SQL = f"FROM {sql.SNAPSHOT_RFM}"


def rfm_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer as of the snapshot date."""
    return rfm.compute_customer_rfm(
        load_history(spark, data_dir), SNAPSHOT, rfm.FrequencyMode.IDS
    )


_ORDERS = f"(SELECT o_custkey AS customerid, o_orderdate AS t, {sql.finite_or_null('o_totalprice')} AS value FROM orders)"
RFM_CUSTOM_COLUMNS_SQL = (
    f"SELECT * RENAME (customerid AS o_custkey) FROM {sql.rfm(_ORDERS)}"
)


def rfm_custom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM from the `orders` table using custom column names, as of the latest order date."""
    return rfm.compute_rfm_from_columns(
        table(spark, data_dir, "orders"), "o_custkey", "o_orderdate", "o_totalprice"
    )


RFM_FROM_FEATURES_SQL = f"FROM {sql.MATRIX_RFM}"


def rfm_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one RFM record per customer from the transaction-level feature matrix."""
    return rfm.extract_rfm_from_matrix(table(spark, data_dir, "model_features"))


RFM_MONTHLY_SNAPSHOTS_SQL = f"""SELECT cutoff::DATE AS snapshot_date, customerid,
    {sql.days_between("max(t)", "cutoff")} AS recency, count(*) AS frequency, avg(value) AS monetary
FROM {sql.HISTORY} JOIN (SELECT DISTINCT date_trunc('month', t) + INTERVAL 1 MONTH AS cutoff FROM {sql.HISTORY})
    ON t < cutoff
WHERE customerid IS NOT NULL GROUP BY cutoff, customerid"""


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer RFM at each month end, using only transactions up to that point."""
    return rfm.compute_monthly_snapshots(load_history(spark, data_dir))


RFM_INCREMENTAL_UPSERT_SQL = f"""SELECT customerid, last_time, recency, frequency, monetary, change_type
FROM {sql.rfm(sql.ALL_TRANSACTIONS)} JOIN (
    SELECT customerid, max(t) AS last_time, CASE WHEN bool_and(origin = 'batch') THEN 'inserted'
        WHEN bool_or(origin = 'batch') THEN 'updated' ELSE 'untouched' END AS change_type
    FROM {sql.ALL_TRANSACTIONS} GROUP BY 1) USING (customerid)"""


def rfm_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer RFM table from the history, then upsert the new batch into it."""
    table_path = new_scratch_path(spark, "rfm")
    incremental.merge_rfm(
        spark, location(data_dir, "raw_transactions"), table_path, delivery="history"
    )
    return incremental.merge_rfm(
        spark, location(data_dir, "new_transactions"), table_path, delivery="batch"
    )


DAYS_SINCE_LAST_SQL = f"SELECT row_no, customerid, days_since_last FROM {sql.with_behavior_features(sql.HISTORY)}"


def days_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole days between each transaction and the same customer's previous one."""
    return behavior.with_sequence_features(load_history(spark, data_dir)).select(
        ROW_NO, CUSTOMER, behavior.GAP
    )


VALUE_ZSCORE_SQL = f"SELECT row_no, customerid, value_zscore FROM {sql.with_behavior_features(sql.HISTORY)}"


def value_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each transaction's value relative to the customer's full history."""
    return behavior.with_value_zscore(load_history(spark, data_dir)).select(
        ROW_NO, CUSTOMER, behavior.ZSCORE
    )


CATEGORY_CHANGE_COUNT_SQL = f"SELECT row_no, customerid, category_change_count FROM {sql.with_behavior_features(sql.HISTORY)}"


def category_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative count of each customer's runs of consecutive transactions in the same product category."""
    return behavior.with_sequence_features(load_history(spark, data_dir)).select(
        ROW_NO, CUSTOMER, behavior.RUNS
    )


BEHAVIOR_INCREMENTAL_MERGE_SQL = f"""SELECT origin, row_no, customerid, days_since_last, value_zscore,
    category_change_count FROM {sql.with_behavior_features(sql.ALL_TRANSACTIONS, "origin DESC, row_no")}"""


def behavior_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a behavioural feature table from the history, then merge the new batch into it."""
    table_path = new_scratch_path(spark, "behavior")
    incremental.merge_behavior(
        spark, location(data_dir, "raw_transactions"), table_path, delivery="history"
    )
    merged_df = incremental.merge_behavior(
        spark, location(data_dir, "new_transactions"), table_path, delivery="batch"
    )
    origin_col = when(col(DELIVERY_NO) == 0, "history").otherwise("batch")
    return merged_df.select(
        origin_col.alias("origin"), ROW_NO, CUSTOMER, *behavior.BEHAVIOR_FEATURES
    )


TIME_FEATURES_SQL = f"SELECT row_no, {sql.cyclical()} FROM {sql.HISTORY}"


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's hour and weekday as cyclical features."""
    return (
        load_history(spark, data_dir)
        .withColumns(cyclical_features(col(TIME)))
        .select(ROW_NO, *CYCLICAL_FEATURES)
    )


def _scaled_column_sql(name: str) -> str:
    stddev_sql = (
        f"(SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM learned)"
    )
    return f"({name} - (SELECT avg({name}) FROM learned)) / {stddev_sql} AS num__{name}"


def _one_hot_sql(name: str) -> str:
    return f"""(SELECT coalesce(list((level IS NOT DISTINCT FROM {name})::INT ORDER BY level NULLS LAST), [])
        FROM (SELECT DISTINCT {name} AS level FROM raw_transactions)) AS cat__{name}"""


STANDARD_SCALE_SQL = f"WITH learned AS {sql.HISTORY} SELECT row_no, {', '.join(map(_scaled_column_sql, SUMS))} FROM {sql.DELIVERY}"


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the new batch's amounts and values using means and standard deviations fitted on the history."""
    scaler_stats = encoding.fit_scaler_stats(load_history(spark, data_dir), SUMS)
    scaled_cols = (
        stats.standardise(col(name)).alias(f"num__{name}")
        for name, stats in scaler_stats.items()
    )
    return load_delivery(spark, data_dir).select(ROW_NO, *scaled_cols)


ONE_HOT_ENCODE_SQL = (
    f"SELECT row_no, {', '.join(map(_one_hot_sql, ENCODED))} FROM new_transactions"
)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the new batch using category levels fitted on the history; unseen levels encode as all zeros."""
    levels_by_column = encoding.fit_levels(load_history(spark, data_dir), ENCODED)
    encoded_cols = (
        encoding.one_hot(name, levels, f"cat__{name}")
        for name, levels in levels_by_column.items()
    )
    return load_delivery(spark, data_dir).select(ROW_NO, *encoded_cols)


def _feature_matrix_sql(rows: str) -> str:
    def with_rfm(source: str) -> str:
        rfm_sql = sql.rfm(
            source, f"(SELECT max(t) FROM {sql.HISTORY})", "transactionid"
        )
        return f"{sql.with_behavior_features(source)} LEFT JOIN {rfm_sql} USING (customerid)"

    return f"""WITH learned AS MATERIALIZED (FROM {with_rfm(sql.HISTORY)})
    SELECT row_no, {", ".join(map(_scaled_column_sql, SCALED))}, {", ".join(map(_one_hot_sql, ENCODED))}, {sql.cyclical("time__")},
        {", ".join(f"{name}::DOUBLE AS behavioral__{name}" for name in behavior.BEHAVIOR_FEATURES)},
        customerid AS id__customerid
    FROM {with_rfm(rows)}"""


BUILD_FEATURE_MATRIX_SQL = _feature_matrix_sql(sql.HISTORY)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the history and return the scaled, encoded feature matrix."""
    return features.build_matrix(
        spark,
        location(data_dir, "raw_transactions"),
        new_scratch_path(spark, "features"),
    )


TRANSFORM_NEW_BATCH_SQL = _feature_matrix_sql(sql.DELIVERY)


def transform_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on the history, then reload it to build the new batch's feature matrix."""
    scratch_dir = new_scratch_path(spark, "features")
    encoder_path = f"{scratch_dir}/{features.ENCODER}"
    write_text(
        spark, encoder_path, MatrixEncoder.fit(load_history(spark, data_dir)).to_json()
    )
    return features.encode_delivery(
        spark, location(data_dir, "new_transactions"), encoder_path, scratch_dir
    )


def _level_names_sql(name: str) -> str:
    return f"""(SELECT list('cat__{name}_' || coalesce(level, 'nan') ORDER BY level NULLS LAST)
        FROM (SELECT DISTINCT {name} AS level FROM raw_transactions))"""


FEATURE_MAPPING_SQL = f"""SELECT unnest(range(len(names)))::INT AS feature_position, unnest(names) AS feature_name
FROM (SELECT list_concat(['num__amount', 'num__value', 'num__recency', 'num__frequency', 'num__monetary'],
    {", ".join(map(_level_names_sql, ENCODED))},
    ['time__hour_sin', 'time__hour_cos', 'time__weekday_sin', 'behavioral__days_since_last',
        'behavioral__value_zscore', 'behavioral__category_change_count', 'id__customerid']) AS names)"""


def feature_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feature matrix positions to column names, for labelling model inputs and feature importances."""
    names = feature_names(encoding.fit_levels(load_history(spark, data_dir), ENCODED))
    return features.write_mapping(
        spark, names, f"{new_scratch_path(spark, 'features')}/feature_mapping.txt"
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with customer RFM, segment (from unscaled RFM), risk label and transaction-level features."""
    enriched_df = features.enrich(
        spark,
        location(data_dir, "raw_transactions"),
        new_scratch_path(spark, "enrich"),
        SNAPSHOT,
    )
    return enriched_df.select(*ENRICHED_COLUMNS)


def enrich_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the new batch using the saved snapshot date and segments fitted on the history."""
    scratch_dir = new_scratch_path(spark, "enrich")
    enrichment_path = f"{scratch_dir}/{features.ENRICHMENT}"
    write_text(
        spark,
        enrichment_path,
        Enrichment.fit(load_history(spark, data_dir), SNAPSHOT).to_json(),
    )
    enriched_df = features.enrich_delivery(
        spark, location(data_dir, "new_transactions"), enrichment_path, scratch_dir
    )
    return enriched_df.select(*ENRICHED_COLUMNS)
