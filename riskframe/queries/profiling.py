"""Data profiling queries: overviews, distributions and correlations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.columns import (
    AMOUNT,
    CATEGORY,
    CUSTOMER,
    FRAUD,
    LABEL,
    RAW_TYPES,
    RFM,
    ROW_NO,
    TRANSACTION,
    VALUE,
)
from riskframe.operators import (
    distributions,
    features,
    profiling,
    quantiles,
    rfm,
    transactions,
)
from riskframe.operators.behavior import GAP, ZSCORE
from riskframe.operators.quantiles import NAME
from riskframe.plans import reports
from riskframe.plans.reports import AMOUNT_BINS, CATEGORICAL_COLUMNS
from riskframe.queries import sql
from riskframe.queries.inputs import (
    SNAPSHOT,
    load_delivery,
    load_history,
    location,
    load_saved_segmentation,
    table,
)
from riskframe.sources.storage import checkpoint, new_scratch_path

RFM_BINS = 30
NUMERIC_COLUMNS = (VALUE, AMOUNT, FRAUD, "countrycode", "pricingstrategy")
ENGINEERED_COLUMNS = (*RFM, GAP, ZSCORE)

_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
_SUMMARY = f"avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, {_QUARTILES}, max(x) AS maximum"
_FENCES = "q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high"
_AMOUNTS = "(SELECT *, 'amount' AS measure_name, amount AS x FROM raw_transactions WHERE isfinite(amount))"
_MEASURES = f"(FROM {sql.MATRIX_RFM} UNPIVOT INCLUDE NULLS (x FOR measure_name IN (recency, frequency, monetary)))"


def _correlations_sql(rows: str, columns: Sequence[str]) -> str:
    pair_selects = (
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM source WHERE isfinite({a}) AND isfinite({b})"""
        for a, b in product(columns, repeat=2)
    )
    return (
        f"WITH source AS MATERIALIZED (FROM {rows}) {' UNION ALL '.join(pair_selects)}"
    )


def _histograms_sql(relation: str, bins: int, count_alias: str) -> str:
    return f"""WITH spans AS (SELECT measure_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi FROM {relation} WHERE x IS NOT NULL GROUP BY 1),
    binned AS (SELECT measure_name, x, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) AS bin_no
        FROM {relation} JOIN spans USING (measure_name))
    SELECT measure_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / {bins} AS lower_edge,
        lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge, count(x) AS {count_alias}
    FROM (SELECT *, unnest(range({bins})) AS bin_no FROM spans) LEFT JOIN binned USING (measure_name, bin_no)
    GROUP BY ALL"""


def _densities_sql(relation: str, bins: int) -> str:
    return f"""WITH spans AS (SELECT measure_name, count(x) AS n, min(x) AS lo, max(x) AS hi,
        stddev_samp(x) * pow(n, -0.2) AS h FROM {relation} GROUP BY 1 HAVING lo < hi),
    points AS (SELECT *, lo + point_no * (hi - lo) / 199 AS p
        FROM (SELECT *, unnest(range(200)) AS point_no FROM spans)),
    curve AS (SELECT measure_name, point_no, p, n, lo, hi,
            avg(exp(-pow((p - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
        FROM points JOIN {relation} USING (measure_name) GROUP BY ALL)
    SELECT measure_name, point_no::INT AS point_no, p AS x, if(d < 1e-30, 0, d) AS density,
        density * n * (hi - lo) / {bins} AS expected_count FROM curve"""


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_transactions")


def _load_matrix_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        rfm.extract_rfm_from_matrix(table(spark, data_dir, "model_features"))
    )


def _column_profile_sql(name: str, data_type: str) -> str:
    is_string = data_type == "string"
    missing_expr = f"{name} IS NULL" if is_string else f"coalesce(isnan({name}), true)"
    return f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) FILTER (NOT gap) AS present,
        count(*) FILTER (gap) AS missing, {_SUMMARY}
    FROM (SELECT {missing_expr} AS gap, {"NULL::DOUBLE" if is_string else sql.finite_or_null(name)} AS x FROM raw_transactions)"""


PROFILE_TRANSACTIONS_SQL = " UNION ALL ".join(
    _column_profile_sql(*column) for column in RAW_TYPES.items()
)


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploration report's profile of each raw column, also writing its chart tables."""
    return reports.profile_transactions(
        spark,
        location(data_dir, "raw_transactions"),
        new_scratch_path(spark, "profile"),
    )


CUSTOMER_ACTIVITY_REPORT_SQL = f"""SELECT customerid, count(*) AS transaction_count,
    coalesce(sum(value), 0) AS total_value, avg(value) AS mean_value, avg(fraudresult) AS fraud_rate
FROM {sql.HISTORY} WHERE customerid IS NOT NULL GROUP BY 1"""


def customer_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transaction count, total and mean value, and fraud rate per customer."""
    return reports.report_activity(
        spark,
        location(data_dir, "raw_transactions"),
        new_scratch_path(spark, "activity"),
    )


ORDERED_PREVIEW_SQL = f"""SELECT
    (row_number() OVER (ORDER BY customerid NULLS LAST, t NULLS LAST, row_no))::INT AS place,
    row_no, customerid, transactionid, t AS start_time, value FROM {sql.HISTORY} QUALIFY place <= 5"""


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions, ordered by customer and timestamp."""
    return transactions.preview(load_history(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""SELECT count(*) AS transaction_count, count(DISTINCT customerid) AS customer_count,
    min(t) AS first_time, max(t) AS last_time, avg(fraudresult) AS fraud_rate FROM {sql.HISTORY}"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history in one row: transaction count, customer count, time range and fraud rate."""
    return transactions.compute_overview(load_history(spark, data_dir))


HOURLY_VOLUME_SQL = f"""SELECT hour(t)::INT AS hour_of_day, count(*) AS transaction_count
FROM {sql.HISTORY} WHERE t IS NOT NULL GROUP BY 1"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day."""
    return transactions.volume_by_hour_of_day(load_history(spark, data_dir))


START_TIME_STATISTICS_SQL = f"""SELECT count(t) AS present, count(*) - count(t) AS missing, min(t) AS earliest,
    max(t) AS latest, avg(x) AS mean_seconds, quantile_cont(x, 0.25) AS q1_seconds,
    quantile_cont(x, 0.5) AS median_seconds, quantile_cont(x, 0.75) AS q3_seconds
FROM (SELECT t, epoch_us(t) / 1e6 AS x FROM {sql.HISTORY})"""


def start_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and exact quartiles of the transaction timestamps."""
    return transactions.compute_time_statistics(load_history(spark, data_dir))


MISSING_VALUES_SQL = """SELECT column_name, missing, missing / (SELECT count(*) FROM labelled_features) AS missing_share
FROM (UNPIVOT (
    SELECT count_if(COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')::BIGINT
    FROM labelled_features) ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the training matrix, omitting columns with none."""
    return profiling.missing_values(table(spark, data_dir, "labelled_features"))


def _levels_sql(table_name: str, columns: Sequence[str]) -> str:
    selects = (
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS level FROM {table_name} WHERE {c} IS NOT NULL"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


CATEGORY_COUNTS_SQL = f"""SELECT *, count(*) AS row_count
FROM {_levels_sql("raw_transactions", CATEGORICAL_COLUMNS)} GROUP BY ALL"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per level of each categorical column."""
    return profiling.level_counts(
        _read_raw_transactions(spark, data_dir), CATEGORICAL_COLUMNS
    )


CATEGORY_DRIFT_SQL = f"""SELECT column_name, level, count(*) FILTER (is_old) AS history_count,
    count(*) FILTER (NOT is_old) AS batch_count,
    history_count / nullif(sum(history_count) OVER (PARTITION BY column_name), 0) AS history_share,
    batch_count / nullif(sum(batch_count) OVER (PARTITION BY column_name), 0) AS batch_share,
    history_count = 0 AS is_unseen
FROM (SELECT *, true AS is_old FROM {_levels_sql("raw_transactions", features.ENCODED)}
    UNION ALL SELECT *, false FROM {_levels_sql("new_transactions", features.ENCODED)})
GROUP BY column_name, level"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category proportions in the history and the new batch, flagging levels unseen by the encoder."""
    return profiling.level_drift(
        load_history(spark, data_dir), load_delivery(spark, data_dir), features.ENCODED
    )


CORRELATION_MATRIX_SQL = _correlations_sql("raw_transactions", NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric columns of the raw transactions."""
    return profiling.correlations(
        _read_raw_transactions(spark, data_dir), NUMERIC_COLUMNS
    )


FEATURE_CORRELATIONS_SQL = _correlations_sql(
    f"{sql.with_behavior_features(sql.HISTORY)} JOIN {sql.SNAPSHOT_RFM} USING (customerid)",
    ENGINEERED_COLUMNS,
)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction-level correlations between the RFM and behavioural features."""
    customer_transactions = load_history(spark, data_dir).filter(
        col(CUSTOMER).isNotNull()
    )
    return profiling.correlations(
        features.with_unscaled_features(customer_transactions, SNAPSHOT),
        ENGINEERED_COLUMNS,
    )


AMOUNT_HISTOGRAM_SQL = f"SELECT * EXCLUDE (measure_name) FROM ({_histograms_sql(_AMOUNTS, AMOUNT_BINS, 'row_count')})"


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with 50 equal-width bins."""
    return distributions.histograms(
        _read_raw_transactions(spark, data_dir), [AMOUNT], AMOUNT_BINS
    ).drop(NAME)


AMOUNT_DENSITY_SQL = (
    f"SELECT * EXCLUDE (measure_name) FROM ({_densities_sql(_AMOUNTS, AMOUNT_BINS)})"
)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the amounts to overlay on `amount_histogram`."""
    return distributions.densities(
        _read_raw_transactions(spark, data_dir), [AMOUNT], AMOUNT_BINS
    ).drop(NAME)


_AMOUNT_BOX = (
    f"(SELECT 'amount' AS measure_name, {_QUARTILES}, {_FENCES} FROM {_AMOUNTS})"
)
AMOUNT_BOX_STATS_SQL = f"""SELECT count(x) AS value_count, q1, median, q3,
    min(x) FILTER (x >= low) AS lower_whisker, max(x) FILTER (x <= high) AS upper_whisker,
    count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
FROM {_AMOUNT_BOX} LEFT JOIN {_AMOUNTS} USING (measure_name) GROUP BY q1, median, q3"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for the amounts: quartiles, whiskers and outlier counts."""
    return distributions.box_stats(
        _read_raw_transactions(spark, data_dir), [AMOUNT]
    ).drop(NAME)


AMOUNT_OUTLIERS_SQL = f"""SELECT row_no, transactionid, customerid, amount, if(x < low, 'low', 'high') AS side
FROM {_AMOUNT_BOX} JOIN {_AMOUNTS} USING (measure_name) WHERE x < low OR x > high"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is more than 1.5 IQR below Q1 or above Q3."""
    return distributions.outliers(
        _read_raw_transactions(spark, data_dir), AMOUNT
    ).select(ROW_NO, TRANSACTION, CUSTOMER, AMOUNT, "side")


RFM_SUMMARY_STATISTICS_SQL = f"""SELECT measure_name, count(x) AS customer_count, {_SUMMARY}
FROM (SELECT unnest({list(RFM)}) AS measure_name) LEFT JOIN {_MEASURES} USING (measure_name) GROUP BY 1"""


def rfm_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each RFM measure across the customers in the feature matrix."""
    summary = quantiles.describe(
        _load_matrix_rfm(spark, data_dir), quantiles.finite_columns(RFM)
    )
    return summary.withColumnsRenamed(
        {NAME: "measure_name", "value_count": "customer_count"}
    )


RFM_HISTOGRAMS_SQL = _histograms_sql(_MEASURES, RFM_BINS, "customer_count")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each RFM measure across the customers in the feature matrix."""
    histograms = distributions.histograms(
        _load_matrix_rfm(spark, data_dir), RFM, RFM_BINS
    )
    return histograms.withColumnsRenamed(
        {NAME: "measure_name", "row_count": "customer_count"}
    )


RFM_DENSITIES_SQL = _densities_sql(_MEASURES, RFM_BINS)


def rfm_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gaussian kernel density of each RFM measure across customers to overlay on `rfm_histograms`."""
    densities = distributions.densities(
        _load_matrix_rfm(spark, data_dir), RFM, RFM_BINS
    )
    return densities.withColumnRenamed(NAME, "measure_name")


RFM_BOX_STATS_BY_RISK_SQL = f"""WITH measures AS (
    FROM (SELECT is_high_risk, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency, monetary
        FROM raw_transactions JOIN {sql.SEGMENTED_CUSTOMERS} USING (customerid) WHERE is_high_risk IS NOT NULL)
    UNPIVOT (x FOR measure_name IN (recency, frequency, monetary))),
boxes AS (SELECT is_high_risk, measure_name, {_QUARTILES}, {_FENCES} FROM measures GROUP BY 1, 2)
SELECT is_high_risk, measure_name, count(*) AS row_count, q1, median, q3,
    min(x) FILTER (x >= low) AS lower_whisker, max(x) FILTER (x <= high) AS upper_whisker,
    count(*) FILTER (x < low OR x > high) AS outlier_count
FROM boxes JOIN measures USING (is_high_risk, measure_name) GROUP BY is_high_risk, measure_name, q1, median, q3"""


def rfm_box_stats_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each RFM measure by risk label, weighted by transaction count."""
    totals = checkpoint(rfm.aggregate_customer_totals(load_history(spark, data_dir)))
    customers = load_saved_segmentation(spark, data_dir).assign(
        rfm.with_measures(totals, SNAPSHOT, rfm.FrequencyMode.IDS)
    )
    return (
        distributions.box_stats(customers, RFM, by=[LABEL], weight="row_count")
        .withColumn("outlier_count", col("low_outliers") + col("high_outliers"))
        .drop("low_outliers", "high_outliers")
        .withColumnsRenamed({NAME: "measure_name", "value_count": "row_count"})
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value and amount quartiles per product category in one scan, with at most 0.1% rank error."""
    categorised = _read_raw_transactions(spark, data_dir).filter(
        col(CATEGORY).isNotNull()
    )
    return quantiles.approximate_quartiles(categorised, [VALUE, AMOUNT], by=[CATEGORY])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per day, per month and overall."""
    return transactions.estimate_active_customers(load_history(spark, data_dir))
