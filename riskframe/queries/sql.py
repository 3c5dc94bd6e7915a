"""DuckDB SQL fragments shared by the query constants. Relations are returned as parenthesised subqueries."""

from riskframe.queries.inputs import SNAPSHOT


def finite_or_null(expr: str) -> str:
    """Build SQL that casts `expr` to a double, or returns null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expr}) THEN ({expr})::DOUBLE END"


def number(expr: str) -> str:
    """Build SQL that parses the string `expr` as a finite number, or returns null if it is invalid."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def parse_time(expr: str) -> str:
    """Build SQL that parses `expr` as a timestamp, ignoring any UTC offset, or returns null if it is invalid."""
    pattern = r" *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND trim({expr}) NOT LIKE '0000%'
        THEN try_cast(regexp_replace(trim({expr}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""


def days_between(start: str, end: str) -> str:
    """Build SQL for the days elapsed from `start` to `end`, rounded down.

    Uses integer arithmetic because a double loses microsecond precision over long intervals.
    """
    elapsed_micros = f"(epoch_us({end}) - epoch_us({start}))"
    micros_per_day = 86_400_000_000
    return f"({elapsed_micros} // {micros_per_day} - ({elapsed_micros} % {micros_per_day} < 0)::INT)"


def cyclical(prefix: str = "") -> str:
    """Build SQL for the three cyclical time features of the timestamp column `t`."""
    return f"""sin(2 * pi() * hour(t) / 24) AS {prefix}hour_sin, cos(2 * pi() * hour(t) / 24) AS {prefix}hour_cos,
        sin(2 * pi() * (isodow(t) - 1) / 7) AS {prefix}weekday_sin"""


def clean_transactions(table_name: str) -> str:
    """Build a subquery that sets non-finite `value` and `amount` to null and adds the parsed timestamp `t`."""
    return f"""(SELECT * REPLACE ({finite_or_null("value")} AS value, {finite_or_null("amount")} AS amount),
        {parse_time("transactionstarttime")} AS t FROM {table_name})"""


def rfm(relation: str, snapshot: str | None = None, counted: str = "*") -> str:
    """Build a subquery that computes RFM measures per customer from cleaned transactions.

    `snapshot` defaults to the latest timestamp in `relation`.
    """
    snapshot = snapshot or f"(SELECT max(t) FROM {relation})"
    return f"""(SELECT customerid, {days_between("max(t)", snapshot)} AS recency, count({counted}) AS frequency,
        avg(value) AS monetary FROM {relation} WHERE customerid IS NOT NULL GROUP BY customerid)"""


def with_segments(customers: str) -> str:
    """Build a subquery that adds the nearest saved segment and its high-risk flag to `customers`."""
    return f"""(SELECT *, (cluster_id = (SELECT s.cluster_id FROM saved_segments s
        ORDER BY centre_recency DESC, centre_frequency, centre_monetary, s.cluster_id LIMIT 1))::INT AS is_high_risk
    FROM (SELECT *, CASE WHEN recency + monetary IS NOT NULL THEN (
        SELECT cluster_id FROM saved_segments
        ORDER BY pow((recency - centre_recency) / scale_recency, 2)
            + pow((frequency - centre_frequency) / scale_frequency, 2)
            + pow((monetary - centre_monetary) / scale_monetary, 2), cluster_id
        LIMIT 1) END AS cluster_id FROM {customers}))"""


def with_behavior_features(relation: str, position: str = "row_no") -> str:
    """Build a subquery that adds the three behavioural features to the cleaned transactions in `relation`."""
    return f"""(SELECT * EXCLUDE (gap, zscore, opens),
        if(customerid IS NULL, NULL, gap) AS days_since_last,
        if(customerid IS NULL, NULL, zscore) AS value_zscore,
        if(customerid IS NULL, NULL, sum(opens) OVER (PARTITION BY customerid ORDER BY t NULLS LAST, {position}))
            ::BIGINT AS category_change_count
    FROM (SELECT *, {days_between("lag(t) OVER ordered", "t")} AS gap,
            CASE WHEN min(value) OVER whole < max(value) OVER whole
                THEN (value - avg(value) OVER whole) / stddev_samp(value) OVER whole END AS zscore,
            CASE WHEN productcategory = lag(productcategory) OVER ordered THEN 0 ELSE 1 END AS opens
        FROM {relation}
        WINDOW whole AS (PARTITION BY customerid),
            ordered AS (PARTITION BY customerid ORDER BY t NULLS LAST, {position})))"""


PROBABILITY = """1 / (1 + exp(-(
    intercept + recency * weight_recency + frequency * weight_frequency + monetary * weight_monetary)))"""


def with_scores(relation: str) -> str:
    """Build a subquery that adds the production model's version, risk probability and class to RFM rows."""
    return f"""(SELECT r.*, model_version, {PROBABILITY} AS risk_probability,
        (risk_probability >= 0.5)::INT AS risk_class
    FROM {relation} r JOIN model_versions
        ON model_version = (SELECT max(model_version) FROM model_versions WHERE stage = 'Production'))"""


SNAPSHOT_TIME = f"TIMESTAMP '{SNAPSHOT}'"
HISTORY = clean_transactions("raw_transactions")
DELIVERY = clean_transactions("new_transactions")
ALL_TRANSACTIONS = f"""(SELECT *, 'history' AS origin FROM {HISTORY}
    UNION ALL SELECT *, 'batch' FROM {DELIVERY})"""
SNAPSHOT_RFM = rfm(HISTORY, SNAPSHOT_TIME, "transactionid")
SEGMENTED_CUSTOMERS = with_segments(SNAPSHOT_RFM)
MATRIX_RFM = """(SELECT id__customerid AS customerid,
    arg_min(num__recency, row_no) FILTER (isfinite(num__recency)) AS recency,
    arg_min(num__frequency, row_no) FILTER (isfinite(num__frequency)) AS frequency,
    arg_min(num__monetary, row_no) FILTER (isfinite(num__monetary)) AS monetary
FROM model_features WHERE id__customerid IS NOT NULL GROUP BY 1)"""

CLASSIFICATION_METRICS = """
    count(*) FILTER (is_high_risk = 1 AND score > 0.5) AS tp,
    count(*) FILTER (is_high_risk = 0 AND score > 0.5) AS fp,
    count(*) FILTER (is_high_risk = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (is_high_risk = 1 AND score <= 0.5) AS fn,
    coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

# ROC AUC via the Mann-Whitney U statistic. Requires the `midrank` column from `with_midranks`.
ROC_AUC = """(sum(midrank * is_high_risk) - sum(is_high_risk) * (sum(is_high_risk) + 1) / 2)
    / nullif(sum(is_high_risk) * sum(1 - is_high_risk), 0) AS roc_auc"""


def with_midranks(relation: str, partition_by: str = "NULL") -> str:
    """Build a subquery that ranks rows by `score` within each partition, assigning ties their average rank."""
    return f"""(SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS midrank FROM {relation})"""
