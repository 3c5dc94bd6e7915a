"""Customer segmentation and the proxy risk label derived from it.

The data has no observed defaults, so the least engaged segment is used as a proxy: the one with the
highest recency, with ties broken by lowest frequency and then lowest monetary value.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from riskframe.columns import (
    CLUSTER,
    CUSTOMER,
    FRAUD,
    LABEL,
    RFM,
    ROW_NO,
    quoted_col,
    require_columns,
)
from riskframe.execution import cached, run_concurrently
from riskframe.functions.times import time_literal
from riskframe.operators import kmeans, rfm
from riskframe.operators.distributions import plane_grids
from riskframe.operators.encoding import fit_scaler_stats
from riskframe.operators.kmeans import Point
from riskframe.operators.skew import join_skewed
from riskframe.sources.small import collect_at_most, create_small_df
from riskframe.sources.storage import checkpoint

MAX_SEGMENTS = 1_000
UNSEGMENTED = -1
GRID_BINS = 30

_CENTRE_COLUMNS = [f"centre_{measure}" for measure in RFM]
_SCALE_COLUMNS = [f"scale_{measure}" for measure in RFM]
_MEAN_COLUMNS = [f"mean_{measure}" for measure in RFM]


class Segment(NamedTuple):
    """A cluster centroid in original RFM units, with the divisors used to scale each measure."""

    cluster_id: int
    centre: Point
    scale: Point


def _risk_sort_key(point: Point) -> tuple[float, float, float]:
    recency, frequency, monetary = point
    return -recency, frequency, monetary


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


@contextmanager
def _cached_feature_space(
    customers: DataFrame, standardise: bool = True
) -> Iterator[kmeans.FeatureSpace]:
    with cached(kmeans.select_complete_points(customers, CUSTOMER, RFM)) as points:
        stddevs = [
            stats.deviation or 1.0 for stats in fit_scaler_stats(points, RFM).values()
        ]
        # Without standardisation, a shared divisor preserves the clusters and keeps MLlib's tolerance meaningful.
        yield kmeans.FeatureSpace(
            points, RFM, stddevs if standardise else [math.hypot(*stddevs)] * len(RFM)
        )


@dataclass(frozen=True)
class Segmentation:
    """Fitted segments and the high-risk cluster id. Distance ties resolve to the first segment listed."""

    segments: Sequence[Segment]
    risky_cluster: int | None

    @classmethod
    def fit(
        cls, customers: DataFrame, k: int = 3, seed: int = 42, standardise: bool = True
    ) -> "Segmentation":
        """Fit k-means on customers with complete RFM measures. Ids are ordered by risk, with 0 the highest."""
        with _cached_feature_space(customers, standardise) as space:
            clusters = space.fit(k, seed)
        ranked_clusters = sorted(
            clusters, key=lambda cluster: _risk_sort_key(cluster.mean)
        )
        segments = [
            Segment(ranked_clusters.index(cluster), cluster.centre, space.scale)
            for cluster in clusters
        ]
        return cls(segments, 0 if segments else None)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Segmentation":
        """Load a table of `cluster_id`, `centre_*` and `scale_*`. The centroids determine the high-risk cluster."""
        require_columns(
            table, [CLUSTER, *_CENTRE_COLUMNS, *_SCALE_COLUMNS], "The segment table"
        )
        rows = collect_at_most(
            table.select(CLUSTER, array(*_CENTRE_COLUMNS), array(*_SCALE_COLUMNS)),
            MAX_SEGMENTS,
            "segments",
        )
        segments = sorted(Segment(*row) for row in rows)
        riskiest = min(
            segments, key=lambda segment: _risk_sort_key(segment.centre), default=None
        )
        return cls(segments, riskiest.cluster_id if riskiest else None)

    @classmethod
    def from_dict(cls, data: dict) -> "Segmentation":
        """Deserialise a segmentation from the output of `dataclasses.asdict`."""
        return cls(
            [Segment(*segment) for segment in data["segments"]], data["risky_cluster"]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the segments as a DataFrame with the schema that `from_table` expects."""
        rows = [
            (cluster_id, *centre, *scale) for cluster_id, centre, scale in self.segments
        ]
        return create_small_df(
            spark,
            rows,
            f"{CLUSTER} bigint, {_double_columns_ddl([*_CENTRE_COLUMNS, *_SCALE_COLUMNS])}",
        )

    def cluster(self) -> Column:
        """Return an expression for the nearest segment's id, or null if any RFM measure is null."""
        if not self.segments:
            return lit(None).cast("bigint")
        distances = [
            kmeans.squared_distance_sql(RFM, centre, scale)
            for _, centre, scale in self.segments
        ]
        cluster_ids = lit([segment.cluster_id for segment in self.segments]).cast(
            "array<bigint>"
        )
        is_complete = reduce(and_, (col(measure).isNotNull() for measure in RFM))
        return when(is_complete, get(cluster_ids, kmeans.nearest_index(distances)))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add `cluster_id` and `is_high_risk`. This is only a projection, so it supports streaming DataFrames."""
        is_high_risk = col(CLUSTER) == lit(self.risky_cluster)
        return customers.withColumn(CLUSTER, self.cluster()).withColumn(
            LABEL, is_high_risk.cast("int")
        )

    def refit(self, customers: DataFrame) -> DataFrame:
        """Return a new segment table with `customer_count`, warm-started from these centroids to keep ids stable."""
        with _cached_feature_space(customers) as space:
            clusters = (
                space.refine([segment.centre for segment in self.segments])
                if self.segments
                else []
            )
        rows = [
            (segment.cluster_id, cluster.size, *cluster.mean, *space.scale)
            for segment, cluster in zip(self.segments, clusters)
        ]
        schema = f"{CLUSTER} bigint, customer_count bigint, {_double_columns_ddl([*_CENTRE_COLUMNS, *_SCALE_COLUMNS])}"
        return create_small_df(customers.sparkSession, rows, schema)


def sweep_segment_counts(
    customers: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = 42
) -> DataFrame:
    """Return cluster statistics per k for an elbow chart, skipping any k that yields fewer than k clusters."""
    spark = customers.sparkSession
    with _cached_feature_space(customers) as space:
        fits = run_concurrently(spark, [partial(space.fit, k, seed) for k in k_values])
    rows = [
        (
            k,
            cluster_id,
            sum(other.size for other in clusters),
            cluster.size,
            *cluster.mean,
            cluster.squared_error,
        )
        for k, clusters in zip(k_values, fits)
        if len(clusters) == k
        for cluster_id, cluster in enumerate(
            sorted(clusters, key=lambda cluster: _risk_sort_key(cluster.mean))
        )
    ]
    counts_ddl = "total_customers bigint, customer_count bigint"
    return create_small_df(
        spark,
        rows,
        f"k int, {CLUSTER} int, {counts_ddl}, {_double_columns_ddl(_MEAN_COLUMNS)}, squared_error double",
    )


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM measures of each non-empty segment, ranked by descending risk."""
    recency, frequency, monetary = _MEAN_COLUMNS
    risk_window = Window.orderBy(desc(recency), frequency, monetary, CLUSTER)
    segment_stats_df = (
        segmented_df.groupBy(CLUSTER)
        .agg(
            count(CLUSTER).alias("customer_count"),
            *(avg(name).alias(alias) for name, alias in zip(RFM, _MEAN_COLUMNS)),
        )
        .filter(col("customer_count") > 0)
    )
    ranked_df = segment_stats_df.withColumn("risk_rank", row_number().over(risk_window))
    return ranked_df.withColumn(LABEL, (col("risk_rank") == 1).cast("int"))


def build_rfm_grid_report(
    segmented_df: DataFrame, profile_df: DataFrame, bins: int = GRID_BINS
) -> DataFrame:
    """Count customers by segment on a `bins` by `bins` grid for each pair of RFM measures.

    `profile_df` is the output of `profile_segments`. Every non-empty cell has one row per segment,
    with that segment's customer count in the cell and its overall size and means.
    """
    profile_cols = [
        CLUSTER,
        "risk_rank",
        LABEL,
        col("customer_count").alias("cluster_size"),
        *_MEAN_COLUMNS,
    ]
    segment_profiles = profile_df.agg(collect_list(struct(*profile_cols))).scalar()
    counts = map_from_entries(collect_list(struct(CLUSTER, "row_count"))).alias(
        "counts"
    )
    cell_keys = ["plane", "x_bin", "y_bin"]
    cells_df = (
        plane_grids(segmented_df, RFM, CLUSTER, bins)
        .groupBy(cell_keys)
        .agg(F.sum("row_count").alias("cell_total"), counts)
    )
    customer_count = coalesce(try_element_at("counts", col(CLUSTER)), lit(0)).alias(
        "customer_count"
    )
    exploded_df = cells_df.withColumn("segments", segment_profiles).select(
        "*", inline("segments")
    )
    return exploded_df.select(
        *cell_keys,
        "risk_rank",
        LABEL,
        "cell_total",
        customer_count,
        "cluster_size",
        *_MEAN_COLUMNS,
    )


def preview_high_risk_customers(segmented_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` high-risk customers by id for manual review."""
    return (
        segmented_df.filter(col(LABEL) == 1)
        .select(CUSTOMER, *RFM)
        .orderBy(CUSTOMER)
        .limit(limit)
    )


def join_customer_columns(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer columns onto `df`, replacing columns of the same name. No rows are dropped or duplicated."""
    customer_cols = [name for name in customers.columns if name != CUSTOMER]
    joined_df = join_skewed(df.drop(*customer_cols), customers, [CUSTOMER], ROW_NO)
    return joined_df.select(
        *(quoted_col(name) for name in df.columns if name not in customer_cols),
        *customer_cols,
    )


def audit_label_join(source_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return one row with the row counts before and after the label join, and the label distribution."""
    label, is_after = col(LABEL), col("is_after")
    before_df = source_df.select(lit(False).alias("is_after"))
    combined_df = labelled_df.select(lit(True).alias("is_after"), label).unionByName(
        before_df, allowMissingColumns=True
    )
    return combined_df.agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        count_if(is_after & label.isNull()).alias("missing_labels"),
        count_if(label == 0).alias("low_risk_rows"),
        count_if(label == 1).alias("high_risk_rows"),
        avg(label).alias("high_risk_share"),
    )


def fraud_by_segment(
    transactions: DataFrame, segmentation: Segmentation, snapshot_time: datetime
) -> DataFrame:
    """Aggregate volume, value and fraud per segment, rolling up customer totals to avoid a transaction-level join."""
    fraud = col(FRAUD)
    totals_df = rfm.aggregate_customer_totals(
        transactions,
        F.sum(fraud).alias("fraud_sum"),
        count(fraud).alias("fraud_known"),
        bool_or(fraud == 1).alias("has_fraud"),
    )
    segment_stats_df = (
        segmentation.assign(
            rfm.with_measures(totals_df, snapshot_time, rfm.FrequencyMode.IDS)
        )
        .groupBy(CLUSTER)
        .agg(
            F.sum("row_count").alias("transaction_count"),
            F.sum("value_sum").alias("total_value"),
            try_divide(F.sum("fraud_sum"), F.sum("fraud_known")).alias("fraud_rate"),
            count_if("has_fraud").alias("fraud_customers"),
        )
    )
    segments_df = segmentation.to_table(transactions.sparkSession).select(CLUSTER)
    report_df = segments_df.join(broadcast(segment_stats_df), CLUSTER, "left")
    return report_df.fillna(0, ["transaction_count", "total_value", "fraud_customers"])


def compute_segment_migration(
    history: DataFrame, delivery: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Count customers by their segments before and after `delivery`, each as of that snapshot's latest timestamp."""
    history_totals_df = rfm.aggregate_customer_totals(history).withColumn(
        "is_history", lit(True)
    )
    delivery_totals_df = rfm.aggregate_customer_totals(delivery).withColumn(
        "is_history", lit(False)
    )
    history_aliases = {name: f"earlier_{name}" for name in rfm.TOTALS_MERGE_FUNCTIONS}
    history_aggs = (
        F.max(when(col("is_history"), col(name))).alias(alias)
        for name, alias in history_aliases.items()
    )
    totals_df = checkpoint(
        rfm.combine_totals(
            history_totals_df.unionByName(delivery_totals_df), *history_aggs
        )
    )
    previous_time, latest_time = totals_df.agg(
        F.max(history_aliases[rfm.LAST_TIME]), F.max(rfm.LAST_TIME)
    ).first()

    cluster_id = coalesce(segmentation.cluster(), lit(UNSEGMENTED))
    return (
        rfm.with_measures(totals_df, latest_time, rfm.FrequencyMode.IDS)
        .select(
            cluster_id.alias("to_cluster"),
            *(col(alias).alias(name) for name, alias in history_aliases.items()),
        )
        .withColumns(
            rfm.measure_exprs(time_literal(previous_time), rfm.FrequencyMode.IDS)
        )
        .groupBy(cluster_id.alias("from_cluster"), "to_cluster")
        .agg(count("*").alias("customer_count"))
    )
