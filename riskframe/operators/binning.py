"""Exact decile binning and per-bin comparison of two distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    least,
    lit,
    log,
    percentile_approx,
    posexplode_outer,
    when,
)

from riskframe.execution import limit_sketch_partitions
from riskframe.functions.numbers import snap_to_zero
from riskframe.operators.quantiles import NAME, X, unpivot_measures
from riskframe.operators.skew import with_running_totals
from riskframe.sources.small import collect_at_most
from riskframe.sources.storage import checkpoint

BINS = 10
BIN_NO = "bin_no"
MISSING_BIN = -1
# Additive smoothing for the count of every non-empty bin, so that no share is 0.
SMOOTHING = 0.5

_SKETCH_ACCURACY = 1_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def compute_decile_edges(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, list[float]]:
    """Return each measure's distinct decile edges, at ranks ceil(j * n / 10), j = 1..9, of its n non-null values.

    A quantile sketch brackets each rank within its guaranteed error. A second scan counts all values,
    but shuffles and ranks only the roughly 5% that fall inside the brackets.
    """
    deciles, x = range(1, BINS), col(X)
    long_df = unpivot_measures(df, measures)
    quantiles = [
        decile / BINS + margin
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
        for decile in deciles
    ]
    bracket_bounds = percentile_approx(X, quantiles, _SKETCH_ACCURACY).alias("edges")
    brackets_df = limit_sketch_partitions(long_df).groupBy(NAME).agg(bracket_bounds)

    brackets_below = sum(
        (x > col("edges")[len(deciles) + index]).cast("int")
        for index in range(len(deciles))
    )
    bracketed_df = long_df.join(broadcast(brackets_df), NAME).withColumn(
        "passed", brackets_below
    )
    is_in_bracket = (col("passed") < len(deciles)) & (x >= col("edges")[col("passed")])
    grouped = bracketed_df.groupBy(
        NAME, "passed", when(is_in_bracket, x).alias("inside")
    )
    counts_df = checkpoint(grouped.agg(F.count("*").alias("rows"), F.min(X).alias(X)))

    def count_edges_up_to(rank: Column) -> Column:
        return least(
            call_function("div", BINS * rank, col("rows_in_all")), lit(len(deciles))
        )

    cumulative_count = col("rows_so_far")
    ranked_df = with_running_totals(counts_df, [NAME], [x], ["rows"])
    edges_df = ranked_df.filter(
        count_edges_up_to(cumulative_count)
        > count_edges_up_to(cumulative_count - col("rows"))
    )
    edge_rows = sorted(
        collect_at_most(edges_df.select(NAME, X), len(measures) * len(deciles), "cuts")
    )
    return {
        name: [edge for measure_name, edge in edge_rows if measure_name == name]
        for name in measures
    }


def bin_no(value: Column, bin_edges: Sequence[float]) -> Column:
    """Return the bin index: the number of `bin_edges` strictly below `value`, or `MISSING_BIN` if it is null."""
    bin_expr = when(value.isNull(), MISSING_BIN)
    for index, edge in enumerate(bin_edges):
        bin_expr = bin_expr.when(value <= edge, index)
    return bin_expr.otherwise(len(bin_edges))


def compute_bin_counts(
    df: DataFrame,
    measures: Mapping[str, Column],
    bin_edges: Mapping[str, Sequence[float]],
    groups: Mapping[str, Column],
) -> DataFrame:
    """Compute `<group>_count` and smoothed `<group>_share` per measure and non-empty bin for two `groups` of `df`.

    `log_ratio` is log(first share / second share). `divergence` is the sum of
    (first share - second share) * `log_ratio` over the measure's bins.
    """
    aliases = {name: f"x{index}" for index, name in enumerate(measures)}
    columns = {aliases[name]: measure for name, measure in measures.items()} | dict(
        groups
    )
    values_df = df.select(*(column.alias(name) for name, column in columns.items()))
    bins = array(
        *(bin_no(col(alias), bin_edges[name]) for name, alias in aliases.items())
    )
    long_df = values_df.withColumn("bins", bins).select(
        *groups, posexplode_outer("bins").alias("place", BIN_NO)
    )
    counts_df = long_df.groupBy("place", BIN_NO).agg(
        *(count_if(group).alias(f"{group}_count") for group in groups)
    )

    measure_window = Window.partitionBy("place")
    smoothed_counts = {
        f"{group}_share": col(f"{group}_count") + SMOOTHING for group in groups
    }
    first_share, second_share = map(col, smoothed_counts)
    return (
        counts_df.withColumns(
            {
                name: count / F.sum(count).over(measure_window)
                for name, count in smoothed_counts.items()
            }
        )
        .withColumn("log_ratio", snap_to_zero(log(first_share / second_share)))
        .withColumn(
            "divergence",
            snap_to_zero(
                F.sum((first_share - second_share) * col("log_ratio")).over(
                    measure_window
                )
            ),
        )
        .select(lit(list(measures))[col("place")].alias(NAME), "*")
        .drop("place")
    )
