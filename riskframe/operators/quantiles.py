"""Exact quartiles computed without shuffling all of a column's values to a single task.

Spark's `percentile` buffers every distinct value of a group in one task. This module instead counts the
values, ranks them with distributed running totals, and looks up the target ranks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    rand,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from riskframe.columns import quoted_col
from riskframe.execution import limit_sketch_partitions
from riskframe.functions.numbers import finite_or_null, has_variation
from riskframe.operators.skew import with_running_totals
from riskframe.sources.small import collect_at_most, create_small_df
from riskframe.sources.storage import checkpoint

NAME = "column_name"
X = "x"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate size of the sample used to bracket the quartiles. The sample never affects the result.
_SAMPLE_ROWS = 500_000
_GRID_STEPS = 500
_STANDARD_ERRORS = 6


def finite_columns(names: Sequence[str]) -> dict[str, Column]:
    """Build a `measures` mapping from column names, replacing non-finite values with null."""
    return {name: finite_or_null(quoted_col(name)) for name in names}


def unpivot_measures(
    df: DataFrame, measures: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `measures` into one row (`id_columns`..., `NAME`, `X`) per non-null value."""
    pairs = (
        struct(lit(name).alias(NAME), measure.alias(X))
        for name, measure in measures.items()
    )
    stacked = array(*pairs).cast(f"array<struct<{NAME}: string, {X}: double>>")
    return df.select(*id_columns, inline(stacked)).filter(col(X).isNotNull())


def quantile_probabilities(steps: int) -> Column:
    """Return the array literal [1/steps, 2/steps, ..., (steps - 1)/steps]."""
    return expr(f"array({', '.join(f'{step / steps}D' for step in range(1, steps))})")


def compute_quartiles(
    values_df: DataFrame,
    group_columns: Sequence[str],
    weight: str | None = None,
    lump_by: Sequence[Column] = (),
) -> DataFrame:
    """Compute linearly interpolated quartiles of `X` per group, with `weight` as an optional frequency weight.

    Values with the same `lump_by` keys are counted as one bucket and not ranked individually. The keys
    must preserve value order. A quartile that falls in a bucket with several distinct values is null.
    """
    x, bucket_min = col(X), col("lowest")
    frequency = F.sum(weight) if weight else count("*")
    buckets_df = values_df.groupBy(*group_columns, *(lump_by or [x])).agg(
        frequency.alias("copies"),
        F.min(x).alias("lowest"),
        has_variation(x).alias("is_mixed"),
    )
    ranked_df = with_running_totals(
        checkpoint(buckets_df), group_columns, [bucket_min], ["copies"]
    )

    def value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            col("copies_so_far") - col("copies"), col("copies_so_far") - 1
        )
        return F.min(when(contains_rank & ~col("is_mixed"), bucket_min))

    def quantile(probability: float) -> Column:
        rank = probability * (col("copies_in_all") - 1)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + F.min(rank - floor(rank)) * (upper - lower)

    return ranked_df.groupBy(*group_columns).agg(
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items())
    )


def describe(
    df: DataFrame,
    measures: Mapping[str, Column | None],
    also: Callable[[str], Sequence[Column]] = lambda name: (),
) -> DataFrame:
    """Compute each measure's count, mean, sample standard deviation, min, max and exact quartiles in two scans.

    The first scan computes the moments, the extra aggregates that `also` returns for the measure's name,
    and a sample that brackets each quartile (Floyd and Rivest, 1975). The second counts every value but
    ranks only those inside the brackets, falling back to ranking all values if a bracket misses its quartile.
    A measure that is None has no values and gets only the aggregates from `also`.
    """

    def build_summary_struct(name: str, x: Column) -> Column:
        sampled = when(col("_is_sampled"), x)
        return struct(
            lit(name).alias(NAME),
            *also(name),
            count(x).alias("value_count"),
            avg(x).alias("mean"),
            when(has_variation(x), stddev_samp(x)).when(count(x) > 1, 0.0).alias("std"),
            F.min(x).alias("minimum"),
            F.max(x).alias("maximum"),
            count(sampled).alias("sample_size"),
            percentile_approx(sampled, quantile_probabilities(_GRID_STEPS)).alias(
                "grid"
            ),
        )

    aliases = {name: f"_measure{index}" for index, name in enumerate(measures)}
    double_columns = {
        aliases[name]: lit(x).cast("double") for name, x in measures.items()
    }
    is_sampled = rand(seed=0) * df.count() < _SAMPLE_ROWS
    measures_df = df.withColumns({"_is_sampled": is_sampled} | double_columns)
    summary_structs = array(
        *(build_summary_struct(name, col(alias)) for name, alias in aliases.items())
    )
    summary_df = measures_df.agg(summary_structs.alias("looks")).select(inline("looks"))
    stat_columns = summary_df.drop("maximum", "sample_size", "grid").columns
    summary_df = checkpoint(
        summary_df.select(*stat_columns, "maximum", *_quartile_bracket_exprs())
    )

    # `summary_df` and `quartiles_df` have one row per measure, so they are safe to broadcast.
    values_df = unpivot_measures(
        df, {name: x for name, x in measures.items() if x is not None}
    )
    bracketed_df = compute_quartiles(
        values_df.join(broadcast(summary_df), NAME),
        [NAME],
        lump_by=_bracket_grouping_keys(),
    )
    rows = collect_at_most(bracketed_df, len(measures), "measures")
    needs_fallback = any(row[name] is None for row in rows for name in QUARTILES)
    quartiles_df = (
        compute_quartiles(values_df, [NAME])
        if needs_fallback
        else create_small_df(df.sparkSession, rows, bracketed_df.schema)
    )
    return summary_df.join(broadcast(quartiles_df), NAME, "left").select(
        *stat_columns, *QUARTILES, "maximum"
    )


def _quartile_bracket_exprs() -> list[Column]:
    """Estimate conservative lower and upper bounds per quartile. Bounds beyond the sample grid are infinite."""
    margin = try_divide(lit(_STANDARD_ERRORS * 0.5), sqrt("sample_size"))

    def grid_value_at(step: Column, default: float) -> Column:
        return coalesce(get("grid", step.cast("int") - 1), lit(default))

    return [
        bound
        for name, probability in QUARTILES.items()
        for bound in (
            grid_value_at(floor((probability - margin) * _GRID_STEPS), -math.inf).alias(
                f"{name}_from"
            ),
            grid_value_at(ceil((probability + margin) * _GRID_STEPS), math.inf).alias(
                f"{name}_to"
            ),
        )
    ]


def _bracket_grouping_keys() -> list[Column]:
    x = col(X)
    is_in_bracket = reduce(
        or_, (x.between(col(f"{name}_from"), col(f"{name}_to")) for name in QUARTILES)
    )
    brackets_below = sum((x > col(f"{name}_to")).cast("int") for name in QUARTILES)
    return [
        brackets_below.alias("brackets_below"),
        when(is_in_bracket, x).alias("inside"),
    ]


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quartiles in one scan, each within `rank_error` (a fraction of the rows) of its true rank."""
    estimates = percentile_approx(X, list(QUARTILES.values()), int(1 / rank_error) + 1)
    return (
        unpivot_measures(limit_sketch_partitions(df), finite_columns(columns), by)
        .groupBy(*by, NAME)
        .agg(
            count("*").alias("value_count"),
            F.min(X).alias("minimum"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(X).alias("maximum"),
        )
    )
