"""Standard scaling and one-hot encoding, with fitted state that can be saved and reused.

MLlib's scaler uses the sample standard deviation and rejects nulls, and its encoder cannot distinguish a null
level from an unseen one. These versions work on plain columns and need only a projection to apply.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from riskframe.columns import HEADER_KEY, LEVELS_KEY, quoted_col
from riskframe.functions.numbers import finite_or_null, snap_to_zero, has_variation
from riskframe.operators.profiling import LEVEL, stack_levels
from riskframe.operators.quantiles import NAME, finite_columns
from riskframe.sources.small import collect_at_most

# Each level is a column of a dense matrix. Higher cardinality indicates an identifier, not a category.
MAX_LEVELS = 100_000
NULL_LEVEL_NAME = "nan"

type Levels = Sequence[str | None]


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation (1 if constant). Both are None if it has no values."""

    mean: float | None
    deviation: float | None

    def standardise(self, number: Column) -> Column:
        """Return the z-score of `number`, or null if `number` is not finite."""
        mean, stddev = (lit(moment).cast("double") for moment in self)
        return snap_to_zero((finite_or_null(number) - mean) / stddev)


def fit_scaler_stats(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, ScalerStats]:
    """Fit `ScalerStats` on the finite values of each column. `weight` optionally names a frequency weight column."""
    values = list(finite_columns(columns).values())
    if weight is None:
        moments = [(avg(x), stddev_pop(x)) for x in values]
    else:
        means = [
            lit(mean).cast("double")
            for mean in df.agg(*(_weighted_mean(x, weight) for x in values)).first()
        ]
        moments = [
            (mean, sqrt(_weighted_mean(F.pow(x - mean, 2), weight)))
            for x, mean in zip(values, means)
        ]
    stats_exprs = (
        when(has_variation(x) & (stddev > 0), array(mean, stddev)).otherwise(
            array(F.min(x), when(count(x) > 0, 1.0))
        )
        for x, (mean, stddev) in zip(values, moments)
    )
    return {
        name: ScalerStats(*stats)
        for name, stats in zip(columns, df.agg(*stats_exprs).first())
    }


def _weighted_mean(x: Column, weight: str) -> Column:
    return try_divide(F.sum(x * col(weight)), F.sum(when(x.isNotNull(), col(weight))))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, Levels]:
    """Return the distinct levels of each column, sorted by code point, with null last if present."""
    rows = collect_at_most(
        stack_levels(df, columns).distinct(), MAX_LEVELS, "category levels"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[LEVEL] is None, row[LEVEL] or ""))
    return {
        name: [row[LEVEL] for row in sorted_rows if row[NAME] == name]
        for name in columns
    }


def one_hot(input_col: str, levels: Levels, output_col: str) -> Column:
    """One-hot encode `input_col` as an array with a 0 or 1 per level. Unseen values encode as all zeros.

    The levels are stored in the column metadata so the elements can be named later. They are not
    separate columns because levels can differ only by case, while column names are case-insensitive.
    """
    value = quoted_col(input_col).cast("string")
    non_null_levels = [level for level in levels if level is not None]
    null_position = len(levels) if None in levels else 0
    position = coalesce(
        array_position(lit(non_null_levels).cast("array<string>"), value).cast("int"),
        lit(null_position),
    )
    zeros = array_repeat(lit(0), len(levels))
    encoded = concat(
        F.slice(zeros, 1, position - 1),
        array(lit(1)),
        F.slice(zeros, 1, len(levels) - position),
    )
    return (
        when(position > 0, encoded)
        .otherwise(zeros)
        .alias(output_col, metadata={LEVELS_KEY: format_level_names(levels)})
    )


def format_level_names(levels: Levels) -> list[str]:
    """Format levels for use in feature names, replacing null with `NULL_LEVEL_NAME`."""
    return [NULL_LEVEL_NAME if level is None else level for level in levels]


def expand_field(field: StructField) -> list[tuple[str, Column]]:
    """Return a (name, value) pair per element of a one-hot column, or a single pair for any other column."""
    column = quoted_col(field.name)
    if LEVELS_KEY not in field.metadata:
        return [(field.metadata.get(HEADER_KEY, field.name), column)]
    return [
        (f"{field.name}_{level}", column[index])
        for index, level in enumerate(field.metadata[LEVELS_KEY])
    ]


def expand_one_hot_columns(feature_df: DataFrame) -> DataFrame:
    """Flatten one-hot arrays into one column per level, as required for CSV output."""
    return feature_df.select(
        *(
            value.alias(name)
            for field in feature_df.schema
            for name, value in expand_field(field)
        )
    )
