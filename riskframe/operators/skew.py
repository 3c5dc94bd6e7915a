"""Skew-resistant windows and joins for data where one group holds a large share of the rows.

A window partitioned by customer sends a customer's entire history to one task, and adaptive query
execution (AQE) cannot split it. AQE also does not split a skewed join whose other side is an
aggregate. This module range-partitions each hot group into *slices*: contiguous row ranges, each a
fraction of a shuffle partition. Work is partitioned by (group, slice); other groups have one slice.

Slice boundaries are sampled, but they only affect where a row is processed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    rand,
    reverse,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from riskframe.execution import get_parallelism
from riskframe.sources.small import collect_at_most
from riskframe.sources.storage import stage

SLICE = "_slice"

# Below this size, processing a group in one task is faster than slicing it, whatever its share of the table.
MIN_HOT_ROWS_CONF_KEY = "spark.riskframe.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 40_000
# A global window has no other source of parallelism, so its slicing threshold is much lower.
_MAX_ROWS_IN_GLOBAL_WINDOW = 5_000

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 32
_CUT_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the hot groups of a table.

    `cuts` holds the boundaries as JSON, sorted by group hash and then `order`. `owners` holds the group
    hash of each boundary. Both are literals in the query plan, so task retries use the same boundaries.
    """

    groups: Sequence[str]
    order: Sequence[Column]
    cuts: Sequence[str] = ()
    owners: Sequence[int] = ()
    hot_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column],
        group_sizes_df: DataFrame | None = None,
        stage_cols: Sequence[str] = (),
    ) -> "Slicing":
        """Detect hot groups in `df` and split them by `order_cols`, which should uniquely order their rows.

        Given a materialised `group_sizes_df` with each group's `row_count`, `df` is only scanned if a group
        is large. To reuse those groups' rows, also pass `stage_cols`, including every column referenced by
        `group_cols` and `order_cols`. The rows are staged as `hot_rows` and boundaries are sampled from them.
        """
        spark = df.sparkSession
        unsliced = cls(group_cols, order_cols)
        if group_sizes_df is None:
            row_count = max_group_size = df.count()
        else:
            row_count, max_group_size = (
                group_sizes_df.agg(F.sum("row_count"), F.max("row_count"))
                .fillna(0)
                .first()
            )
        min_hot_rows = int(
            spark.conf.get(MIN_HOT_ROWS_CONF_KEY, str(_DEFAULT_MIN_HOT_ROWS))
        )
        if not group_cols:
            min_hot_rows = min(min_hot_rows, _MAX_ROWS_IN_GLOBAL_WINDOW)
        if max_group_size <= min_hot_rows:
            return unsliced
        rows_per_slice = (
            row_count
            // min(_SLICES_PER_PARTITION * get_parallelism(spark), _MAX_SLICES)
            + 1
        )
        if stage_cols:
            # Each of these groups fills at least one slice, so the slice count bounds the collect.
            hot_groups_df = group_sizes_df.filter(
                col("row_count") >= max(min_hot_rows, rows_per_slice)
            ).select(unsliced._owner())
            hot_hashes = [group_hash for (group_hash,) in hot_groups_df.collect()]
            if not hot_hashes:
                return unsliced
            df = stage(
                df.filter(unsliced._owner().isin(hot_hashes)).select(
                    *dict.fromkeys(stage_cols)
                )
            )
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        group_window = Window.partitionBy("position.owner")
        boundaries_df = (
            # Unlike `sample`, a filter is pushed down to the scan, ahead of any parsing.
            df.filter(rand(seed=0) < stride / rows_per_slice)
            .select(unsliced._position().alias("position"))
            .withColumns(
                {
                    "place": row_number().over(group_window.orderBy("position")),
                    "size": count("*").over(group_window),
                }
            )
            .filter(
                (col("place") % stride == 0)
                & (col("size") >= min_hot_rows * stride / rows_per_slice)
            )
            .select(
                "position.owner",
                "place",
                to_json("position", _CUT_FORMAT_OPTIONS).alias("cut"),
            )
        )
        rows = sorted(collect_at_most(boundaries_df, 2 * _MAX_SLICES, "slices"))
        return cls(
            group_cols,
            order_cols,
            [row.cut for row in rows],
            [row.owner for row in rows],
            df if stage_cols else None,
        )

    def is_hot(self) -> Column:
        """Return a predicate for rows whose group has more than one slice."""
        return self._owner().isin(sorted(set(self.owners)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing within a group sorted by `order`."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        df = df.withColumns(
            {"_position": self._position(), SLICE: when(self.is_hot(), 0)}
        )
        boundaries_schema = ArrayType(df.schema["_position"].dataType)

        def is_at_or_above(step: int, index: Column) -> Column:
            boundaries_json = lit("[" + ",".join(self.cuts[step - 1 :: 2 * step]) + "]")
            return get(
                from_json(boundaries_json, boundaries_schema, _CUT_FORMAT_OPTIONS),
                index,
            ) <= col("_position")

        sliced_df = bisect(df, SLICE, len(self.cuts), is_at_or_above)
        return sliced_df.withColumn(SLICE, coalesce(SLICE, lit(0))).drop("_position")

    def window(self) -> WindowSpec:
        """Return an ordered window over the rows of each slice."""
        partition_keys = (
            [*self.groups, SLICE] if self.cuts or not self.groups else self.groups
        )
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return an ordered window over the slices of each group, for tables with one row per slice."""
        return Window.partitionBy(self._owner(), *self.groups).orderBy(SLICE)

    def join_groups(
        self, sliced_df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table with one row per group, replicating each hot group's row across its slices."""
        # Align the join key types, since equal values of different types hash differently.
        lookup_df = lookup_df.withColumns(
            {key: col(key).cast(sliced_df.schema[key].dataType) for key in self.groups}
        )
        if not self.cuts:
            return sliced_df.join(lookup_df, list(self.groups), how)
        group_hashes = from_json(lit(str(list(self.owners))), "array<bigint>")
        first_slice = array_position(group_hashes, self._owner()) - 1
        last_slice = (
            len(self.owners) + 1 - array_position(reverse(group_hashes), self._owner())
        )
        slice_ids = when(
            self.is_hot(), sequence(first_slice.cast("int"), last_slice.cast("int"))
        ).otherwise(array(lit(0)))
        return sliced_df.join(
            lookup_df.withColumn(SLICE, explode(slice_ids)), [*self.groups, SLICE], how
        )

    def join_hot_slices(self, sliced_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per slice of each hot group.

        The lookup table has at most two rows per boundary regardless of data size, so it is safe to broadcast.
        """
        key_aliases = {name: f"_hot_{name}" for name in (*self.groups, SLICE)}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        return sliced_df.join(
            broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_condition, "left"
        ).drop(*key_aliases.values())

    def _owner(self) -> Column:
        return xxhash64(lit(0), *self.groups)

    def _position(self) -> Column:
        sort_fields = (column.alias(f"part{i}") for i, column in enumerate(self.order))
        return struct(self._owner().alias("owner"), *sort_fields)


def bisect(
    df: DataFrame,
    output_col: str,
    boundary_count: int,
    is_at_or_above: Callable[[int, Column], Column],
) -> DataFrame:
    """Binary search sorted boundaries and store the number at or below each row in `output_col`.

    `output_col` must be initialised to 0, or to null for rows to skip. `is_at_or_above(step, index)` compares
    the row with the boundary at 0-based position `(2 * index + 1) * step - 1` and is null past the last one.
    Each iteration is a plain projection, so the search stays within whole-stage codegen.
    """
    index = col(output_col)
    for power in reversed(range(boundary_count.bit_length())):
        df = df.withColumn(
            output_col,
            2 * index + when(is_at_or_above(2**power, index), 1).otherwise(0),
        )
    return df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    split_col: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` many-to-one with `lookup_df`, splitting hot keys (including null) by ranges of `split_col`."""
    slicing = Slicing.of(df, join_keys, [col(split_col)])
    return slicing.join_groups(slicing.assign(df), lookup_df, how).drop(SLICE)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add running and overall totals of `value_cols` within each group, ordered by `order_cols`.

    `<column>_so_far` is the running total including the current row, and `<column>_in_all` is the
    group total. `df` is evaluated several times, so checkpoint it if it is expensive to compute.
    """
    slicing = Slicing.of(df, group_cols, order_cols)
    sliced_df = slicing.assign(df)
    partition_start = Window.unboundedPreceding
    partition_end = Window.unboundedFollowing

    def sum_over(name: str, window: WindowSpec, frame_end: int) -> Column:
        return F.sum(name).over(window.rowsBetween(partition_start, frame_end))

    frames = {
        f"{name}_{suffix}": (name, frame_end)
        for name in value_cols
        for suffix, frame_end in (
            ("so_far", Window.currentRow),
            ("in_all", partition_end),
        )
    }
    partial_sums_df = sliced_df.withColumns(
        {
            alias: sum_over(name, slicing.window(), frame_end)
            for alias, (name, frame_end) in frames.items()
        }
    )
    if not slicing.cuts:
        return partial_sums_df.drop(SLICE)

    slice_totals_df = (
        sliced_df.filter(slicing.is_hot())
        .groupBy(*group_cols, SLICE)
        .agg(*(F.sum(c).alias(c) for c in value_cols))
    )
    offsets = (
        (sum_over(name, slicing.across_slices(), frame_end) - col(name)).alias(alias)
        for alias, (name, frame_end) in frames.items()
    )
    return (
        slicing.join_hot_slices(
            partial_sums_df,
            slice_totals_df.select(
                *group_cols, SLICE, struct(*offsets).alias("_others")
            ),
        )
        .withColumns(
            {
                alias: col(alias) + coalesce(col("_others")[alias], lit(0))
                for alias in frames
            }
        )
        .drop("_others", SLICE)
    )
