"""Exact stratified train/test splits, cross-validation folds and class weights.

`randomSplit` and `sampleBy` only approximate the requested fractions and depend on the partitioning, while
a window partitioned by class would run on just two tasks. Instead, a seeded hash of the key orders each
class pseudo-randomly, and hash histograms locate the split boundaries. Each row is then assigned by
comparison with a few constants, which is exact, reproducible and does not shuffle the rows.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskframe.columns import CUSTOMER, LABEL, ROW_NO, SPLIT, require_columns
from riskframe.functions.numbers import ratio_or_zero
from riskframe.operators.skew import join_skewed
from riskframe.sources.small import collect_at_most
from riskframe.sources.storage import checkpoint

CLASSES = (0, 1)
FOLD = "fold_no"
TRAIN, TEST = "train", "test"

_HASH_BITS = 60
_BITS_PER_PASS = 12
_MAX_KEYS_PER_BOUNDARY = 50_000

type ClassCounts = Mapping[int, int]


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    require_columns(df, [LABEL])
    return df.filter(col(LABEL).isin(*CLASSES))


def count_by_class(rows: DataFrame) -> dict[int, int]:
    """Count the rows in each class."""
    return dict(
        zip(
            CLASSES,
            rows.agg(*(count_if(col(LABEL) == label) for label in CLASSES)).first(),
        )
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Return each class's row count and share of the labelled rows. Both are 0 for an absent class."""
    class_stats = (
        struct(
            lit(label).alias(LABEL),
            count_if(col(LABEL) == label).alias("row_count"),
            ratio_or_zero(count_if(col(LABEL) == label), F.count("*")).alias("share"),
        )
        for label in CLASSES
    )
    return (
        filter_labelled_rows(df)
        .agg(array(*class_stats).alias("classes"))
        .select(inline("classes"))
    )


def balanced_weight(counts: ClassCounts) -> Column:
    """Return sample weights that average 1 and give each non-empty class the same total weight."""
    total_rows = sum(counts.values())
    num_classes = sum(1 for count in counts.values() if count)
    weights = [
        total_rows / (num_classes * counts[label]) if counts[label] else 0.0
        for label in CLASSES
    ]
    return get(lit(weights), col(LABEL).cast("int"))


def allocate_test_counts(counts: ClassCounts, test_share: float) -> dict[int, int]:
    """Allocate ceil(`test_share` * n) test rows to the classes by largest remainder. Ties go to class 0."""
    if not 0 <= test_share < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_share}"
        )
    total_rows = sum(counts.values())
    test_size = math.ceil(Fraction(str(test_share)) * total_rows)
    quotas = {
        label: Fraction(test_size * counts[label], total_rows or 1) for label in CLASSES
    }
    allocated = {label: math.floor(quota) for label, quota in quotas.items()}
    allocated[
        max(CLASSES, key=lambda label: quotas[label] - allocated[label])
    ] += test_size - sum(allocated.values())
    return allocated


def fold_counts(counts: ClassCounts, folds: int) -> list[dict[int, int]]:
    """Distribute class counts round-robin over `folds`, so per-class and total sizes differ by at most one."""
    offsets = dict(
        zip(CLASSES, accumulate((counts[label] for label in CLASSES), initial=0))
    )
    return [
        {
            label: len(range((fold - offsets[label]) % folds, counts[label], folds))
            for label in CLASSES
        }
        for fold in range(folds)
    ]


@dataclass(frozen=True)
class DatasetSplit:
    """Labelled `rows` with `split_name` and `fold_no` (training rows only), plus test and fold class counts."""

    rows: DataFrame
    test_counts: ClassCounts
    fold_counts: Sequence[ClassCounts]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == TEST)

    @property
    def train_rows(self) -> int:
        return sum(self.train_counts().values())

    @property
    def test_rows(self) -> int:
        return sum(self.test_counts.values())

    def train_counts(self, exclude_fold: int | None = None) -> dict[int, int]:
        """Return the training row count per class, optionally excluding one fold."""
        included_folds = [
            counts
            for fold, counts in enumerate(self.fold_counts)
            if fold != exclude_fold
        ]
        return {
            label: sum(counts[label] for counts in included_folds) for label in CLASSES
        }


def split_rows(
    df: DataFrame,
    test_share: float = 0.2,
    folds: int = 1,
    seed: int = 42,
    key: str = ROW_NO,
) -> DatasetSplit:
    """Hold out `test_share` of the labelled rows and split the rest into `folds`. `key` must be unique."""
    if folds < 1:
        raise ValueError(f"There must be at least one fold, not {folds}")
    labelled_df = filter_labelled_rows(df)
    require_columns(labelled_df, [key])

    def get_split_sizes(counts: ClassCounts) -> list[ClassCounts]:
        test_sizes = allocate_test_counts(counts, test_share)
        return [
            test_sizes,
            *fold_counts(
                {label: counts[label] - test_sizes[label] for label in CLASSES}, folds
            ),
        ]

    split_index, (test_counts, *train_counts) = _assign_stratified_splits(
        labelled_df, key, seed, get_split_sizes
    )
    split_columns = {
        SPLIT: when(split_index == 0, TEST).otherwise(TRAIN),
        FOLD: when(split_index > 0, split_index - 1),
    }
    return DatasetSplit(
        labelled_df.withColumns(split_columns), test_counts, train_counts
    )


def split_customers(
    df: DataFrame, test_share: float = 0.2, folds: int = 1, seed: int = 42
) -> DatasetSplit:
    """Split like `split_rows`, but keep each customer's rows together and stratify by their maximum label."""
    require_columns(df, [ROW_NO, CUSTOMER])
    labelled_df = filter_labelled_rows(df).filter(col(CUSTOMER).isNotNull())
    count_columns = {label: f"rows_of_{label}" for label in CLASSES}
    customers_df = labelled_df.groupBy(CUSTOMER).agg(
        *(
            count_if(col(LABEL) == label).alias(name)
            for label, name in count_columns.items()
        ),
        F.max(LABEL).alias(LABEL),
    )
    assignments_df = split_rows(
        checkpoint(customers_df), test_share, folds, seed, key=CUSTOMER
    ).rows

    counts = defaultdict(lambda: dict.fromkeys(CLASSES, 0))
    for fold, *sums in (
        assignments_df.groupBy(FOLD).sum(*count_columns.values()).collect()
    ):
        counts[fold] = dict(zip(CLASSES, sums))
    labelled_df = join_skewed(
        labelled_df, assignments_df.select(CUSTOMER, SPLIT, FOLD), [CUSTOMER], ROW_NO
    )
    return DatasetSplit(
        labelled_df, counts[None], [counts[fold] for fold in range(folds)]
    )


class _BoundarySearch(NamedTuple):
    """Search state for a split's last row: its 1-based `rank` among the `rows` whose hash starts with `prefix`."""

    label: int
    prefix: int
    rank: int
    rows: int


def _assign_stratified_splits(
    rows: DataFrame,
    key: str,
    seed: int,
    get_split_sizes: Callable[[ClassCounts], list[ClassCounts]],
) -> tuple[Column, list[ClassCounts]]:
    """Return each row's 0-based split index and the per-split class counts, exactly matching `get_split_sizes`."""
    label_col = col(LABEL).cast("int")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _HASH_BITS)

    def hash_prefix(bits: int) -> Column:
        return shiftright(row_hash, _HASH_BITS - bits)

    def filter_boundary_buckets(
        boundaries: Sequence[_BoundarySearch], bits: int
    ) -> DataFrame:
        return rows.filter(
            reduce(
                or_,
                (
                    (label_col == boundary.label)
                    & (hash_prefix(bits) == boundary.prefix)
                    for boundary in boundaries
                ),
            )
        )

    def compute_histogram(
        candidates_df: DataFrame, bits: int
    ) -> list[tuple[int, int, int]]:
        return sorted(
            candidates_df.groupBy(label_col, hash_prefix(bits)).count().collect()
        )

    # Each pass counts 4,096 hash buckets per boundary; two passes suffice for 800 billion rows.
    bits = _BITS_PER_PASS
    histogram = compute_histogram(rows, bits)
    counts = Counter()
    for label, _, count in histogram:
        counts[label] += count
    split_sizes = get_split_sizes(counts)
    end_ranks = {
        label: list(accumulate(sizes[label] for sizes in split_sizes[:-1]))
        for label in CLASSES
    }
    targets = sorted(
        {
            (label, end_rank)
            for label in CLASSES
            for end_rank in end_ranks[label]
            if end_rank > 0
        }
    )
    boundaries = [
        _narrow_boundary(_BoundarySearch(label, 0, end_rank, counts[label]), histogram)
        for label, end_rank in targets
    ]
    while bits < _HASH_BITS and any(
        boundary.rows > _MAX_KEYS_PER_BOUNDARY for boundary in boundaries
    ):
        histogram = compute_histogram(
            filter_boundary_buckets(boundaries, bits), bits + _BITS_PER_PASS
        )
        boundaries, bits = [
            _narrow_boundary(boundary, histogram) for boundary in boundaries
        ], bits + _BITS_PER_PASS

    bucket_rows = defaultdict(list)
    if boundaries:
        candidates_df = filter_boundary_buckets(boundaries, bits).select(
            label_col, hash_prefix(bits), row_hash, key
        )
        limit = len(boundaries) * _MAX_KEYS_PER_BOUNDARY
        for label, prefix, *sort_key in sorted(
            collect_at_most(candidates_df, limit, f"rows with one {key}")
        ):
            bucket_rows[label, prefix].append(sort_key)
    boundary_rows = {
        target: bucket_rows[boundary.label, boundary.prefix][boundary.rank - 1]
        for target, boundary in zip(targets, boundaries)
    }

    def is_after_boundary(label: int, end_rank: int) -> Column:
        if end_rank == 0:
            return lit(1)
        boundary_hash, boundary_key = boundary_rows[label, end_rank]
        return (
            (row_hash > boundary_hash)
            | ((row_hash == boundary_hash) & (col(key) > boundary_key))
        ).cast("int")

    negative_split, positive_split = (
        sum(
            (is_after_boundary(label, end_rank) for end_rank in end_ranks[label]),
            lit(0),
        )
        for label in CLASSES
    )
    return when(label_col == 0, negative_split).otherwise(positive_split), split_sizes


def _narrow_boundary(
    boundary: _BoundarySearch, histogram: Sequence[tuple[int, int, int]]
) -> _BoundarySearch:
    """Narrow the search to the hash sub-bucket that contains the target rank. `histogram` must be sorted."""
    rank = boundary.rank
    for label, prefix, count in histogram:
        if label == boundary.label and prefix >> _BITS_PER_PASS == boundary.prefix:
            if rank <= count:
                return _BoundarySearch(label, prefix, rank, count)
            rank -= count
    raise RuntimeError("The rows changed while they were being split")
