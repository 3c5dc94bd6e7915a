"""Column expressions for words, arrays and spans. All are subquadratic in the text length."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def index_range(length: Column) -> Column:
    """Return an array of the integers from 0 to `length` (exclusive)."""
    return F.slice(sequence(lit(0), length), 1, length)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array copies it, so this makes log2(n) passes with a doubling stride instead (Hillis-Steele).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda xs: aggregate(index_range(F.length(F.bin(size(xs)))), xs, scan_step),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (`start`, `end`) structs into sorted, disjoint spans."""

    def merge_sorted(ordered: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            ordered, lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(ordered, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge_sorted(ordered, max_ends),
        ),
    )
