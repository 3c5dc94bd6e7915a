"""Column expressions for parsing numbers and guarding against NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, try_divide, when

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z"

_NOISE = 1e-9


def finite_or_null(number: Column) -> Column:
    """Cast `number` to double, returning null if it is NaN or infinite. Spark orders NaN above infinity."""
    number = number.cast("double")
    return when(F.abs(number) < math.inf, number)


def snap_to_zero(number: Column) -> Column:
    """Round floating-point noise, such as the 1e-16 from sin(pi), to exactly 0."""
    return when(F.abs(number) <= _NOISE, 0.0).otherwise(number)


def has_variation(number: Column) -> Column:
    """Return an aggregate expression that is true if the values are not all equal.

    Standard deviation is unreliable for this: merging partial aggregates can leave it slightly above 0.
    """
    return F.min(number) < F.max(number)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_number(text: Column) -> Column:
    """Check whether `text` is a plain decimal number, with optional exponent and padding."""
    return text.rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, or return null. A plain cast would also accept `30d` and `NaN`."""
    return when(is_number(text), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse `text` as an integer of `data_type`, or return null if it is invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def add_implied_zeros(text: Column) -> Column:
    """Add the zero omitted before or after a decimal point: `.5` becomes `0.5`, and `5.` becomes `5.0`."""
    return regexp_replace(text, r"(?<![0-9])(?=\.[0-9])|(?<=[0-9]\.)(?![0-9])", "0")
