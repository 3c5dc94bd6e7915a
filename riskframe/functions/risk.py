"""Column expressions that convert model output to probabilities and class labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, exp, lit, zip_with

from riskframe.functions.numbers import finite_or_null

THRESHOLD = 0.5

_MIN_PROBABILITY = 1e-300
# A power of two, so scaling by it is exact; small enough that sums of products stay finite.
_OVERFLOW_SCALE = 2.0**-520


def log_odds(intercept: Column, terms: Sequence[tuple[Column, Column]]) -> Column:
    """Return `intercept` plus the sum of the (input, weight) products. Finite values never produce NaN."""
    return _sum_without_overflow(
        intercept,
        lambda initial, multiply: sum((multiply(*term) for term in terms), initial),
    )


def array_log_odds(intercept: Column, inputs: Column, weights: Column) -> Column:
    """Compute `log_odds` from array columns of inputs and weights."""
    return _sum_without_overflow(
        intercept,
        lambda initial, multiply: aggregate(
            zip_with(inputs, weights, multiply), initial, lambda acc, x: acc + x
        ),
    )


def _sum_without_overflow(
    intercept: Column, sum_products: Callable[[Column, Callable], Column]
) -> Column:
    """Compute the weighted sum, falling back to a smaller scale if large inputs overflow to +/- infinity."""
    unscaled_sum = sum_products(intercept, lambda x, weight: x * weight)
    scaled_sum = sum_products(
        lit(0.0), lambda x, weight: (x * _OVERFLOW_SCALE) * (weight * _OVERFLOW_SCALE)
    )
    return coalesce(
        finite_or_null(unscaled_sum),
        scaled_sum / _OVERFLOW_SCALE / _OVERFLOW_SCALE + intercept,
    )


def sigmoid(z: Column) -> Column:
    """Convert log-odds `z` to a probability, rounding values below `_MIN_PROBABILITY` to 0."""
    probability = 1 / (1 + exp(-z))
    return probability * (probability >= _MIN_PROBABILITY).cast("double")


def risk_class(probability: Column) -> Column:
    """Return the risk class for lending decisions. Exactly 0.5 is conservatively treated as high risk."""
    return (probability >= THRESHOLD).cast("int")


def predicted_class(probability: Column) -> Column:
    """Return the more likely class, for model evaluation. Exactly 0.5 predicts 0."""
    return (probability > THRESHOLD).cast("int")
