"""Fitted logistic regression models, scored with Spark column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from riskframe.columns import PROBABILITY
from riskframe.functions.risk import array_log_odds, log_odds, sigmoid
from riskframe.models.inputs import feature_values, fill_missing_with_zero
from riskframe.sources.small import create_small_df


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds of high risk as `intercept` plus the weighted sum of `features`."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def probability(self, values: Sequence[Column]) -> Column:
        """Return the probability of high risk, or null if any feature value is null."""
        terms = [
            (value, lit(weight))
            for value, weight in zip(values, self.weights, strict=True)
        ]
        return sigmoid(log_odds(lit(self.intercept), terms))

    def array_probability(self, values: Column) -> Column:
        """Return the probability of high risk for a feature array. The expression stays small for any feature count."""
        return sigmoid(
            array_log_odds(
                lit(self.intercept),
                values,
                lit(list(self.weights)).cast("array<double>"),
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `risk_probability` column. Missing values are imputed with 0, as in training."""
        values = array(*fill_missing_with_zero(feature_values(df, self.features))).cast(
            "array<double>"
        )
        return df.withColumn(PROBABILITY, values).withColumn(
            PROBABILITY, self.array_probability(col(PROBABILITY))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per feature and one for the intercept."""
        terms = [*zip(self.features, self.weights), ("intercept", self.intercept)]
        return create_small_df(spark, terms, "term string, coefficient double")
