"""Resolve a model's features from a DataFrame.

Models reference features by name. An element of a one-hot array has the name it would have as a separate
column, so a model works with either form of the feature matrix, regardless of column order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from riskframe.columns import (
    CUSTOMER,
    LABEL,
    MATRIX_CUSTOMER,
    ROW_NO,
    SPLIT,
    MissingColumnsError,
)
from riskframe.functions.numbers import finite_or_null
from riskframe.operators.encoding import expand_field
from riskframe.operators.sampling import FOLD, filter_labelled_rows

_NON_FEATURE_COLUMNS = (ROW_NO, CUSTOMER, MATRIX_CUSTOMER, LABEL, SPLIT, FOLD)


def _get_columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Return the expanded columns by name. Duplicate names (e.g. from the category "nan" and null) get a `_` suffix."""
    columns_by_name = {}
    for field in df.schema:
        for name, column in expand_field(field):
            while name in columns_by_name:
                name += "_"
            columns_by_name[name] = column
    return columns_by_name


def feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the feature names in column order, omitting `exclude` and the key, label, split and fold columns."""
    return [
        name
        for name in _get_columns_by_name(df)
        if name not in (*_NON_FEATURE_COLUMNS, *exclude)
    ]


def feature_values(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return each of `features` as a double column, with null for missing or non-finite values."""
    columns_by_name = _get_columns_by_name(df)
    missing_features = [name for name in features if name not in columns_by_name]
    if missing_features:
        raise MissingColumnsError(
            f"The model needs features that the input lacks: {', '.join(missing_features)}"
        )
    return [finite_or_null(columns_by_name[name]) for name in features]


def fill_missing_with_zero(values: Sequence[Column]) -> list[Column]:
    """Impute nulls with 0, which is the mean of a standardized feature."""
    return [coalesce(value, lit(0.0)) for value in values]


def build_training_frame(df: DataFrame) -> DataFrame:
    """Return each labelled row with a numeric label, a zero-filled feature array and the number of imputed values."""
    labelled_df = filter_labelled_rows(df)
    values = feature_values(labelled_df, feature_columns(labelled_df))
    return labelled_df.select(
        ROW_NO,
        col(LABEL).cast("double").alias("label"),
        array(*fill_missing_with_zero(values)).alias("features"),
        sum((value.isNull().cast("int") for value in values), lit(0)).alias(
            "missing_count"
        ),
    )
