"""Exploratory data analysis reports on raw transactions."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    AMOUNT,
    CATEGORY,
    CHANNEL,
    FRAUD,
    REQUIRED_COLUMNS,
    ROW_NO,
    require_columns,
)
from riskframe.execution import run_concurrently
from riskframe.operators import distributions, profiling, transactions
from riskframe.operators.quantiles import NAME
from riskframe.sources import storage
from riskframe.sources.tables import read_transactions, write_csv, write_parquet

CATEGORICAL_COLUMNS = (
    "currencycode",
    "countrycode",
    CATEGORY,
    CHANNEL,
    "pricingstrategy",
    FRAUD,
)
AMOUNT_BINS = 50


def _write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build independent tables concurrently and write each to `<folder>/<name>` as Parquet."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(tables[name](), f"{folder}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(write_table, name) for name in tables]),
        )
    )


def profile_transactions(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Profile every column and write the source tables for the distribution, correlation and outlier charts.

    Writes and returns `column_profile`, and writes `category_counts`, `correlation_matrix`,
    `amount_histogram`, `amount_density` and `amount_box_stats`.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    raw_df = read_transactions(spark, input_path).drop(ROW_NO)
    require_columns(raw_df, [AMOUNT, *CATEGORICAL_COLUMNS])

    def write_profile_and_charts() -> DataFrame:
        profile_df = storage.checkpoint(profiling.column_profile(raw_df))
        amount_kwargs = {"df": raw_df, "columns": [AMOUNT], "summary": profile_df}
        tables = {
            "column_profile": lambda: profile_df.drop("value_count"),
            "amount_histogram": lambda: distributions.histograms(
                **amount_kwargs, bins=AMOUNT_BINS
            ).drop(NAME),
            "amount_density": lambda: distributions.densities(
                **amount_kwargs, bins=AMOUNT_BINS
            ).drop(NAME),
            "amount_box_stats": lambda: distributions.box_stats(**amount_kwargs).drop(
                NAME
            ),
        }
        return _write_tables(spark, output_path, tables)["column_profile"]

    independent_tables = {
        "category_counts": lambda: profiling.level_counts(raw_df, CATEGORICAL_COLUMNS),
        "correlation_matrix": lambda: profiling.correlations(
            raw_df, profiling.numeric_columns(raw_df)
        ),
    }
    return run_concurrently(
        spark,
        [
            write_profile_and_charts,
            partial(_write_tables, spark, output_path, independent_tables),
        ],
    )[0]


def report_activity(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report overall volume, volume by hour of day, and each customer's transaction count, value and fraud rate.

    Writes `dataset_overview`, `hourly_volume` and `customers`. The last is also exported as CSV and returned.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    raw_df = read_transactions(spark, input_path)
    require_columns(raw_df, REQUIRED_COLUMNS)
    cleaned_df = transactions.clean(raw_df)
    tables = {
        "dataset_overview": lambda: transactions.compute_overview(cleaned_df),
        "hourly_volume": lambda: transactions.volume_by_hour_of_day(cleaned_df),
        "customers": lambda: transactions.aggregate_customer_activity(cleaned_df),
    }
    customers = _write_tables(spark, output_path, tables)["customers"]
    write_csv(customers, f"{output_path}/customers.csv")
    return customers
