"""Helpers for loading query input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.segments import Segmentation
from riskframe.operators.transactions import clean
from riskframe.sources.tables import read_parquet

# The reporting date, which is also the snapshot date of the saved segmentation.
SNAPSHOT = datetime(2018, 11, 16)


def location(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory without cleaning it."""
    return read_parquet(spark, location(data_dir, table_name))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the transaction history."""
    return clean(table(spark, data_dir, "raw_transactions"))


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the new batch of transactions."""
    return clean(table(spark, data_dir, "new_transactions"))


def load_saved_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """Load the segmentation saved as of `SNAPSHOT`."""
    return Segmentation.from_table(table(spark, data_dir, "saved_segments"))
