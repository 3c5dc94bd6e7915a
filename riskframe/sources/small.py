"""Transfer small results, such as fitted state, between Spark and the Python driver with a size check."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooLargeError(ValueError):
    """Raised when a result, such as a model or vocabulary, exceeds its size limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of `df`. Raise `TooLargeError` rather than truncate if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"Expected at most {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
