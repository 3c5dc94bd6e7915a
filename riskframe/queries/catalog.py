"""Registry for looking up and running the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import (
    evaluation,
    features,
    ingest,
    profiling,
    scoring,
    segments,
    streams,
    training,
)
from riskframe.sources import storage
from riskframe.sources.tables import write_parquet

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        profiling,
        features,
        segments,
        training,
        evaluation,
        scoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


class UnknownQueryError(LookupError):
    """Raised when no query is registered under the given name."""


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str
) -> DataFrame:
    """Run a predefined query against a directory of tables. Writes and returns a table called `name`."""
    if name not in QUERIES:
        raise UnknownQueryError(f"There is no query called {name}")
    storage.require_disjoint_paths(spark, data_path, output_path)
    return write_parquet(QUERIES[name](spark, data_path), f"{output_path}/{name}")


def format_query_list() -> str:
    """Return a text listing of each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
