"""Each query with a SQL constant matches that reference SQL on typical, edge-case and empty datasets."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from riskframe.operators.skew import MIN_HOT_ROWS_CONF_KEY
from riskframe.queries import catalog
from tests.comparing import assert_matches_sql

QUERIES = {
    name: (query, statement)
    for name, query in catalog.QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one dataset concurrently, since each uses only one core."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }

    def compare(name: str) -> None:
        query, expected_sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), expected_sql, data_dir)

    # Lower the hot-key threshold so the edge-case data also exercises the skew handling used for large tables.
    if request.param == "awkward_data":
        spark.conf.set(MIN_HOT_ROWS_CONF_KEY, "2")
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, name)
            for name in QUERIES
            if name in selected_names
        }
    spark.conf.unset(MIN_HOT_ROWS_CONF_KEY)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
