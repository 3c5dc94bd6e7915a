"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from riskframe.operators.skew import MIN_HOT_ROWS_CONF_KEY
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving to expose any time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(MIN_HOT_ROWS_CONF_KEY, "2")
    yield
    spark.conf.unset(MIN_HOT_ROWS_CONF_KEY)


@pytest.fixture
def scans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> dict[str, list[str]]:
    """Record the pushed-down filters of each file scan in subsequent actions, keyed by path."""
    filters_by_path = {}

    def record_scans(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                    path = (
                        leaf.relation().location().rootPaths().head().toUri().getPath()
                    )
                    filters_by_path.setdefault(path, []).append(
                        leaf.metadata().apply("PushedFilters")
                    )
            return action(self, *args, **kwargs)

        return wrapper

    df_cls = type(spark.range(0))
    for cls, name in (
        (df_cls, "collect"),
        (df_cls, "count"),
        (df_cls, "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(cls, name, record_scans(getattr(cls, name)))
    return filters_by_path


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with missing values, ties, duplicates and malformed records, skewed towards one customer."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which all tables are empty except the training runs and saved models."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), row_limit=0)
