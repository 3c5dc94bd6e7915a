"""Execution tuning that preserves query semantics: partitioning, caching, filter placement and concurrency."""

import gc
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
)

from riskframe.sources.storage import get_file_size

MAX_BROADCAST_BYTES = 64 * 2**20
_HASH_ENTRY_BYTES = 48

# Task launch overhead is roughly the cost of simple processing on this many rows.
_TASK_COST_IN_ROWS = 4_000
# Lower this to increase fit parallelism on a large cluster. Like the seed, it affects MLlib's random sampling.
ROWS_PER_FIT_TASK_SETTING = "spark.riskframe.rowsPerFitTask"
_DEFAULT_ROWS_PER_FIT_TASK = 2_000_000
_MIN_ROWS_PER_TALLY_TASK = 100_000
_MAX_ROWS_PER_TALLY_TASK = 1_000_000
_MAX_FITS_AT_ONCE = 32
_BYTES_PER_SCAN_TASK = 128 * 2**20
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_LARGEST_COMPILED_METHOD = 8_000


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int, work_per_row: int = 1
) -> DataFrame:
    """Repartition and sort `df` for an iterative fit, based only on its unique `key` and its size.

    MLlib seeds its random sampling per partition. Deterministic partitioning and row order make
    a fit independent of the input file layout and the cluster size, and let a lost partition be
    recomputed exactly. Each pass has a per-row and a per-task cost, so the partition count grows with
    the square root of the work until partitions reach their row limit.
    """
    return df.repartition(
        _get_fit_partition_count(df.sparkSession, row_count, work_per_row), key
    ).sortWithinPartitions(key)


def _get_fit_partition_count(
    spark: SparkSession, row_count: int, work_per_row: int = 1
) -> int:
    balanced_count = math.isqrt(row_count * work_per_row // _TASK_COST_IN_ROWS)
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_FIT_TASK_SETTING, str(_DEFAULT_ROWS_PER_FIT_TASK))
    )
    return max(1, balanced_count, math.ceil(row_count / max_rows_per_task))


def get_histogram_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a histogram pass: low for small tables, otherwise a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TALLY_TASK))
    return max(1, min(waves * cores, math.ceil(row_count / _MIN_ROWS_PER_TALLY_TASK)))


def get_max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Return the number of model fits to run concurrently.

    Small fits are mostly idle between jobs, so it takes many to saturate the cores. A large fit
    saturates them on its own, and each additional one would only cache another copy of the data.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        _MAX_FITS_AT_ONCE,
        math.ceil(3 * cores / get_histogram_partition_count(spark, row_count)),
    )


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly persist `df` and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    df.persist(level)
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def compiled_code_only(spark: SparkSession) -> Iterator[None]:
    """Prevent whole-stage codegen from fusing wide projections into a method too large to JIT-compile.

    The JVM interprets such methods, which is several times slower. A user-configured limit is left unchanged.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, _LARGEST_COMPILED_METHOD)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark's ContextCleaner removes unreferenced shuffle files.

    The cleaner only detects them after a driver GC, which an idle driver may not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of `df`, since a single task has to merge one sketch per partition."""
    return df.coalesce(4 * get_parallelism(df.sparkSession))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` if its input files are too few and too small to use every core."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < cores
        and len(files) * get_file_size(spark, files[0]) <= cores * _BYTES_PER_SCAN_TASK
    )
    return df.repartition(cores, key) if is_small else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. This runs a full scan, so checkpoint it first."""
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` without predicate pushdown, for conditions on columns that are expensive to compute.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so a parser
    or a model would be re-evaluated for each reference. A generator is not pushed down.
    """
    match_array = array_repeat(lit(True), condition.cast("int"))
    temp_column = f"kept_{uuid.uuid4().hex}"
    return df.withColumn(temp_column, explode(match_array)).drop(temp_column)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
