"""Shared streaming helpers for file sources, triggers and exactly-once batch processing.

Each job stores its checkpoint under its output directory to keep the two in sync. Without an
`interval`, it processes the available files and stops; with one, such as "30 seconds", it keeps
running.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from riskframe.columns import RAW_TYPES, ROW_NO
from riskframe.execution import cached
from riskframe.sources import storage

RAW_TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ({ROW_NO: "bigint"} | RAW_TYPES).items()
)

# Limits the batch size so that a large backlog does not become a single all-or-nothing batch.
FILES_PER_BATCH_SETTING = "spark.riskframe.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 10_000


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits the number of files per batch."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH))
    return spark.readStream.option("maxFilesPerTrigger", max_files)


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    storage.require_input(spark, path)
    if storage.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream_reader(spark).schema(schema).parquet(path)


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query from the checkpoint under `output_path`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each batch and its ID. A restart may replay the last batch."""

    def process_cached(batch_df: DataFrame, batch_id: int) -> None:
        # Caching consumes the whole batch, which stateful operators require even if `process_batch` skips it.
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_cached),
        output_path,
        interval,
    )


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the config of `spark` and `num_partitions` state partitions. `spark` is unchanged.

    A query takes its state partition count from `spark.sql.shuffle.partitions` at startup, and commits
    one file per partition in every batch, regardless of state size.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # `getOrCreate` can leave SparkContext configs in a session, and these cannot be set at session level.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def delivery_name(batch_id: int) -> str:
    """Return the idempotency key that a table uses to detect a replayed batch."""
    return f"batch {batch_id}"
