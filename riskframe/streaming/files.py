"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.execution import cached
from riskframe.sources import exports, storage
from riskframe.sources.numbering import with_split
from riskframe.sources.revisions import REVISION, RevisionTable
from riskframe.streaming import runner


def stream_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    packed: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file in a directory exactly once, quarantining invalid files and lines.

    If `packed`, the input is Parquet files containing CSV text. Appends to `transactions` and `quarantine`.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    if packed:
        stream_df, to_lines = (
            runner.read_parquet_stream(spark, input_path, exports.FILE_SCHEMA),
            exports.packed_lines,
        )
    else:
        text_df = (
            runner.file_stream_reader(spark)
            .format("text")
            .options(**exports.CSV_FOLDER_OPTIONS)
            .load(input_path)
        )
        stream_df, to_lines = with_split(text_df), exports.loose_lines

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_key = runner.delivery_name(batch_id)
        with cached(exports.parse(to_lines(batch_df))) as parsed:
            transactions = exports.select_accepted(parsed).drop("file_name")
            RevisionTable(spark, f"{output_path}/quarantine").commit(
                commit_key, exports.select_quarantined(parsed)
            )
            RevisionTable(spark, f"{output_path}/transactions").commit(
                commit_key, transactions
            )

    return runner.start_foreach_batch(stream_df, load_batch, output_path, interval)


def read_loaded(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the transactions ingested by `stream_exports`."""
    return RevisionTable(spark, f"{output_path}/transactions").read().drop(REVISION)


def read_quarantined(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the files and lines quarantined by `stream_exports`, with their rejection reasons."""
    return RevisionTable(spark, f"{output_path}/quarantine").read().drop(REVISION)
