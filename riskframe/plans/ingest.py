"""Ingestion jobs that load CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import REQUIRED_COLUMNS, ROW_NO, require_columns
from riskframe.execution import compiled_code_only, run_concurrently
from riskframe.operators.transactions import clean
from riskframe.sources import exports, storage
from riskframe.sources.numbering import with_row_numbers
from riskframe.sources.tables import read_transactions, write_parquet


def load_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    time_format: str | None = None,
    strict_times: bool = False,
) -> DataFrame:
    """Load a plain CSV file, or a directory of files with the same header, into a typed table, keeping every record.

    Writes and returns `transactions`, with a 0-based `row_no` ordered by file name and position in the file.
    Timestamps must be ISO 8601 or match `time_format`, a Spark datetime pattern such as "dd/MM/yyyy HH:mm".
    Invalid timestamps become null, or fail the job with `strict_times`. Malformed quoting and extra fields
    also fail the job.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    with compiled_code_only(spark):
        raw_df = read_transactions(spark, input_path, time_format, strict_times)
    require_columns(raw_df, REQUIRED_COLUMNS)
    return write_parquet(clean(raw_df), f"{output_path}/transactions")


def load_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    packed: bool = False,
    strict_times: bool = False,
) -> DataFrame:
    """Load CSV files, each with its own header, into one typed table and quarantine invalid records.

    The input is a directory of CSV files or, if `packed`, a Parquet table of their contents. Writes and
    returns `transactions`, and writes `quarantine`. `row_no` is ordered by file path (file id if `packed`),
    then line number. With `strict_times`, an invalid timestamp fails the job before any output is overwritten.
    """
    storage.require_disjoint_paths(spark, input_path, output_path)
    parsed_df = storage.stage(
        exports.parse(exports.read_lines(spark, input_path, packed), strict_times)
    )

    def write_transactions() -> DataFrame:
        accepted_df = with_row_numbers(
            exports.select_accepted(parsed_df),
            ROW_NO,
            ["file_id" if packed else "file_name"],
            "line_no",
        )
        return write_parquet(
            accepted_df.drop("file_name"), f"{output_path}/transactions"
        )

    def write_quarantine() -> DataFrame:
        return write_parquet(
            exports.select_quarantined(parsed_df), f"{output_path}/quarantine"
        )

    return run_concurrently(spark, [write_transactions, write_quarantine])[0]
