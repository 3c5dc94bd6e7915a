"""Parse branch CSV exports, where each file has its own header.

A batch is either a directory of *loose* files or a *packed* table of (`file_id`, `file_name`, `content`).
Headers are validated once per file, then lines are parsed and cast within their partitions. Loose files are
read line by line, regardless of size. For packed input, only the lines of large files are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)

from riskframe.columns import REQUIRED_COLUMNS, TIME, TRANSACTION_TYPES, require_columns
from riskframe.execution import broadcast_if_small, filter_without_pushdown
from riskframe.functions import csv_text
from riskframe.functions.times import parse_time
from riskframe.sources import numbering, storage

FILE_SCHEMA = "file_id bigint, file_name string, content string"
CSV_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]",
    "recursiveFileLookup": True,
    "lineSep": "\n",
}

# Packed files above this size are repartitioned into blocks of lines and parsed in parallel.
LARGE_FILE_BYTES = 2**20
_LINES_PER_BLOCK = 2_000


def read_lines(spark: SparkSession, path: str, packed: bool) -> DataFrame:
    """Read a batch's lines from a Parquet table if `packed`, otherwise from the CSV files under `path`."""
    storage.require_input(spark, path)
    if not packed:
        return loose_lines(
            numbering.with_split(
                spark.read.format("text").options(**CSV_FOLDER_OPTIONS).load(path)
            )
        )
    files = spark.read.parquet(path)
    require_columns(files, ["file_id", "file_name", "content"], path)
    return packed_lines(files)


def _with_headers(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, raw `header` fields, normalised column `names` and header validation result."""
    first_line = col("lines")[0]
    names = col("names")
    fields = when(first_line != "", csv_text.split_fields(first_line))
    missing_columns = array_except(lit(list(REQUIRED_COLUMNS)), names)
    status = (
        when(size(names) == 0, "no_header")
        .when(size(array_distinct(names)) < size(names), "colliding_columns")
        .when(size(missing_columns) > 0, "absent_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("lines", csv_text.split_lines(col("content")))
        .withColumn("header", transform(coalesce(fields, array()), csv_text.unquote))
        .withColumn("names", transform("header", csv_text.normalize_name))
        .withColumns(
            {"absent_columns": array_join(missing_columns, ","), "status": status}
        )
    )


def _header_metadata_exprs() -> dict[str, Column]:
    positions = {
        f"{name}_place": array_position("names", name).cast("int") - 1
        for name in TRANSACTION_TYPES
    }
    return {"width": size("names"), **positions}


def packed_lines(files: DataFrame) -> DataFrame:
    """Explode packed files into one row per line, including headers, with `fields` and any error in `fault`.

    For a rejected file, the header row holds the full file content in `rejected_text`.
    """
    is_rejected_header = (col("status") != "ok") & (col("line_index") == 0)

    def explode_lines(df: DataFrame) -> DataFrame:
        return (
            _with_headers(df)
            .withColumns(_header_metadata_exprs())
            .select("*", posexplode_outer("lines").alias("line_index", "line"))
            .withColumn("rejected_text", when(is_rejected_header, col("content")))
            .drop("content", "lines", "header")
        )

    is_large = octet_length("content") > LARGE_FILE_BYTES
    block = floor(col("line_index") / _LINES_PER_BLOCK)
    small_df = explode_lines(files.filter(~is_large))
    large_df = explode_lines(files.filter(is_large))
    return _with_fields(small_df.unionByName(large_df.repartition("file_id", block)))


def loose_lines(scan: DataFrame) -> DataFrame:
    """Parse lines like `packed_lines`, from a text scan with `with_split` applied. `file_id` is the path hash.

    Rejected files remain at their source path, so `rejected_text` holds only their first line.
    """
    staged_df = storage.stage(
        scan.withColumn(numbering.SERIAL, monotonically_increasing_id())
    )
    lines = numbering.with_row_numbers(
        staged_df, "line_index", restart_at=[numbering.FILE]
    ).select(
        col(numbering.FILE).alias("file_name"),
        col("line_index").cast("int").alias("line_index"),
        csv_text.strip_carriage_return(col("value")).alias("line"),
    )
    first_lines = lines.filter("line_index = 0").select(
        "file_name", col("line").alias("content")
    )
    headers = (
        _with_headers(first_lines)
        .withColumns(_header_metadata_exprs())
        .drop("content", "lines", "header")
    )
    joined_df = lines.join(broadcast_if_small(storage.checkpoint(headers)), "file_name")
    return _with_fields(
        joined_df.withColumns(
            {"file_id": xxhash64("file_name"), "rejected_text": col("line")}
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = col("fields")
    index = col("line_index")
    error = when(fields.isNull(), "broken_quoting").when(
        size(fields) > col("width"), "too_many_fields"
    )
    is_data = (index > 0) & (col("line") != "")
    line_exprs = {
        "line_no": index + 1,
        "is_data": is_data,
        "fields": csv_text.split_fields(col("line")),
    }
    return lines.withColumns(line_exprs).withColumn("fault", error)


def _get_field(name: str) -> Column:
    """Return the unquoted text of a transaction column, or null if it is missing from the file or line."""
    return csv_text.unquote(get("fields", col(f"{name}_place")))


def parse(lines: DataFrame, strict_times: bool = False) -> DataFrame:
    """Parse data lines into typed rows. Each malformed line or rejected file yields one row with a `reason`.

    Values that cannot be cast become null. With `strict_times`, an invalid timestamp fails the load.
    """
    is_valid_file = col("status") == "ok"
    reason = col("reason")
    rows = filter_without_pushdown(
        lines, when(is_valid_file, col("is_data")).otherwise(col("line_index") == 0)
    )
    validated_df = rows.withColumn(
        "reason", when(is_valid_file, col("fault")).otherwise(col("status"))
    )
    text_df = validated_df.select(
        "file_id",
        "file_name",
        when(is_valid_file, col("line_no")).alias("line_no"),
        reason,
        when(~is_valid_file, col("rejected_text"))
        .when(reason.isNotNull(), col("line"))
        .alias("text"),
        *(
            when(reason.isNull(), _get_field(name)).alias(name)
            for name in TRANSACTION_TYPES
        ),
    )
    return text_df.withColumns(
        {
            name: csv_text.parse_field(col(name), dtype, strict_times)
            for name, dtype in TRANSACTION_TYPES.items()
        }
    )


def select_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted transactions from `parse` output, with `file_id`, `file_name` and `line_no`."""
    return filter_without_pushdown(parsed_df, col("reason").isNull()).drop(
        "reason", "text"
    )


def select_quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `parse`, with `reason` and `text`. File-level rejections have a null `line_no`."""
    return parsed_df.filter(col("reason").isNotNull()).drop(*TRANSACTION_TYPES)


def parse_transactions(files: DataFrame) -> DataFrame:
    """Parse a packed batch and return its accepted transactions, with `file_id` and `line_no`."""
    return select_accepted(parse(packed_lines(files))).drop("file_name")


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's validation status and data line count, plus data quality counts for valid files."""
    is_data = col("is_data")
    well_formed = col("fault").isNull()

    def count_lines(condition: Column) -> Column:
        return when(col("status") == "ok", count_if(is_data & condition))

    return (
        packed_lines(files)
        .groupBy("file_id", "status", "absent_columns")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_lines(~well_formed).alias("malformed_lines"),
            count_lines(well_formed & (size("fields") < col("width"))).alias(
                "short_lines"
            ),
            count_lines(well_formed & parse_time(_get_field(TIME)).isNull()).alias(
                "timeless_lines"
            ),
        )
    )


def count_header_spellings(files: DataFrame) -> DataFrame:
    """Return each distinct raw header field with its normalised column name and file count."""
    return (
        _with_headers(files)
        .select(explode(array_distinct("header")).alias("raw_name"))
        .groupBy("raw_name")
        .agg(
            csv_text.normalize_name(col("raw_name")).alias("column_name"),
            count("*").alias("file_count"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each column's data type across the valid files and count its values by field kind."""
    # Keep header lines, with a null kind, so that columns with no data still appear in the result.
    is_record = col("is_data") & col("fault").isNull()
    fields = (
        filter_without_pushdown(packed_lines(files), col("status") == "ok")
        .select(
            is_record.alias("is_record"),
            "fields",
            posexplode_outer("names").alias("place", "column_name"),
        )
        .withColumn("text", csv_text.unquote(get("fields", col("place"))))
        .withColumn(
            "kind", when(col("is_record"), csv_text.classify_field(col("text")))
        )
    )
    return fields.groupBy("column_name").agg(
        *(
            count_if(col("kind") == kind).alias(f"{kind}_count")
            for kind in csv_text.FIELD_KINDS
        ),
        csv_text.infer_column_type(col("kind")).alias("inferred_type"),
    )
