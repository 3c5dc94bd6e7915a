"""Read plain CSV files of any size without dropping records.

Spark's CSV reader cannot split files when multiline records are enabled, and it silently repairs
malformed quoting. This reader always splits files into lines. A line continues a record if an odd
number of quotes precedes it in its file; running totals provide this quote parity for each split.
"""

import csv
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lead,
    left,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from riskframe.columns import HEADER_KEY
from riskframe.execution import broadcast_if_small
from riskframe.functions.csv_text import split_fields, unquote, strip_carriage_return
from riskframe.operators.skew import with_running_totals
from riskframe.sources.numbering import (
    BLOCK,
    FILE,
    SERIAL,
    SPLIT_COLUMNS,
    with_scan_position,
)
from riskframe.sources.small import collect_at_most
from riskframe.sources.storage import checkpoint, stage

RECORD_NO, FAULT = "_record_no", "_fault"

_MAX_HEADER_SPELLINGS = 100
_MAX_ERROR_TEXT_CHARS = 200


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously."""


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV fields as string columns, plus `RECORD_NO` (zero-based, by file name and position) and `FAULT`.

    Empty lines are skipped and missing trailing fields are null. `FAULT` holds the error message for
    malformed quoting or extra fields, which `require_well_formed` checks. Ambiguous record boundaries
    and mismatched headers raise `MalformedCsvError` immediately.
    """
    lines = _lines(spark.read.text(path, lineSep="\n"))
    is_header = col("is_header")
    # Headers and multiline records are read several times, so stage their lines in a single scan.
    staged_lines = stage(lines.filter(is_header | ~col("is_whole")))
    require_well_formed(staged_lines.withColumn(FAULT, _line_fault()))
    headers_df = (
        _concat_record_lines(staged_lines.filter(is_header)).select("record").distinct()
    )
    raw_headers = [
        row.record
        for row in collect_at_most(
            headers_df, _MAX_HEADER_SPELLINGS, "different headers"
        )
    ]
    headers = {tuple(fields) for fields in csv.reader(raw_headers)}
    if len(headers) != 1:
        raise MalformedCsvError(
            f"The files at {path} have {'different headers' if headers else 'no header'}"
        )
    (header,) = headers

    fields = col("fields")
    error = when(fields.isNull(), "Broken quoting").when(
        size(fields) > len(header), "More fields than the header"
    )
    records = _assemble_records(
        lines.filter(~is_header), staged_lines.filter(~is_header)
    )
    records = records.withColumn("fields", split_fields(col("record")))
    name_counts = Counter(name.lower() for name in header)

    def extract_column(index: int, name: str) -> Column:
        text = unquote(get(fields, index))
        if name and name_counts[name.lower()] == 1:
            return text.alias(name)
        return text.alias(
            f"{name or '_c'}{index}", metadata={HEADER_KEY: name} if name else None
        )

    columns = (extract_column(index, name) for index, name in enumerate(header))
    return records.select(
        *columns, RECORD_NO, _format_error_message(error, col("record")).alias(FAULT)
    )


def require_well_formed(records: DataFrame) -> None:
    """Raise `MalformedCsvError` for the first record with a non-null `FAULT`."""
    first_error = (
        records.filter(col(FAULT).isNotNull()).orderBy(RECORD_NO).select(FAULT).first()
    )
    if first_error:
        raise MalformedCsvError(first_error[FAULT])


def _format_error_message(error: Column, text: Column) -> Column:
    return concat(
        error, lit(" in "), col(FILE), lit(": "), left(text, lit(_MAX_ERROR_TEXT_CHARS))
    )


def _line_fault() -> Column:
    """Return the `FAULT` message for malformed quoting in a line that starts or ends inside quotes."""
    line = col("line")
    balanced_line = concat(
        when(col("starts_inside"), '"').otherwise(""),
        when(col("ends_inside"), concat(line, lit('"'))).otherwise(
            strip_carriage_return(line)
        ),
    )
    return _format_error_message(
        when(~col("is_whole") & split_fields(balanced_line).isNull(), "Broken quoting"),
        line,
    )


def _lines(scan: DataFrame) -> DataFrame:
    """Return each `line` that belongs to a record, with its scan position, `RECORD_NO` and `is_header` flag.

    `starts_inside` and `ends_inside` mark lines that start or end inside quotes; `is_whole` means neither.
    """
    line = col("line")
    split_window = Window.partitionBy(*SPLIT_COLUMNS).orderBy(SERIAL)
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    # A split may begin outside or inside quotes, so count record starts for both states.
    starts = [
        count_if((col("parity") == state) & ~line.isin("", "\r")).over(running_window)
        for state in (0, 1)
    ]
    lines = stage(
        with_scan_position(scan)
        .withColumnRenamed("value", "line")
        .withColumn("flips", quote_count % 2)
        .withColumn("parity", (F.sum("flips").over(running_window) - col("flips")) % 2)
        .withColumns(
            {
                "starts": array(*starts),
                "ends_split": lead(SERIAL).over(split_window).isNull(),
            }
        )
    )

    quote_state = col("state")
    joined_df = lines.join(
        broadcast_if_small(_compute_split_metadata(lines)), list(SPLIT_COLUMNS)
    )
    record_no = col("offset") + col("starts")[quote_state]
    starts_in_quotes = col("parity") != quote_state
    ends_in_quotes = starts_in_quotes != (col("flips") == 1)
    return joined_df.filter(starts_in_quotes | ~line.isin("", "\r")).select(
        *SPLIT_COLUMNS,
        SERIAL,
        line,
        record_no.alias(RECORD_NO),
        (record_no == col("header_no")).alias("is_header"),
        starts_in_quotes.alias("starts_inside"),
        ends_in_quotes.alias("ends_inside"),
        (~starts_in_quotes & ~ends_in_quotes).alias("is_whole"),
    )


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote `state`, record number `offset` and header record number."""
    file_window = Window.partitionBy(FILE)
    # The last line of a split holds its totals; Parquet statistics let the scan skip pages with no such line.
    splits = checkpoint(
        lines.filter("ends_split")
        .select(*SPLIT_COLUMNS, (col("parity") + col("flips")).alias("flips"), "starts")
        .withColumn(
            "state",
            ((F.sum("flips").over(file_window.orderBy(BLOCK)) - col("flips")) % 2).cast(
                "int"
            ),
        )
        .withColumn("is_unclosed", F.sum("flips").over(file_window) % 2 == 1)
        .withColumn("started", col("starts")[col("state")])
        .withColumn("records", col("started") - (col(BLOCK) == 0).cast("int"))
        .withColumn("in_file", F.sum("started").over(file_window))
        .filter("in_file > 0")
    )
    if unclosed := splits.filter("is_unclosed").first():
        raise MalformedCsvError(
            f"Broken quoting in {unclosed[FILE]}: a quote is never closed"
        )
    totals = with_running_totals(splits, [], list(map(col, SPLIT_COLUMNS)), ["records"])
    offset = col("records_so_far") - col("started") - 1
    header_no = F.min(offset).over(file_window) + 1
    return checkpoint(
        totals.select(
            *SPLIT_COLUMNS,
            "state",
            offset.alias("offset"),
            header_no.alias("header_no"),
        )
    )


def _assemble_records(lines: DataFrame, multiline_parts: DataFrame) -> DataFrame:
    """Union single-line records with those assembled from `multiline_parts`. Only the latter are shuffled."""
    single_line_df = lines.filter("is_whole").select(
        FILE, RECORD_NO, strip_carriage_return(col("line")).alias("record")
    )
    return single_line_df.union(_concat_record_lines(multiline_parts))


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines, in file order, into a `record` column."""
    sorted_lines = sort_array(collect_list(struct(BLOCK, SERIAL, "line")))["line"]
    records = lines.groupBy(FILE, RECORD_NO).agg(
        array_join(sorted_lines, "\n").alias("record")
    )
    return records.withColumn("record", strip_carriage_return(col("record")))
