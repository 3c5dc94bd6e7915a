"""Queries that parse and validate CSV export files and raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.columns import ROW_NO, TIME, TRANSACTION_TYPES
from riskframe.operators import rfm, transactions
from riskframe.plans.ingest import load_exports
from riskframe.queries import sql
from riskframe.queries.inputs import load_history, location, table
from riskframe.sources import exports
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_csv, write_csv

_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null', 'None')"
_FIELD = """("(?:[^"]|"")*"|[^",]*)"""


def _split_fields_sql(line_sql: str) -> str:
    return f"""CASE WHEN {line_sql} <> '' AND regexp_full_match({line_sql}, '{_FIELD}(,{_FIELD})*')
        THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all({line_sql} || ',', '{_FIELD},', 1)] END"""


def _parse_integer_sql(field_sql: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field_sql}, ' *[+-]?[0-9]+ *') THEN try_cast({field_sql} AS {data_type}) END"


def _cast_column_sql(name: str, data_type: str) -> str:
    field_sql = f"fields[list_position(names, '{name}')]"
    cast_sql_by_type = {
        "string": f"CASE WHEN {field_sql} NOT IN {_MARKERS} THEN {field_sql} END",
        "timestamp_ntz": sql.parse_time(field_sql),
        "double": sql.number(field_sql),
        "int": _parse_integer_sql(field_sql, "INT"),
    }
    return cast_sql_by_type[data_type]


_FILES_AND_LINES = rf"""
split AS (SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts
    FROM export_files),
files AS (SELECT *, coalesce({_split_fields_sql("texts[1]")}, []) AS header,
    [replace(lower(regexp_replace(h, '^\s+|\s+$', '', 'g')), ' ', '_') FOR h IN header] AS names,
    coalesce(array_to_string([n FOR n IN ['customerid', 'fraudresult', 'transactionid', 'transactionstarttime', 'value']
        IF NOT list_contains(names, n)], ','), '') AS absent_columns,
    CASE WHEN len(names) = 0 THEN 'no_header' WHEN len(list_distinct(names)) < len(names) THEN 'colliding_columns'
        WHEN absent_columns <> '' THEN 'absent_columns' ELSE 'ok' END AS status
    FROM split),
lines AS (SELECT *, {_split_fields_sql("line")} AS fields, coalesce(len(fields) <= len(names), false) AS well_formed
    FROM (SELECT file_id, names, status, unnest(texts[2:]) AS line FROM files) WHERE line <> ''),
records AS (SELECT * FROM lines WHERE status = 'ok' AND well_formed)"""

LOAD_TRANSACTION_FILES_SQL = f"""WITH {_FILES_AND_LINES}
SELECT file_id, {", ".join(f"{_cast_column_sql(name, data_type)} AS {name}" for name, data_type in TRANSACTION_TYPES.items())}
FROM records"""


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export files into one typed table, quarantining invalid files and malformed lines."""
    transactions_df = load_exports(
        spark,
        location(data_dir, "export_files"),
        new_scratch_path(spark, "load"),
        packed=True,
    )
    return transactions_df.select("file_id", *TRANSACTION_TYPES)


AUDIT_EXPORT_FILES_SQL = f"""WITH {_FILES_AND_LINES},
checked AS (SELECT file_id, line, well_formed, len(fields) < len(names) AS short,
    {_cast_column_sql(TIME, "timestamp_ntz")} IS NULL AS timeless FROM lines)
SELECT file_id, status, absent_columns, count(line) AS data_lines,
    if(status = 'ok', count(line) FILTER (NOT well_formed), NULL) AS malformed_lines,
    if(status = 'ok', count(line) FILTER (well_formed AND short), NULL) AS short_lines,
    if(status = 'ok', count(line) FILTER (well_formed AND timeless), NULL) AS timeless_lines
FROM files LEFT JOIN checked USING (file_id) GROUP BY file_id, status, absent_columns"""


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's validation status and counts of lines that are malformed, short or lack a timestamp."""
    return exports.audit_files(table(spark, data_dir, "export_files"))


NORMALIZE_EXPORT_HEADERS_SQL = f"""WITH {_FILES_AND_LINES}
SELECT raw_name, column_name, count(DISTINCT file_id) AS file_count
FROM (SELECT file_id, unnest(header) AS raw_name, unnest(names) AS column_name FROM files) GROUP BY ALL"""


def normalize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header name in the export files with its normalised column name and file count."""
    return exports.count_header_spellings(table(spark, data_dir, "export_files"))


INFER_EXPORT_TYPES_SQL = rf"""WITH {_FILES_AND_LINES},
kinds AS (SELECT column_name, CASE WHEN field IS NULL OR field IN {_MARKERS} THEN 'missing'
        WHEN {_parse_integer_sql("field", "BIGINT")} IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN 'decimal'
        ELSE 'text' END AS kind
    FROM (SELECT unnest(names) AS column_name, unnest(fields) AS field FROM records)
    UNION ALL SELECT unnest(names), NULL FROM files WHERE status = 'ok')
SELECT column_name, count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'integer') AS integer_count, count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN text_count > 0 THEN 'string'
        WHEN integer_count > 0 AND missing_count + decimal_count = 0 THEN 'bigint' ELSE 'double' END AS inferred_type
FROM kinds GROUP BY column_name"""


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from every value in the valid export files, and report value counts by type."""
    return exports.infer_column_types(table(spark, data_dir, "export_files"))


LOADED_FILES = f"(SELECT *, {TIME} AS t FROM ({LOAD_TRANSACTION_FILES_SQL}))"
RFM_FROM_EXPORT_FILES_SQL = f"FROM {sql.rfm(LOADED_FILES)}"


def rfm_from_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer directly from the export files."""
    return rfm.compute_customer_rfm(
        exports.parse_transactions(table(spark, data_dir, "export_files"))
    )


PARSE_START_TIMES_SQL = f"SELECT row_no, t AS start_time FROM {sql.HISTORY}"


def parse_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction start times as timezone-naive timestamps; invalid values become null instead of raising."""
    return load_history(spark, data_dir).select(ROW_NO, col(TIME).alias("start_time"))


STRICT_TIME_CHECK_SQL = f"""SELECT {TIME} AS bad_text, count(*) AS row_count, min(row_no) AS first_row_no
FROM {sql.HISTORY} WHERE t IS NULL AND trim({TIME}, ' ') <> '' GROUP BY 1"""


def strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp strings that would fail a strict load; empty if and only if the load would succeed."""
    return transactions.find_invalid_times(table(spark, data_dir, "raw_transactions"))


_TEXT_COLUMNS = [
    name
    for name, data_type in TRANSACTION_TYPES.items()
    if data_type in ("string", "timestamp_ntz")
]
CSV_ROUND_TRIP_SQL = f"""SELECT * REPLACE (
    {", ".join(f"if({name} IN {_MARKERS}, NULL, {name}) AS {name}" for name in _TEXT_COLUMNS)},
    if(isnan(value), NULL, value) AS value, if(isnan(amount), NULL, amount) AS amount)
FROM raw_transactions"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions to CSV and read them back, unchanged except that missing-value markers become null."""
    raw_df = table(spark, data_dir, "raw_transactions")
    csv_dir = new_scratch_path(spark, "handover")
    write_csv(raw_df, csv_dir)
    return read_csv(spark, csv_dir, raw_df.schema)
