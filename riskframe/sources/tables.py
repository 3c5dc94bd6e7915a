"""Read and write tables. Parquet is used between pipeline stages; CSV is for users and external tools."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnan, regexp_replace, when
from pyspark.sql.types import StructType

from riskframe.columns import (
    HEADER_KEY,
    LABEL,
    MATRIX_CUSTOMER,
    RAW_TYPES,
    ROW_NO,
    TIME,
    quoted_col,
)
from riskframe.functions.csv_text import (
    classify_field,
    infer_column_type,
    parse_field,
    nullify_missing_markers,
)
from riskframe.functions.numbers import add_implied_zeros
from riskframe.functions.times import is_invalid_time, parse_formatted_time
from riskframe.sources import numbering, plain_csv, storage
from riskframe.sources.plain_csv import FAULT, RECORD_NO
from riskframe.sources.storage import stage

# RFC 4180 quoting. Surrounding whitespace, carriage returns and microseconds are data and must be preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV columns excluded from type inference.
_DECLARED_TYPES = RAW_TYPES | {
    ROW_NO: "bigint",
    MATRIX_CUSTOMER: "string",
    LABEL: "int",
    FAULT: "string",
}


class InvalidTimeError(ValueError):
    """Raised when a strict read encounters an invalid timestamp."""


def read_transactions(
    spark: SparkSession,
    path: str,
    time_format: str | None = None,
    strict_times: bool = False,
) -> DataFrame:
    """Read raw transactions from Parquet or CSV, with normalised column names and a `row_no`.

    Non-ISO timestamps that match `time_format`, a Spark datetime pattern, are converted to ISO
    strings. With `strict_times`, any remaining non-blank invalid value raises `InvalidTimeError`.
    """
    df = _read_table(spark, path, normalize=True)
    if dict(df.dtypes).get(TIME) != "string":
        return df
    text = col(TIME)
    if time_format:
        iso_text = when(
            is_invalid_time(text),
            parse_formatted_time(text, time_format).cast("string"),
        )
        df = df.withColumn(TIME, coalesce(iso_text, text))
    if strict_times and (
        invalid_row := df.filter(is_invalid_time(text))
        .select(ROW_NO, TIME)
        .orderBy(ROW_NO)
        .first()
    ):
        raise InvalidTimeError(
            f"Not a valid time in row {invalid_row[ROW_NO]} of {path}: {invalid_row[TIME]}"
        )
    return df


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature matrix from Parquet or CSV, with a `row_no`. Feature names are not normalised."""
    return _read_table(spark, path, normalize=False)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table without transforming it."""
    storage.require_input(spark, path)
    return spark.read.parquet(path)


def _read_table(spark: SparkSession, path: str, normalize: bool) -> DataFrame:
    """Read a table for a job that makes several passes over it.

    CSV is parsed once and staged as Parquet in the shared directory; malformed quoting or extra fields fail
    the read. If `row_no` is missing, rows are numbered from 0 by file name and position in the file.
    """
    storage.require_input(spark, path)
    is_csv = path.lower().endswith((".csv", ".csv.gz")) or storage.matches_any(
        spark, f"{path}/*.[cC][sS][vV]*"
    )
    rename = normalize_column_names if normalize else lambda df: df
    if is_csv:
        df = stage(
            with_inferred_types(
                rename(plain_csv.read_fields(spark, path)), _DECLARED_TYPES
            )
        )
        plain_csv.require_well_formed(df)
    else:
        scan = spark.read.parquet(path)
        if ROW_NO in rename(scan).columns:
            return rename(scan)
        df = numbering.with_row_numbers(
            stage(rename(numbering.with_scan_position(scan))), RECORD_NO
        )
    if ROW_NO not in df.columns:
        df = df.select(col(RECORD_NO).alias(ROW_NO), "*")
    return df.drop(RECORD_NO, FAULT, numbering.SERIAL, *numbering.SPLIT_COLUMNS)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores."""
    headers = (field.metadata.get(HEADER_KEY, field.name) for field in df.schema)
    names = [header.strip().lower().replace(" ", "_") for header in headers]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Column names collide once normalised: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def with_inferred_types(
    raw_df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to their `declared_types`, inferring each undeclared column's type from all its values."""
    types = {
        name: declared_types.get(name)
        for name, data_type in raw_df.dtypes
        if data_type == "string"
    }
    if undeclared := [name for name, data_type in types.items() if data_type is None]:
        kinds = raw_df.select(
            *(
                classify_field(add_implied_zeros(quoted_col(name))).alias(name)
                for name in undeclared
            )
        )
        types.update(
            zip(
                undeclared,
                kinds.agg(
                    *(infer_column_type(quoted_col(name)) for name in undeclared)
                ).first(),
            )
        )

    def normalize_number(name: str) -> Column:
        # Other tools write integer columns that contain nulls as floats (0.0, 1.0 and so on).
        text = add_implied_zeros(quoted_col(name))
        return text if types[name] == "double" else regexp_replace(text, r"\.0+\z", "")

    def replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        return df.select(
            *(
                columns.get(f.name, quoted_col(f.name)).alias(
                    f.name, metadata=f.metadata
                )
                for f in df.schema
            )
        )

    normalized_df = replace_columns(
        raw_df,
        {name: normalize_number(name) for name in types if types[name] != "string"},
    )
    return replace_columns(
        normalized_df,
        {
            name: parse_field(quoted_col(name), data_type)
            for name, data_type in types.items()
        },
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, converting NaN and missing-value markers to null."""
    storage.require_input(spark, path)
    df = (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, lineSep="\n")
        .csv(path)
    )
    return df.select(
        *(
            _null_if_missing(quoted_col(name), data_type).alias(name)
            for name, data_type in df.dtypes
        )
    )


def _null_if_missing(column: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullify_missing_markers(column)
    if data_type in ("double", "float"):
        return when(~isnan(column), column)
    return column


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any previous run's output."""
    _require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and return the written table."""
    _require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Allow overwriting only complete or partial Spark output, so that a mistyped path cannot delete other data."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        return
    if not all(
        name.startswith(("part-", "_temporary"))
        for name in storage.list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier run's table"
        )
