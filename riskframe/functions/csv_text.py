"""Column expressions for parsing CSV lines and fields.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. These
expressions are needed because each delivered file has its own header and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from riskframe.functions.numbers import is_number, parse_integer, parse_number
from riskframe.functions.times import parse_time, parse_time_strictly

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null", "None")

FIELD_KINDS = ("missing", "integer", "decimal", "text")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"
_BYTE_ORDER_MARK = "\ufeff"


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing line endings and any leading byte order mark."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split `line` into fields, preserving quotes. Return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes in a field from `split_fields`."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def normalize_name(name: Column) -> Column:
    """Normalize a header field to a column name: trim, lowercase and replace spaces with underscores."""
    return replace(lower(regexp_replace(name, _PADDING, "")), lit(" "), lit("_"))


def nullify_missing_markers(text: Column) -> Column:
    """Replace values in `MISSING_MARKERS` with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_field(text: Column, data_type: str, strict_times: bool = False) -> Column:
    """Parse `text` as `data_type`. Invalid values become null, but invalid timestamps raise if `strict_times`."""
    match data_type:
        case "string":
            return nullify_missing_markers(text)
        case "double":
            return parse_number(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "timestamp_ntz":
            return (
                parse_time_strictly(nullify_missing_markers(text))
                if strict_times
                else parse_time(text)
            )
    raise ValueError(f"CSV fields cannot be read as {data_type}")


def classify_field(text: Column) -> Column:
    """Classify a field as one of `FIELD_KINDS`, for use by `infer_column_type`."""
    return (
        when(nullify_missing_markers(text).isNull(), "missing")
        .when(~is_number(text), "text")
        .when(parse_integer(text, "bigint").isNotNull(), "integer")
        .otherwise("decimal")
    )


def infer_column_type(field_kind: Column) -> Column:
    """Aggregate field kinds into a column type. Integer columns with missing values are inferred as double."""
    return (
        when(bool_or(field_kind == "text"), "string")
        .when(bool_and(field_kind == "integer"), "bigint")
        .otherwise("double")
    )
