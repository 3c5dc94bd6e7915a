"""Column expressions for wall-clock timestamps.

Customer behaviour follows local time, so time zone offsets are dropped rather than converted. Every
expression here uses `timestamp_ntz` and is independent of the session time zone.
`date_trunc`, `date_format` and `timestampdiff` are not: they convert through the session time zone and
shift timestamps that fall into a daylight-saving gap.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    cos,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    regexp_extract,
    sin,
    trim,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
    year,
)
from pyspark.sql.types import StringType, TimestampType

from riskframe.columns import quoted_col
from riskframe.functions.numbers import snap_to_zero

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_END = r" *+\z"
_TIME = rf"\A *+({_DATE}(?:{_TIME_OF_DAY}|(?={_END}))){_ZONE}?{_END}"

_EPOCH = datetime(1970, 1, 1)

CYCLICAL_FEATURES = ("hour_sin", "hour_cos", "weekday_sin")


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as `timestamp_ntz`, returning null for any other text."""
    return regexp_extract(text, _TIME, 1).try_cast("timestamp_ntz")


def parse_formatted_time(text: Column, pattern: str) -> Column:
    """Parse `text` with a Spark datetime `pattern` that has no zone, such as `dd/MM/yyyy HH:mm`; null if invalid."""
    # Parse as UTC to avoid daylight-saving gaps. Reject signed six-digit years, which could overflow.
    utc_text = when(~text.rlike(r"[+-][0-9]{6}"), concat(trim(text), lit(" Z")))
    timestamp = _to_utc_timestamp_ntz(try_to_timestamp(utc_text, lit(f"{pattern} X")))
    return when(year(timestamp).between(1, 9999), timestamp)


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    return time_literal(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def is_invalid_time(text: Column) -> Column:
    """Check whether `text` is an invalid timestamp. Null and blank values count as missing, not invalid."""
    return (trim(text) != "") & parse_time(text).isNull()


def parse_time_strictly(text: Column) -> Column:
    """Like `parse_time`, but an invalid value fails the job with an error that includes the value."""
    parse_error = raise_error(concat(lit("Not a valid time: "), text))
    return coalesce(parse_time(text), when(trim(text) != "", parse_error))


def to_wall_clock(df: DataFrame, name: str, strict: bool = False) -> Column:
    """Convert column `name` to `timestamp_ntz`. `TimestampType` values retain no local time and are read as UTC."""
    data_type = df.schema[name].dataType
    column = quoted_col(name)
    if isinstance(data_type, StringType):
        return parse_time_strictly(column) if strict else parse_time(column)
    if isinstance(data_type, TimestampType):
        return _to_utc_timestamp_ntz(column)
    return column.cast("timestamp_ntz")


def time_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would interpret a naive datetime in the system time zone."""
    text = None if timestamp is None else timestamp.replace(tzinfo=None).isoformat()
    return lit(text).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days, rounded down: two hours gives 0, and minus two hours gives -1."""
    date_diff = datediff(end.cast("date"), start.cast("date"))
    last_day_incomplete = end - start < make_dt_interval(date_diff)
    return (date_diff - last_day_incomplete.cast("int")).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since 1970-01-01 00:00 in wall-clock time."""
    return (timestamp - time_literal(_EPOCH)).cast("decimal(18,6)").cast("double")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def cyclical_features(timestamp: Column) -> dict[str, Column]:
    """Encode hour and weekday (Monday is 0) cyclically, so that 23:00 is adjacent to 00:00."""
    hour_angle = 2 * math.pi * hour(timestamp) / 24
    weekday_angle = 2 * math.pi * weekday(timestamp) / 7
    return dict(
        zip(
            CYCLICAL_FEATURES,
            map(snap_to_zero, (sin(hour_angle), cos(hour_angle), sin(weekday_angle))),
        )
    )
