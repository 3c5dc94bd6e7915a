"""Parse scoring requests: strict JSON objects with a customer's recency, frequency and monetary value."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, md5, size, when

from riskframe.columns import RFM
from riskframe.functions.numbers import parse_number

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
REQUEST_ID = "request_id"
OK = "ok"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = "_seal"
# Read the fields as strings so that both 30 and "30" go through numeric validation.
_ENVELOPE_SCHEMA = f"items array<struct<{', '.join(f'{name}: string' for name in (*RFM, _SENTINEL_FIELD))}>>, broken string"


def _any_null(columns: list[Column]) -> Column:
    return reduce(or_, (column.isNull() for column in columns))


def decode(requests_df: DataFrame) -> DataFrame:
    """Parse each `body`, adding a `status` and, if it is `ok`, the RFM values. Supports streaming DataFrames.

    The other statuses are `malformed`, `missing_field` and `not_a_number`.

    `from_json` stops after the first value and ignores trailing content. To detect this, the body is
    wrapped in an array between two sentinels containing its own hash, which the body cannot forge. If the
    array parses as [sentinel, item, sentinel], the body was exactly one JSON value.
    """
    body = col("body")
    items = col("_envelope.items")
    body_hash = col(_SENTINEL_FIELD)
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), body_hash, lit('"}'))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    is_single_object = (
        body.rlike(r"\A[ \t\r\n]*+\{")
        & col("_envelope.broken").isNull()
        & (size(items) == 3)
        & (get(items, 0)[_SENTINEL_FIELD] == body_hash)
        & (get(items, 2)[_SENTINEL_FIELD] == body_hash)
    )
    raw_values = [get(items, 1)[name] for name in RFM]
    status = (
        when(~is_single_object.eqNullSafe(True), "malformed")
        .when(_any_null(raw_values), "missing_field")
        .when(_any_null([col(name) for name in RFM]), "not_a_number")
        .otherwise(OK)
    )
    return (
        requests_df.withColumn(_SENTINEL_FIELD, md5(body))
        .withColumn(
            "_envelope", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns(
            {name: parse_number(raw_value) for name, raw_value in zip(RFM, raw_values)}
        )
        .withColumn("status", status)
        .select(
            *requests_df.columns,
            "status",
            *(when(col("status") == OK, col(name)).alias(name) for name in RFM),
        )
    )


def decode_and_deduplicate(requests_df: DataFrame) -> DataFrame:
    """Apply `decode`, drop the body and deduplicate redelivered requests.

    Decoding first keeps large bodies out of the shuffle, and duplicates are combined map-side.
    """
    return decode(requests_df).drop("body").distinct()
