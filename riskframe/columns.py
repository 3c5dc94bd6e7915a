"""Column names, data types and schema checks shared across pipeline stages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ROW_NO = "row_no"
TRANSACTION = "transactionid"
CUSTOMER = "customerid"
TIME = "transactionstarttime"
VALUE = "value"
AMOUNT = "amount"
CATEGORY = "productcategory"
CHANNEL = "channelid"
FRAUD = "fraudresult"

RFM = ("recency", "frequency", "monetary")
CLUSTER = "cluster_id"
LABEL = "is_high_risk"
MATRIX_CUSTOMER = "id__customerid"
SPLIT = "split_name"
PROBABILITY = "risk_probability"
RISK_CLASS = "risk_class"

# Transaction schema after loading.
TRANSACTION_TYPES = {
    TRANSACTION: "string",
    CUSTOMER: "string",
    TIME: "timestamp_ntz",
    VALUE: "double",
    AMOUNT: "double",
    CATEGORY: "string",
    CHANNEL: "string",
    FRAUD: "int",
    "currencycode": "string",
    "countrycode": "int",
    "pricingstrategy": "int",
}

# Raw transactions store timestamps as unparsed strings.
RAW_TYPES = TRANSACTION_TYPES | {TIME: "string"}

# Columns that every delivery must contain.
REQUIRED_COLUMNS = (CUSTOMER, FRAUD, TRANSACTION, TIME, VALUE)

# Column metadata keys: the levels of a one-hot array, and the original CSV header of a column that Spark
# renamed because of a case-insensitive name collision, which one-hot levels can cause.
LEVELS_KEY = "levels"
HEADER_KEY = "header"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The input"
) -> None:
    """Fail fast with `MissingColumnsError` if `df` is missing any of `names`."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )


def quoted_col(name: str) -> Column:
    """Return a column reference with `name` escaped. Names derived from data can contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")
