"""Example-based tests for the timestamp, numeric and probability column functions."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from riskframe.functions import numbers, risk, times
from riskframe.sources.small import create_small_df


def evaluate_expression(spark, column_fn, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_small_df(spark, rows, schema)
    results = df.select(column_fn(*map(col, df.columns))).collect()
    return {value: result for value, (result,) in zip(inputs, results)}


def test_parse_time_keeps_local_time_and_drops_utc_offset(spark):
    cases = {
        "2018-05-04": datetime(2018, 5, 4),
        " 2018-05-04T01:10:00+03:00 ": datetime(2018, 5, 4, 1, 10),
        "2018-05-04 01:10:00.25Z": datetime(2018, 5, 4, 1, 10, 0, 250_000),
        "2018-03-11T02:30:00-05:30": datetime(2018, 3, 11, 2, 30),
        "2016-02-29T23:59:59.999999": datetime(2016, 2, 29, 23, 59, 59, 999_999),
        "1582-10-10": datetime(1582, 10, 10),
        "0001-01-01": datetime(1, 1, 1),
    }
    assert evaluate_expression(spark, times.parse_time, "text string", cases) == cases


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2018-02-29",
        "0000-01-01",
        "2018-5-4",
        "2018-05-04Z",
        "2018-05-04\n",
        "\t2018-05-04",
        "2018-05-04T01:10",
        "2018-05-04T24:00:00",
        "2018-05-04T01:10:60",
        "2018-05-04T01:10:00.",
        "2018-05-04T01:10:00.1234567",
        "2018-05-04T01:10:00+0300",
        "27/09/2018 14:02",
        "1533301200",
        "now",
    ]
    assert set(
        evaluate_expression(
            spark, times.parse_time, "text string", invalid_inputs
        ).values()
    ) == {None}


def test_strict_parsing_allows_missing_timestamps_and_rejects_malformed_ones(spark):
    cases = {None: None, "  ": None, "2018-05-04": datetime(2018, 5, 4)}
    assert (
        evaluate_expression(spark, times.parse_time_strictly, "text string", cases)
        == cases
    )
    with pytest.raises(PySparkException, match="Not a valid time: pending"):
        evaluate_expression(
            spark, times.parse_time_strictly, "text string", ["pending"]
        )


def test_whole_days_floors_elapsed_time(spark):
    cases = {
        (datetime(2018, 11, 10, 23), datetime(2018, 11, 11, 1)): 0,
        (datetime(2018, 11, 16, 2), datetime(2018, 11, 16)): -1,
        (datetime(2018, 11, 17), datetime(2018, 11, 16)): -1,
        (datetime(2018, 3, 11, 2, 30), datetime(2018, 3, 12, 2, 45)): 1,
        (datetime(1, 1, 1, 0, 0, 0, 1), datetime(9999, 1, 1)): 3_651_693,
        (None, datetime(2018, 1, 1)): None,
    }
    assert (
        evaluate_expression(
            spark, times.whole_days, "a timestamp_ntz, b timestamp_ntz", cases
        )
        == cases
    )


def test_to_wall_clock_converts_timestamps_using_utc(spark):
    df = create_small_df(
        spark, [(datetime(2018, 3, 11, 7, 30, 0, 1, UTC),)], "at timestamp"
    )
    assert df.select(times.to_wall_clock(df, "at")).first()[0] == datetime(
        2018, 3, 11, 7, 30, 0, 1
    )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    cases = {" +30 ": 30.0, "-1.5e-1": -0.15, "007": 7.0}
    cases |= dict.fromkeys(
        [
            "",
            "30d",
            "NaN",
            "Infinity",
            "1e999",
            "1,250",
            ".5",
            "5.",
            "0x10",
            "3\n",
            "٣",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, numbers.parse_number, "text string", cases) == cases
    )


def test_parse_integer_accepts_only_int32_strings(spark):
    cases = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "1e2": None,
    }
    assert (
        evaluate_expression(spark, numbers.parse_integer, "text string", cases) == cases
    )


def test_probability_is_valid_when_log_odds_terms_overflow(spark):
    def compute_probability(a, b):
        return risk.sigmoid(risk.log_odds(lit(1.0), [(a, lit(4.0)), (b, lit(-4.0))]))

    intercept_probability = pytest.approx(1 / (1 + math.exp(-1)))
    cases = {
        (1.5e308, 1e308): 1.0,
        (1e308, 1.5e308): 0.0,
        (1e308, 1e308): intercept_probability,
    }
    cases |= {(0.0, 175.0): 0.0, (None, 1.0): None}
    assert (
        evaluate_expression(spark, compute_probability, "a double, b double", cases)
        == cases
    )


def test_threshold_is_inclusive_for_risk_class_and_exclusive_for_predicted_class(spark):
    assert evaluate_expression(spark, risk.risk_class, "p double", [0.5, None]) == {
        0.5: 1,
        None: None,
    }
    assert evaluate_expression(
        spark, risk.predicted_class, "p double", [0.5, 0.51]
    ) == {0.5: 0, 0.51: 1}
