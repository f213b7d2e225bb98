"""Boundary-value tests for the key, label and numeric column functions."""

from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from basketry.functions import keys, labels, numbers
from basketry.operators.frames import create_local_dataframe


def evaluate(spark, column_fn, inputs, schema="value bigint"):
    """Apply a column function to each input and return a mapping from input to result."""
    df = create_local_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return dict(
        zip(
            inputs,
            (row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()),
        )
    )


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            labels.day_name,
            {
                0: "Sunday",
                3: "Wednesday",
                6: "Saturday",
                7: None,
                -1: None,
                2**40: None,
                None: None,
            },
        ),
        (
            labels.is_weekend,
            {0: True, 1: False, 5: False, 6: True, 7: False, None: False},
        ),
        (
            labels.time_of_day_bucket,
            {4: "night", 5: "morning", 11: "morning", 12: "afternoon", 16: "afternoon"},
        ),
        (
            labels.time_of_day_bucket,
            {17: "evening", 20: "evening", 21: "night", 99: "night", None: "night"},
        ),
        (labels.customer_segment, {1: "one_time", 2: "occasional", 5: "occasional"}),
        (labels.customer_segment, {6: "regular", 15: "regular", 16: "frequent"}),
    ],
)
def test_label_boundary_values(spark, label, expected):
    assert evaluate(spark, label, expected) == expected


def test_surrogate_key_uses_dash_separator_and_distinguishes_null_positions(spark):
    actual = evaluate(
        spark, keys.surrogate_key, [(0, 8), (1, None), (None, 1)], "a bigint, b bigint"
    )
    assert actual[0, 8] == md5(b"0-8").hexdigest()
    assert len(set(actual.values())) == 3


def test_date_key_requires_valid_hour_but_allows_out_of_range_weekday(spark):
    expected = {
        (7, 23): md5(b"7-23").hexdigest(),
        (0, 24): None,
        (0, -1): None,
        (0, None): None,
        (None, 1): None,
    }
    assert (
        evaluate(spark, keys.date_key, expected, "weekday bigint, hour bigint")
        == expected
    )


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounds_half_away_from_zero(spark, places):
    expected = {
        (total, count): float(
            (Decimal(total) / count).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        )
        for total in range(-60, 61)
        for count in (1, 3, 4, 8, 16, 20, 40, 80, 200, 2000)
    }
    for round_fn in (numbers.rounded_quotient, numbers.rounded_mean):
        assert (
            evaluate(
                spark,
                lambda a, b: round_fn(a, b, places),
                expected,
                "a bigint, b bigint",
            )
            == expected
        )


def test_rounded_mean_tolerates_floating_point_error(spark):
    expected = {(0.7 + 0.2, 2): 0.5, (None, 0): None}
    assert (
        evaluate(
            spark,
            lambda a, b: numbers.rounded_mean(a, b, 1),
            expected,
            "a double, b bigint",
        )
        == expected
    )


def test_parse_integer_accepts_only_signed_digits_within_64_bits(spark):
    expected = {"08": 8, "+1": 1, str(-(2**63)): -(2**63), "0" * 30 + "7": 7}
    expected |= dict.fromkeys(
        [str(2**63), "1.0", "1.", " 1", "1 ", "1\n", "1e3", "1L", "-", "", "١", None]
    )
    assert evaluate(spark, numbers.parse_integer, expected, "value string") == expected


def test_parse_decimal_accepts_only_decimal_notation(spark):
    expected = {"7": 7.0, "-2.5": -2.5, ".5": 0.5, "5.": 5.0, "1.0E-4": 0.0001}
    expected |= dict.fromkeys(
        ["30+", "NaN", "Infinity", "1d", "0x1p3", " 1", ".", None]
    )
    assert evaluate(spark, numbers.parse_decimal, expected, "value string") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_padded_integer_raises_on_invalid_text_regardless_of_ansi_mode(
    spark, configure, ansi
):
    def parse_hour(column):
        return numbers.parse_padded_integer(column, "hour")

    configure({"spark.sql.ansi.enabled": ansi})
    expected = {"08": 8, " 8": 8, "17 ": 17, "-1": -1, None: None}
    assert evaluate(spark, parse_hour, expected, "value string") == expected
    for text in ("noon", "8.5", ""):
        with pytest.raises(PySparkException, match="hour is not an integer"):
            evaluate(spark, parse_hour, [text], "value string")
