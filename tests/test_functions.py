"""Edge case tests for column expressions."""

import math
import random

import pytest
from pyspark.sql.functions import col, struct

from moodtape.functions import parsing, text
from moodtape.functions.labels import sentiment_band, sentiment_regime
from moodtape.functions.numeric import finite, market_health
from moodtape.sources.scratch import create_small_dataframe
from tests.builders import day


def evaluate(spark, function, data_type, values):
    df = create_small_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounding_matches_python(spark, places):
    rng = random.Random(places)
    values = [rng.uniform(-10, 10) * 10 ** rng.randint(-8, 36) for _ in range(3000)]
    values += [sign * n / 1000 for n in range(5, 3000, 5) for sign in (1, -1)] + [
        0.0,
        999.995,
        1e15 + 0.125,
        2.0**62,
    ]
    formatted = evaluate(
        spark,
        lambda value: text.format_fixed_point(value, places, grouped=True),
        "double",
        values,
    )
    assert formatted == [f"{value:,.{places}f}" for value in values]


def test_formatting_handles_signs_and_nulls(spark):
    values = [1234.5, -5.0, -0.001, -0.0, None]
    assert evaluate(spark, text.dollars, "double", values) == [
        "$1,234.50",
        "$-5.00",
        "$-0.00",
        "$0.00",
        None,
    ]
    signed = evaluate(
        spark, lambda value: text.format_percent(value, plus="+"), "double", values
    )
    assert signed == ["+1234.50%", "-5.00%", "-0.00%", "+0.00%", None]


def test_compact_number_selects_unit_before_rounding(spark):
    cases = {
        999.5: "$1000",
        1250.0: "$1.2K",
        999999.0: "$1000.0K",
        -1.5e6: "$-1.5M",
        2e12: "$2.0T",
        None: "—",
    }
    cases |= {1e9: "$1.0B", 1.2345e16: "$12345.0T", math.nan: "—"}
    assert evaluate(
        spark, lambda value: text.format_compact_number(value, "$"), "double", cases
    ) == list(cases.values())


def test_sentiment_regime_and_band_boundaries(spark):
    cases = {
        -1: ("Extreme fear", None),
        0: ("Extreme fear", "Extreme fear"),
        24: ("Extreme fear", "Extreme fear"),
        25: ("Risk-off", "Fear"),
        45: ("Risk-off", "Fear"),
        46: ("Neutral", "Neutral"),
        54: ("Neutral", "Neutral"),
        55: ("Risk-on", "Greed"),
        75: ("Risk-on", "Greed"),
        76: ("Extreme greed", "Extreme greed"),
        100: ("Extreme greed", "Extreme greed"),
        101: ("Extreme greed", None),
        None: (None, None),
    }
    labels = evaluate(
        spark,
        lambda score: struct(sentiment_regime(score), sentiment_band(score)),
        "int",
        cases,
    )
    assert labels == list(cases.values())


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, finite, "double", [math.nan, math.inf, -math.inf, None, -1.0]
    ) == [*[None] * 4, -1.0]


def test_market_health_fills_nulls_and_is_not_clamped(spark):
    df = create_small_dataframe(
        spark,
        "v long, s double, f int",
        [(100, 1.5, None), (None, 0.1, 80), (100, None, 80)],
    )
    assert [
        health for (health,) in df.select(market_health("v", "s", "f")).collect()
    ] == [-25, 0, 80]


@pytest.mark.parametrize(
    ("function", "readings"),
    [
        (
            parsing.epoch_day,
            {
                "1704067200": day(1),
                "1704153599": day(1),
                "1704067200000": None,
                "1704067200\n": None,
            },
        ),
        (
            parsing.score_value,
            {
                "-3": -3,
                "007": 7,
                "4.5": None,
                "+4": None,
                " 4": None,
                "٤": None,
                "1" * 10: None,
            },
        ),
        (
            parsing.decimal_value,
            {
                "+.5": 0.5,
                "5.": 5.0,
                "-1E-3": -0.001,
                "NaN": None,
                "1d": None,
                ".": None,
            },
        ),
        (
            parsing.volume_value,
            {"9" * 18: 10**18 - 1, "9" * 19: None, "1.0": None, "": None},
        ),
        (
            parsing.calendar_day,
            {
                "2024-02-29 x": day(60),
                "2023-02-29": None,
                "2024-1-1": None,
                "2024-01-01T0": None,
            },
        ),
    ],
)
def test_text_fields_are_parsed_strictly(spark, function, readings):
    assert evaluate(spark, function, "string", readings) == list(readings.values())
