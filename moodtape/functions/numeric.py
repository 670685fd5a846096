"""Arithmetic on prices and volumes, with missing values always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    log2,
    signum,
    try_divide,
    when,
)

NEUTRAL_SCORE = 50
BUCKETS_PER_DOUBLING = 32


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``. A null value stays null; a null bound is ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket about 2% wide. Doubles span about 2,100 powers of two, bounding the bucket count."""
    exponent = least(log2(F.abs(value)), lit(1024))
    return signum(value) * floor((exponent + 1075) * BUCKETS_PER_DOUBLING)


def change(value: Column | str, base: Column | str) -> Column:
    """Return the fractional change from ``base`` to ``value``, or null if ``base`` is null or zero."""
    return try_divide(value, base) - 1


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is null or zero."""
    return change(value, base) * 100


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def market_health(
    volume: Column | str, volatility: Column | str, score: Column | str
) -> Column:
    """Compute traded notional, discounted for high volatility and low sentiment.

    Null volume and volatility default to 0 and a null score to neutral, so the result is never
    null. It is not clamped: a volatility above 1 makes it negative.
    """
    volatility_factor = 1 - coalesce(volatility, lit(0.0))
    sentiment_factor = coalesce(score, lit(NEUTRAL_SCORE)) / 100
    return coalesce(volume, lit(0)) * volatility_factor * sentiment_factor
