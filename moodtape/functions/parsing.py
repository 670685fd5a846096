"""Strict parsers for string fields in raw API responses. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when

from moodtape.functions.times import to_utc_date


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise inline the expression into every filter on it."""
    return explode(array(value))


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``. Unlike ``$``, ``\\z`` rejects a trailing newline."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def epoch_day(text: Column) -> Column:
    """Parse epoch seconds into a UTC date, regardless of the session time zone.

    The ten-digit limit allows at most 115,741 dates, which bounds any table with one row per sentiment date.
    """
    return to_utc_date(full_match_or_null(text, "[0-9]{1,10}").cast("bigint"))


def score_value(text: Column) -> Column:
    """Parse an integer sentiment score. Range validation is left to the audit."""
    return full_match_or_null(text, "-?[0-9]{1,9}").cast("int")


def decimal_value(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Very large exponents overflow to infinity."""
    return full_match_or_null(
        text, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    ).cast("double")


def volume_value(text: Column) -> Column:
    """Parse an integer of up to 18 digits, which always fits in a bigint."""
    return full_match_or_null(text, "-?[0-9]{1,18}").cast("bigint")


def matches_date_format(text: Column) -> Column:
    """Return whether ``text`` starts with ``yyyy-MM-dd`` followed by a space or the end of the string."""
    return text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: |\z)")


def calendar_day(text: Column) -> Column:
    """Parse the date at the start of ``text``, or return null if it is not a valid calendar date."""
    return when(
        matches_date_format(text) & ~text.startswith("0000"),
        text.substr(1, 10).try_cast("date"),
    )
