"""Number formatting for reports.

All formatters round the double's exact binary value half to even and ignore the JVM locale.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    rint,
    when,
)

from moodtape.functions.numeric import finite

# (suffix, threshold) pairs for compact numbers, largest first.
UNITS = (("T", 1e12), ("B", 1e9), ("M", 1e6), ("K", 1e3))
NULL_PLACEHOLDER = "—"

_LIMB_BASE = 2**62


def format_fixed_point(
    value: Column, places: int, grouped: bool = False, plus: str = ""
) -> Column:
    """Format ``value`` with ``places`` decimals, and thousands separators if ``grouped``; null if not finite.

    Negative values keep their minus sign even when they round to zero. Others are prefixed with ``plus``.
    """
    magnitude = F.abs(finite(value.cast("double")))
    if places:
        fraction = format_number(magnitude % 1, places)
        integer_part = magnitude - magnitude % 1 + fraction.startswith("1").cast("int")
        decimals = fraction.substr(2, places + 1)
    else:
        integer_part = rint(magnitude)
        decimals = lit("")
    digits = _format_grouped_digits(integer_part)
    sign = when(value < 0, "-").otherwise(plus)
    return concat(sign, digits if grouped else replace(digits, lit(",")), decimals)


def dollars(value: Column, places: int = 2) -> Column:
    """Format a dollar amount, such as ``$1,234.50`` or ``$-5.00``."""
    return concat(lit("$"), format_fixed_point(value, places, grouped=True))


def format_percent(value: Column, places: int = 2, plus: str = "") -> Column:
    """Format a value that is already a percentage, such as ``1.23%``."""
    return concat(format_fixed_point(value, places, plus=plus), lit("%"))


def format_compact_number(value: Column, prefix: str = "") -> Column:
    """Format a compact number such as ``$1.2B``. The unit is chosen before rounding; null renders as a dash."""
    magnitude = F.abs(value.cast("double"))
    suffix = coalesce(
        *(when(magnitude >= threshold, label) for label, threshold in UNITS)
    )
    divisor = coalesce(
        *(when(magnitude >= threshold, threshold) for _, threshold in UNITS)
    )
    formatted = coalesce(
        concat(format_fixed_point(value / divisor, 1), suffix),
        format_fixed_point(value, 0),
    )
    return coalesce(concat(lit(prefix), formatted), lit(NULL_PLACEHOLDER))


def _format_grouped_digits(integer_part: Column) -> Column:
    """Format an integer-valued double. Java zero-pads after 17 digits, so a decimal is used to get up to 38."""
    high = (integer_part / float(_LIMB_BASE)).try_cast("bigint").cast("decimal(19,0)")
    low = (integer_part % float(_LIMB_BASE)).try_cast("bigint")
    return coalesce(
        format_number(high * lit(Decimal(_LIMB_BASE)) + low, 0),
        format_number(integer_part, 0),
    )
