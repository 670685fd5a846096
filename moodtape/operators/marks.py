"""Per-symbol high-water marks that determine which months of stored history an update must read.

A month is a *checkpoint* for a symbol (listed in ``firm_months``) if it has a non-null volume and enough
closes to fill the volatility window. Data before a checkpoint cannot affect features after it, regardless of
nulls or gaps, so a change only requires recomputing from the previous checkpoint to the next one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    sequence,
    sort_array,
    when,
    year,
)

from moodtape.operators.features import VOLATILITY_WINDOW_BARS


def to_month_index(date_col: Column | str = "date") -> Column:
    """Convert a date to the number of months since January of year 0."""
    return 12 * year(date_col) + F.month(date_col) - 1


def symbol_marks(
    prices: DataFrame, previous_marks: DataFrame | None = None
) -> DataFrame:
    """Compute ``first_date``, the last date as ``mark``, and ``firm_months`` for each symbol in ``prices``.

    If ``previous_marks`` is given, ``prices`` may contain a subset of a symbol's months, but each must be complete.
    """
    is_checkpoint = (count("close") >= VOLATILITY_WINDOW_BARS) & (count("volume") > 0)
    monthly_stats = prices.groupBy("symbol", to_month_index().alias("month")).agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        is_checkpoint.alias("is_firm"),
    )
    symbol_stats = monthly_stats.groupBy("symbol").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        collect_list("month").alias("seen"),
        collect_list(when(col("is_firm"), col("month"))).alias("firm"),
    )
    first_date = col("first")
    last_date = col("last")
    checkpoints = col("firm")
    if previous_marks is not None:
        symbol_stats = symbol_stats.join(previous_marks, "symbol", "left")
        first_date = least(first_date, "first_date")
        last_date = greatest(last_date, "mark")
        checkpoints = coalesce(
            concat(array_except("firm_months", "seen"), checkpoints), checkpoints
        )
    return symbol_stats.select(
        "symbol",
        first_date.alias("first_date"),
        last_date.alias("mark"),
        sort_array(checkpoints).alias("firm_months"),
    )


def get_tail_months(marks: DataFrame) -> DataFrame:
    """Return each symbol's months from its last checkpoint onward, which is all the history new bars need."""
    start_month = coalesce(array_max("firm_months"), to_month_index("first_date"))
    return _add_month_start_date(
        marks.select(
            "symbol",
            explode(sequence(start_month, to_month_index("mark"))).alias("month"),
        )
    )


def get_months_to_recompute(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the months to recompute for each symbol when ``bars`` are merged in.

    Months not flagged as ``affected`` are lookback context only; their recomputed features should be discarded.
    """
    changed_symbols = (
        bars.groupBy("symbol")
        .agg(collect_set(to_month_index()).alias("touched"))
        .join(marks, "symbol", "left")
    )
    with_checkpoints = changed_symbols.withColumn(
        "firm", array_except("firm_months", "touched")
    )
    changed_month = col("changed")
    start_month = coalesce(
        array_max(F.filter("firm", lambda month: month < changed_month)),
        to_month_index("first_date"),
    )
    end_month = coalesce(
        array_min(F.filter("firm", lambda month: month > changed_month)),
        to_month_index("mark"),
    )
    month_range = sequence(
        least(start_month, changed_month), greatest(end_month, changed_month)
    )
    months = with_checkpoints.withColumn("changed", explode("touched")).withColumn(
        "month", explode(month_range)
    )
    return _add_month_start_date(
        months.groupBy("symbol", "month").agg(
            bool_or(col("month") >= changed_month).alias("affected")
        )
    )


def _add_month_start_date(months: DataFrame) -> DataFrame:
    """Add the first day of each month as ``date``."""
    return months.withColumn(
        "date", make_date(floor(col("month") / 12), pmod("month", 12) + 1, lit(1))
    )
