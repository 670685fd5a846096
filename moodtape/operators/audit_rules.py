"""The seven data quality rules, and queries for the rows that violate them.

Each rule returns one row of ``rule_name``, ``record_count`` and ``issues_found``, even for empty
tables, and reads only the one or two columns that it needs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from moodtape.functions.labels import is_valid_score
from moodtape.functions.stats import SPREADS, outlier_threshold
from moodtape.operators.scope import get_distinct_dates, count_rows_per_symbol
from moodtape.schemas import BAR_KEY

MAX_AGE_DAYS = 2


def run_audit(
    prices: DataFrame, scores: DataFrame, combined: DataFrame, as_of: datetime
) -> DataFrame:
    """Run all seven rules and return audit log rows timestamped with ``as_of`` (UTC, truncated to seconds)."""
    rule_results = [
        audit_missing_dates(combined),
        audit_duplicates(combined),
        audit_negative_values(prices),
        audit_volatility_outliers(combined),
        audit_consistency(combined),
        audit_freshness(combined, as_of),
        audit_value_ranges(scores, combined),
    ]
    timestamp = lit(f"{as_of:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    return reduce(DataFrame.union, rule_results).withColumn("timestamp", timestamp)


def audit_missing_dates(combined: DataFrame) -> DataFrame:
    """Count the calendar days in the date range, and those with no row for any symbol."""
    expected_days = datediff(F.max("date"), F.min("date")) + 1
    return _build_rule_result(
        "Missing Dates",
        get_distinct_dates(combined),
        expected_days,
        expected_days - count("date"),
    )


def audit_duplicates(combined: DataFrame) -> DataFrame:
    """Count the (symbol, date) keys that have more than one row."""
    return _build_count_result("Duplicate Records", find_duplicate_records(combined))


def audit_negative_values(prices: DataFrame) -> DataFrame:
    """Count the bars with a negative close or volume. Zeros and nulls are not flagged."""
    return _build_count_result("Negative Values", find_negative_bars(prices))


def audit_volatility_outliers(
    combined: DataFrame, spread: str = "variance", multiplier: float = 3.0
) -> DataFrame:
    """Count the rows whose volatility is an outlier.

    The audit log has historically used variance as the spread measure, which flags far more rows than
    three standard deviations would. Pass ``stddev`` to use the standard deviation instead.
    """
    return _build_count_result(
        "Volatility Outliers", volatility_outliers(combined, [spread], multiplier)
    )


def audit_consistency(combined: DataFrame) -> DataFrame:
    """Report the number of symbols and the difference between the largest and smallest per-symbol row counts."""
    return _build_rule_result(
        "Data Consistency",
        count_rows_per_symbol(combined),
        count("*"),
        F.max("row_count") - F.min("row_count"),
    )


def audit_freshness(
    combined: DataFrame, as_of: datetime, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Report the age of the latest date in days, with one issue if the data is stale or empty."""
    age_days = datediff(lit(as_of.date()), F.max("date"))
    return _build_rule_result(
        "Data Freshness",
        combined,
        age_days,
        when(age_days <= max_age_days, 0).otherwise(1),
    )


def audit_value_ranges(scores: DataFrame, combined: DataFrame) -> DataFrame:
    """Report the number of range checks and the total count of out-of-range scores and negative volatilities."""
    checks = [
        scores.filter(~is_valid_score(col("fear_greed"))),
        combined.filter(col("volatility") < 0),
    ]
    violations = reduce(DataFrame.union, (df.select("date") for df in checks))
    return _build_rule_result(
        "Value Range Validation", violations, lit(len(checks)), count("*")
    )


def find_duplicate_records(combined: DataFrame) -> DataFrame:
    """Return duplicated (symbol, date) keys, with the minimum and maximum of the scores that caused the duplicates."""
    return (
        combined.groupBy(BAR_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("fear_greed").alias("min_score"),
            F.max("fear_greed").alias("max_score"),
        )
        .filter(col("row_count") > 1)
    )


def find_negative_bars(prices: DataFrame) -> DataFrame:
    """Return the bars with a negative close or volume."""
    return prices.filter((col("close") < 0) | (col("volume") < 0))


def find_range_violations(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per negative close, negative volume and out-of-range score."""
    value_columns = [
        col(name).cast("double").alias(name) for name in ("close", "volume")
    ]
    negative_values = (
        find_negative_bars(prices)
        .unpivot(BAR_KEY, value_columns, "field", "value")
        .filter(col("value") < 0)
    )
    invalid_scores = scores.filter(~is_valid_score(col("fear_greed"))).select(
        lit("fear_greed").alias("field"),
        "date",
        col("fear_greed").cast("double").alias("value"),
    )
    return negative_values.unionByName(invalid_scores, allowMissingColumns=True).select(
        "field", *BAR_KEY, "value"
    )


def volatility_outliers(
    combined: DataFrame,
    spreads: Sequence[str] = tuple(SPREADS),
    multiplier: float = 3.0,
) -> DataFrame:
    """For each spread measure, return rows with volatility above the pooled mean plus ``multiplier`` times the spread."""
    thresholds = [
        struct(
            lit(spread).alias("spread"),
            outlier_threshold("volatility", spread, multiplier).alias("threshold"),
        )
        for spread in spreads
    ]
    with_thresholds = combined.select(
        *BAR_KEY,
        "volatility",
        combined.agg(array(*thresholds)).scalar().alias("limits"),
    )
    outliers = with_thresholds.select("*", inline("limits")).filter(
        col("volatility") > col("threshold")
    )
    return outliers.select("spread", *BAR_KEY, "volatility", "threshold")


def _build_rule_result(
    rule_name: str, df: DataFrame, record_count: Column, issues_found: Column
) -> DataFrame:
    return df.agg(
        lit(rule_name).alias("rule_name"),
        zeroifnull(record_count).cast("bigint").alias("record_count"),
        zeroifnull(issues_found).cast("bigint").alias("issues_found"),
    )


def _build_count_result(rule_name: str, violations: DataFrame) -> DataFrame:
    return _build_rule_result(rule_name, violations, count("*"), count("*"))
