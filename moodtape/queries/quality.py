"""Data quality queries: audit rules, row-level violations and audit log history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodtape.operators import audit_log, audit_rules, coverage, scope, validation
from moodtape.operators.scores import build_combined_metrics
from moodtape.plans import audit
from moodtape.plans.refresh import MarketTables
from moodtape.queries.inputs import AUDIT_TIME, QueryInputs
from moodtape.sources.scratch import materialize


def run_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Run the seven audit rules on the stored tables and return the rows appended to the audit log."""
    return audit.run_audit(QueryInputs(spark, folder).refreshed_store(), as_of)


def audit_total(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the total number of issues found by an audit."""
    return audit_log.audit_total(
        audit_rules.run_audit(*_build_market_tables(QueryInputs(spark, folder)), as_of)
    )


def audit_missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Check for calendar dates with no rows."""
    return audit_rules.audit_missing_dates(QueryInputs(spark, folder).combined)


def audit_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Check for duplicate (symbol, date) keys."""
    return audit_rules.audit_duplicates(QueryInputs(spark, folder).combined)


def audit_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check for negative close prices and volumes."""
    return audit_rules.audit_negative_values(QueryInputs(spark, folder).prices)


def audit_volatility_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Check for volatility outliers."""
    return audit_rules.audit_volatility_outliers(QueryInputs(spark, folder).combined)


def audit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that all symbols have the same row count."""
    return audit_rules.audit_consistency(QueryInputs(spark, folder).combined)


def audit_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check data freshness based on the age of the latest date."""
    return audit_rules.audit_freshness(QueryInputs(spark, folder).combined, as_of)


def audit_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check for out-of-range sentiment scores and negative volatility."""
    inputs = QueryInputs(spark, folder)
    return audit_rules.audit_value_ranges(inputs.scores, inputs.combined)


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar dates missing from the price history and from the sentiment history."""
    inputs = QueryInputs(spark, folder)
    price_gaps_df, sentiment_gaps_df = (
        coverage.missing_dates(df).select(lit(source).alias("source"), "date")
        for source, df in (
            ("prices", inputs.tracked_bars),
            ("sentiment", inputs.scores),
        )
    )
    return price_gaps_df.union(sentiment_gaps_df)


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracked symbols for which a refresh would load no rows."""
    inputs = QueryInputs(spark, folder)
    return coverage.missing_symbols(inputs.price_bars, inputs.tracked_symbols)


def symbol_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date gaps in each symbol's history, distinguishing them from market-wide outages."""
    return coverage.symbol_gaps(QueryInputs(spark, folder).price_bars)


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored symbols in order, with their row counts, date ranges and row count shortfall."""
    return coverage.symbol_coverage(QueryInputs(spark, folder).combined)


def symbol_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return each tracked symbol's latest date, flagging stale feeds that the market-wide check misses."""
    inputs = QueryInputs(spark, folder)
    return coverage.symbol_freshness(
        inputs.price_bars, inputs.tracked_symbols, as_of.date()
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late and out-of-order bar arrivals per symbol."""
    return coverage.feed_lateness(QueryInputs(spark, folder).price_bars)


def audit_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the gap, consistency and freshness checks as of each past month end."""
    return coverage.audit_replay(QueryInputs(spark, folder).price_bars)


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate (symbol, date) keys in the combined table."""
    return audit_rules.find_duplicate_records(QueryInputs(spark, folder).combined)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that violate the negative-value and value-range rules."""
    inputs = QueryInputs(spark, folder)
    return audit_rules.find_range_violations(inputs.tracked_bars, inputs.scores)


def volatility_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volatility outliers for the audit's variance threshold and for a three-sigma threshold."""
    return audit_rules.volatility_outliers(QueryInputs(spark, folder).combined)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each column of the price, sentiment and combined tables."""
    return validation.null_profile(
        _build_market_tables(QueryInputs(spark, folder))._asdict()
    )


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the negative close prices and volumes that a refresh would load."""
    return validation.negative_counts(QueryInputs(spark, folder).prices)


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted symbols available in the dashboard."""
    return scope.list_symbols(QueryInputs(spark, folder).tracked_bars)


def observed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct dates on which any tracked symbol has a bar."""
    return scope.get_distinct_dates(QueryInputs(spark, folder).tracked_bars)


def last_update_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored symbol's latest date, the high-water mark for an incremental refresh."""
    return scope.get_last_update_date(
        QueryInputs(spark, folder).tracked_bars, by=["symbol"]
    )


def rows_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-symbol row counts that the consistency rule compares."""
    return scope.count_rows_per_symbol(QueryInputs(spark, folder).combined)


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 audit log rows with row numbers and their total outstanding issues."""
    return audit_log.audit_trail(QueryInputs(spark, folder).audit_log)


def recent_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 audit log rows unmodified."""
    return audit_log.recent_audits(QueryInputs(spark, folder).audit_log)


def outstanding_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total issue count across the latest 20 audit log rows."""
    return audit_log.outstanding_issues(QueryInputs(spark, folder).audit_log)


def audit_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return issue totals per audit run, flagging runs with no issues."""
    return audit_log.audit_run_totals(QueryInputs(spark, folder).audit_log)


def audit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log rows that report at least one issue."""
    return audit_log.audit_alerts(QueryInputs(spark, folder).audit_log)


def audit_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failures of each audit rule into incidents."""
    return audit_log.audit_incidents(QueryInputs(spark, folder).audit_log)


def _build_market_tables(inputs: QueryInputs) -> MarketTables:
    """Build the price, sentiment and combined tables, materializing prices so features are computed only once."""
    prices_df = materialize(inputs.prices)
    return MarketTables(
        prices_df, inputs.scores, build_combined_metrics(prices_df, inputs.scores)
    )
