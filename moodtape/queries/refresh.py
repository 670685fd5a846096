"""Queries that build, incrementally update and publish the stored tables."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodtape.distributed.sieve import bloom_left_join
from moodtape.operators.validation import EmptyInputError
from moodtape.plans import audit, publish, refresh, reports, updates
from moodtape.queries.inputs import AUDIT_TIME, UPDATE_TIME, QueryInputs
from moodtape.schemas import (
    AUDIT_LOG,
    BAR_KEY,
    COMBINED_METRICS,
    DATA_TABLES,
    PRICE_DATA,
    SENTIMENT_INDEX,
)
from moodtape.sources.bar_files import FORMAT_OPTIONS, write_bar_files
from moodtape.sources.database import get_session_database
from moodtape.sources.scratch import create_scratch_folder
from moodtape.sources.sentiment_answers import (
    write_payload_files,
    get_latest_full_history,
)

MONTHLY_OVERVIEW = """
    WITH bars AS (
        SELECT trunc(date, 'month') AS month, count(*) AS bars, count(DISTINCT symbol) AS symbols
        FROM price_data GROUP BY 1),
    scores AS (
        SELECT trunc(date, 'month') AS month, avg(fear_greed) AS mean_score FROM sentiment_index GROUP BY 1),
    health AS (
        SELECT trunc(date, 'month') AS month, avg(market_health) AS mean_health FROM combined_metrics GROUP BY 1),
    audits AS (
        SELECT trunc(date(timestamp), 'month') AS month, sum(issues_found) AS issues FROM audit_log GROUP BY 1)
    SELECT month, coalesce(bars, 0) AS bar_count, coalesce(symbols, 0) AS symbol_count,
        mean_score, mean_health, coalesce(issues, 0) AS issues
    FROM bars FULL JOIN scores USING (month) FULL JOIN health USING (month) FULL JOIN audits USING (month)
"""
UNSCORED_DAYS = """
    SELECT date, bar_count FROM (SELECT date, count(*) AS bar_count FROM price_data GROUP BY date)
    LEFT ANTI JOIN sentiment_index USING (date)
"""


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three data tables from the landed feeds and return the combined table."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    refresh.full_refresh(
        store, inputs.price_bars, inputs.sentiment_feed, inputs.tracked_symbols
    )
    return store.read(COMBINED_METRICS)


def refresh_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the combined table from raw API responses; the result is empty if either source has no usable data."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    with suppress(EmptyInputError):
        refresh.refresh_from_responses(
            store,
            inputs.price_downloads,
            inputs.sentiment_payloads,
            inputs.tracked_symbols,
        )
    return store.read_or_empty(COMBINED_METRICS)


def refresh_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the combined table from landed CSV, JSON and Parquet bar files and sentiment payload files."""
    inputs = QueryInputs(spark, folder)
    landing_dir = create_scratch_folder(spark, "landing")
    bar_folders = {
        file_format: landing_dir / file_format for file_format in FORMAT_OPTIONS
    }
    write_bar_files(inputs.price_bars, bar_folders)
    write_payload_files(inputs.sentiment_payloads, landing_dir / "answers")
    store = inputs.empty_store()
    with suppress(EmptyInputError):
        refresh.refresh_from_files(
            store, bar_folders, landing_dir / "answers", inputs.tracked_symbols
        )
    return store.read_or_empty(COMBINED_METRICS)


def release_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals of the released reports after each stage: refresh, upsert of updates, second release."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    tracked_symbols = inputs.tracked_symbols
    watchlists = inputs.watchlists
    audit.nightly_run(
        store,
        inputs.price_bars,
        inputs.sentiment_feed,
        tracked_symbols,
        AUDIT_TIME,
        watchlists=watchlists,
    )
    stage_totals = {"first": reports.released_totals(store)}
    updates.upsert_price_corrections(store, inputs.price_updates, tracked_symbols)
    stage_totals["between"] = reports.released_totals(store)
    audit.release_dashboard(store, watchlists, UPDATE_TIME)
    stage_totals["second"] = reports.released_totals(store)
    return reduce(
        DataFrame.union,
        (
            totals.select(lit(stage).alias("stage"), "*")
            for stage, totals in stage_totals.items()
        ),
    )


def nightly_run(
    spark: SparkSession, folder: str, night: datetime = AUDIT_TIME
) -> DataFrame:
    """Load the existing audit log, run the refresh, audit and release, and return the updated log."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    audit.adopt_audit_log(store, inputs.audit_log)
    audit.nightly_run(
        store, inputs.price_bars, inputs.sentiment_feed, inputs.tracked_symbols, night
    )
    return store.read(AUDIT_LOG, released=True)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append the updates dated after each symbol's last stored date and return the new rows."""
    inputs = QueryInputs(spark, folder)
    return updates.incremental_refresh(
        inputs.refreshed_store(), inputs.price_updates, inputs.tracked_symbols
    )


def upsert_price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the price updates and return the combined table with each bar labeled inserted, updated or kept."""
    inputs = QueryInputs(spark, folder)
    store = inputs.refreshed_store()
    upserted_df = updates.upsert_price_corrections(
        store, inputs.price_updates, inputs.tracked_symbols
    )
    actions_df = upserted_df.select(*BAR_KEY, "action").filter("action <> 'kept'")
    return bloom_left_join(store.read(COMBINED_METRICS), actions_df, BAR_KEY).fillna(
        {"action": "kept"}
    )


def restate_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars restated by the latest sentiment history, with their old and new scores."""
    inputs = QueryInputs(spark, folder)
    restated_df = updates.restate_sentiment(
        inputs.refreshed_store(), inputs.sentiment_payloads
    )
    return restated_df.select(
        *BAR_KEY, "rows_replaced", "old_score", "fear_greed", "market_health"
    )


def merge_sentiment_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all archived sentiment payloads into the score history and return the result."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    store.replace(SENTIMENT_INDEX, inputs.scores)
    return updates.merge_sentiment_payloads(store, inputs.sentiment_payloads)


def chronological_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the combined history as numbered rows in chronological order, for consumers that replay it."""
    inputs = QueryInputs(spark, folder)
    return reports.write_chronological_export(inputs.empty_store(), inputs.combined)


def analyst_sql(
    spark: SparkSession, folder: str, sql: str = MONTHLY_OVERVIEW
) -> DataFrame:
    """Run SQL against the four stored tables; the default query is a monthly overview of all of them."""
    inputs = QueryInputs(spark, folder)
    store = inputs.refreshed_store()
    audit.adopt_audit_log(store, inputs.audit_log)
    return reports.analyst_sql(store, sql)


def register_views(
    spark: SparkSession, folder: str, sql: str = UNSCORED_DAYS
) -> DataFrame:
    """Run SQL against views of the refresh output without storing it; the default query finds dates with no score."""
    inputs = QueryInputs(spark, folder)
    reports.register_views(
        refresh.MarketTables(inputs.prices, inputs.scores, inputs.combined)._asdict()
    )
    return spark.sql(sql)


def publish_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored tables and the audit log to the session's SQL database and return per-table row counts."""
    inputs = QueryInputs(spark, folder)
    database = get_session_database(spark)
    store = inputs.refreshed_store()
    tables = {table.name: store.read(table) for table in DATA_TABLES}
    return publish.publish_to_database(database, tables, inputs.audit_log)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price table and read it back with its declared schema."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    store.replace(PRICE_DATA, inputs.prices)
    return store.read(PRICE_DATA)


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored sentiment table with the source's latest full history and return it."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    store.replace(SENTIMENT_INDEX, inputs.scores)
    store.replace(SENTIMENT_INDEX, get_latest_full_history(inputs.sentiment_payloads))
    return store.read(SENTIMENT_INDEX)


def append_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append the historical audit records to a new store and return its audit log."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    audit.adopt_audit_log(store, inputs.audit_log)
    return store.read(AUDIT_LOG)
