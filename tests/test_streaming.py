"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moodtape.plans.alerts import ALERT_OUTBOX
from moodtape.queries import streams, streams_sql
from moodtape.schemas import FEED_SCHEMAS, SENTIMENT_INDEX
from moodtape.sources.scratch import create_small_dataframe
from moodtape.streaming import liquidity, monitors, runner, sentiment
from moodtape.streaming.replay import replay
from moodtape.streaming.runner import read_landing
from tests.awkward import write_feed
from tests.builders import day, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql


def timestamp_at_hour(hour):
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def make_bar(seq, symbol, day_number, arrival_hour, volume=1):
    date = day_number and timestamp_at_hour(24 * (day_number - 1))
    return (
        seq,
        symbol,
        date,
        1.0,
        1.0,
        1.0,
        1.0,
        volume,
        timestamp_at_hour(arrival_hour),
    )


def answer(payload_id, fetched_hour, day_number, score):
    """Build a synthetic sentiment API response with one record."""
    epoch_seconds = 1704067200 + 86400 * (day_number - 1)
    return (
        payload_id,
        timestamp_at_hour(fetched_hour),
        1,
        200,
        f'{{"data": [{{"value": {score}, "timestamp": {epoch_seconds}}}]}}',
    )


class LandingFolder:
    """A landing directory for test input files, with a streaming DataFrame that reads it."""

    def __init__(self, spark, parent_dir, feed):
        self.folder, self.feed = parent_dir / feed, feed
        self.folder.mkdir()
        self.stream = read_landing(spark, str(self.folder), FEED_SCHEMAS[feed])

    def drop(self, *rows):
        write_feed(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.feed, rows
        )


@pytest.fixture
def bars(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "price_bars")


@pytest.fixture
def answers(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "sentiment_payloads")


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_folder, monkeypatch, stop_at, name
):
    fail_after_commit_flags = [False, True]

    def replay_with_failures(archives, job, *args, waves):
        def fail_then_restart(*input_streams):
            stop_at(1, after=fail_after_commit_flags.pop())
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(*input_streams).awaitTermination()
            return job(*input_streams)

        replay(archives, fail_then_restart, *args, waves=waves)

    monkeypatch.setattr(streams, "replay", replay_with_failures)
    result = getattr(streams, name)(
        spark, awkward_folder, waves=len(fail_after_commit_flags)
    )
    assert not fail_after_commit_flags
    assert_same_rows(
        result, run_sql(getattr(streams_sql, name.upper()), awkward_folder)
    )


def test_liquidity_quarantines_late_rows_and_evicts_state_for_closed_days(store, bars):
    query = liquidity.stream_daily_liquidity(store, bars.stream, every="0 seconds")
    try:
        bars.drop(
            make_bar(1, "A", 1, 24, volume=5),
            make_bar(2, "A", 9, 24, volume=7),
            make_bar(3, "A", None, 24),
        )
        query.processAllAvailable()
        bars.drop(
            make_bar(4, "A", 1, 48, volume=50),
            make_bar(5, "B", 1, 71),
            make_bar(6, "C", 1, 72),
            make_bar(7, "A", 9, 200),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(liquidity.DAILY_LIQUIDITY)) == [
        (day(1), 2, 6),
        (day(9), 1, 7),
    ]
    assert collect_sorted_rows(store.read(liquidity.LATE_BARS).select("seq")) == [
        (3,),
        (6,),
    ]
    assert collect_sorted_rows(store.read(liquidity.COUNTED_BARS)) == [("A", day(9))]


def test_bars_are_buffered_while_sentiment_feed_lags(store, bars, answers):
    def run_and_count_pending():
        sentiment.stream_bar_sentiment(
            store, bars.stream, answers.stream
        ).awaitTermination()
        return store.read(sentiment.WAITING_BARS).count()

    bars.drop(
        make_bar(1, "A", 1, 24),
        make_bar(2, "A", 2, 48),
        make_bar(3, "B", 1, 120),
        make_bar(4, "C", 1, 121),
        make_bar(5, "A", 40, 960),
    )
    assert run_and_count_pending() == 5
    answers.drop(answer(1, 72, 1, 33), answer(2, 73, 1, 99), answer(3, 97, 4, 10))
    assert run_and_count_pending() == 1
    joined_df = sentiment.bar_sentiment(store).select("seq", "fear_greed")
    assert collect_sorted_rows(joined_df) == [
        (1, 33),
        (2, None),
        (3, 33),
        (4, None),
        (5, None),
    ]


def test_open_gap_is_closed_when_feed_resumes(store, bars):
    def run_and_collect_gaps():
        monitors.stream_feed_silences(store, bars.stream).awaitTermination()
        return collect_sorted_rows(monitors.find_feed_gaps(store))

    bars.drop(
        make_bar(1, "A", 1, 0), make_bar(2, "B", 1, 1), make_bar(3, "B", None, 72)
    )
    assert run_and_collect_gaps() == [("A", timestamp_at_hour(0), None)]
    bars.drop(make_bar(4, "A", 1, 80))
    assert run_and_collect_gaps() == [
        ("A", timestamp_at_hour(0), timestamp_at_hour(80))
    ]


def test_invalid_payloads_are_quarantined_once(store, answers):
    for payload_id in (1, 3):
        answers.drop(answer(payload_id, 0, 1, "null"), answer(payload_id + 1, 0, 1, 50))
        sentiment.stream_payload_quarantine(store, answers.stream).awaitTermination()
    quarantined_df = store.read(sentiment.STREAMED_INVALID_PAYLOADS).select(
        "payload_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [(1, "bad_record"), (3, "bad_record")]


def test_redelivered_audit_run_alerts_once(spark, store, tmp_path):
    audit_log = LandingFolder(spark, tmp_path, "audit_log")
    audit_runs = [
        ("Rule", 0, 4, timestamp_at_hour(1)),
        ("Rule", 0, 5, timestamp_at_hour(2)),
        ("Rule", 0, 6, timestamp_at_hour(3)),
    ]
    for batch in (audit_runs[:2], audit_runs):
        audit_log.drop(*batch)
        monitors.stream_audit_alerts(store, audit_log.stream).awaitTermination()
    alerts_df = store.read(ALERT_OUTBOX).select(
        "issues_found", "previous_issues", "state"
    )
    assert collect_sorted_rows(alerts_df) == [
        (4, None, "new"),
        (5, 4, "ongoing"),
        (6, 5, "ongoing"),
    ]


def test_landing_quality_counts_file_arriving_ten_days_late(store, bars):
    for seq, arrival_day in enumerate([12, 13, 2]):
        bars.drop(make_bar(seq, "A", 1, 24 * (arrival_day - 1)))
        monitors.stream_landing_quality(store, bars.stream).awaitTermination()
    counts_df = store.read(monitors.LANDING_QUALITY).select("date", "row_count")
    assert collect_sorted_rows(counts_df) == [(day(2), 1), (day(12), 1), (day(13), 1)]


def test_sentiment_stream_upserts_scores_without_changing_session_config(
    spark, store, answers, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    original_run_batches = runner.run_batches
    observed_values = []

    def spy_run_batches(store, job, stream, *args, **kwargs):
        observed_values.extend(
            session.conf.get(conf_key) for session in (spark, stream.sparkSession)
        )
        return original_run_batches(store, job, stream, *args, **kwargs)

    monkeypatch.setattr(runner, "run_batches", spy_run_batches)
    monkeypatch.setattr(runner, "DAILY_STATE_PARTITIONS", 1)
    store.replace(
        SENTIMENT_INDEX,
        create_small_dataframe(
            spark, SENTIMENT_INDEX.schema, [(day(1), 10), (day(2), 20)]
        ),
    )
    answers.drop(answer(1, 72, 2, 25), answer(2, 73, 3, 30))
    sentiment.stream_sentiment_index(store, answers.stream).awaitTermination()
    assert collect_sorted_rows(store.read(SENTIMENT_INDEX)) == [
        (day(1), 10),
        (day(2), 25),
        (day(3), 30),
    ]
    assert observed_values == [spark.conf.get(conf_key), "1"]
