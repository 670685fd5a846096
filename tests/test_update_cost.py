"""Test that incremental updates read and rewrite only affected partitions and match a full refresh."""

import random
from pathlib import Path

import pytest

from moodtape.operators.features import add_features
from moodtape.operators.marks import symbol_marks
from moodtape.operators.scores import build_combined_metrics
from moodtape.plans.refresh import overwrite_market_tables
from moodtape.schemas import (
    BARS_SCHEMA,
    COMBINED_METRICS,
    FEED_SCHEMAS,
    PRICE_DATA,
    SCORES_SCHEMA,
    SENTIMENT_INDEX,
    SYMBOL_MARKS,
)
from moodtape.sources.parts import parse_partition
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.store import Store
from tests.builders import day, collect_sorted_rows
from tests.compare import assert_same_rows

SYMBOLS = ["DAILY", "HOLLOW", "SPARSE", "NEW"]


class SyntheticMarket:
    """Synthetic bars for January to August 2024, written to a two-bucket store and mirrored in a dict for comparison."""

    def __init__(self, spark, root):
        self.spark = spark
        self.store = Store(spark, root, buckets=2)
        self.bars = {("DAILY", n): (10.0 + n % 7, n) for n in range(1, 240)}
        # Close and volume are null from February to June.
        self.bars |= {
            ("HOLLOW", n): (None, None) if 31 < n < 183 else (5.0 + n % 3, n)
            for n in range(1, 240)
        }
        self.bars |= {("SPARSE", n): (1.0 + n % 11, n) for n in range(1, 240, 13)}
        scores_df = create_small_dataframe(
            spark, SCORES_SCHEMA, [(day(n), n % 100) for n in [*range(1, 240), 100]]
        )
        with self.store.change() as transaction:
            overwrite_market_tables(
                transaction, add_features(self.table(self.bars)), scores_df
            )

    def table(self, bars):
        rows = [
            (0, symbol, day(n), 1, 1, 1, *values)
            for (symbol, n), values in bars.items()
        ]
        return create_small_dataframe(self.spark, f"seq bigint, {BARS_SCHEMA}", rows)

    def apply(self, job, bars):
        self.bars |= bars
        job(self.store, self.table(bars), SYMBOLS)

    def assert_as_if_refreshed(self):
        expected_prices_df = add_features(self.table(self.bars).drop("seq"))
        assert_same_rows(self.store.read(PRICE_DATA), expected_prices_df)
        assert_same_rows(
            self.store.read(COMBINED_METRICS),
            build_combined_metrics(
                expected_prices_df, self.store.read(SENTIMENT_INDEX)
            ),
        )
        assert collect_sorted_rows(
            self.store.read(SYMBOL_MARKS)
        ) == collect_sorted_rows(symbol_marks(expected_prices_df))


@pytest.fixture
def market(spark, tmp_path):
    return SyntheticMarket(spark, str(tmp_path / "store"))


@pytest.fixture
def scanned(market, monkeypatch):
    """Record the partitions scanned from the two price tables after fixture setup."""
    partitions, original_scan = set(), Store.scan

    def recording_scan(store, table, partition_dirs):
        partitions.update(
            parse_partition(partition_dir)
            for partition_dir in partition_dirs
            if table.by_month
        )
        return original_scan(store, table, partition_dirs)

    monkeypatch.setattr(Store, "scan", recording_scan)
    return partitions


def summarize_partitions(partitions):
    return sorted({partition.month % 100 for partition in partitions}), len(
        {partition.bucket for partition in partitions}
    )


def get_superseded_partitions(store):
    return [
        parse_partition(path)
        for path in store.unused_paths()
        if f"/{COMBINED_METRICS.name}/" in path
    ]


def test_read_since_date_prunes_earlier_month_partitions(market):
    recent_df = market.store.read(COMBINED_METRICS, since=day(200))
    assert summarize_partitions(
        [parse_partition(str(Path(file).parent)) for file in recent_df.inputFiles()]
    )[0] == [7, 8]
    assert recent_df.count() == sum(n >= 200 for _, n in market.bars)
