"""Tests that large loads and updates minimize shuffling and write the same rows as the small-write path."""

import re

import pytest

from moodtape.distributed import sieve
from moodtape.operators import bars
from moodtape.queries import refresh, refresh_sql, streams
from moodtape.schemas import COMBINED_METRICS, PRICE_DATA
from moodtape.sources import bar_files
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.store import Change
from tests.builders import day, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.test_plan_shapes import explain_plan


@pytest.fixture
def writes(monkeypatch):
    """Force the store's large-write path and capture the last DataFrame written to each table."""
    written_dfs, original_write = {}, Change._write

    def write_spy(change, table, df, keep):
        written_dfs[table] = df
        return original_write(change, table, df, keep)

    monkeypatch.setattr("moodtape.sources.store.SMALL_WRITE_BYTES", 0)
    monkeypatch.setattr(Change, "_write", write_spy)
    return written_dfs


def test_large_refresh_sorts_once_and_writes_without_repartitioning(awkward, writes):
    store = awkward.refreshed_store()
    assert (
        "REBALANCE" not in explain_plan(writes[PRICE_DATA])
        and explain_plan(writes[PRICE_DATA]).count("Sort [") == 1
    )
    assert not re.search(r"\bExchange", explain_plan(writes[COMBINED_METRICS]))
    assert_same_rows(store.read(COMBINED_METRICS), awkward.combined)


def test_saturated_bloom_filter_does_not_load_untracked_symbols(awkward, monkeypatch):
    monkeypatch.setattr(sieve.KeyBloomFilter, "candidates", lambda _, df: df)
    assert_same_rows(awkward.refreshed_store().read(PRICE_DATA), awkward.prices)


@pytest.mark.parametrize("flood_rows", [1, 4, 100])
def test_first_bars_are_independent_of_skew_threshold(spark, monkeypatch, flood_rows):
    monkeypatch.setattr(bars, "FLOOD_ROWS", flood_rows)
    rows = [(seq, "HOT", day(seq % 2), float(seq)) for seq in (5, 3, 3, 8, 2, 9)]
    rows += [
        (None, "A", day(1), 1.0),
        (7, "A", day(1), None),
        (None, "A", day(2), 2.0),
        (1, "A", None, 3.0),
    ]
    raw_df = create_small_dataframe(
        spark,
        "seq bigint, symbol string, date date, close double",
        [*rows, (4, None, day(1), 4.0)],
    )
    assert collect_sorted_rows(
        bars.get_first_bars_by_symbol(raw_df)
    ) == collect_sorted_rows(bars.get_first_bars(raw_df))


@pytest.mark.parametrize(("words", "passing"), [(1, 10_000), (sieve.SIEVE_WORDS, 1000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, passing):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    left_df = spark.range(10_000)
    right_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id", "id * 2 AS twice")
    candidates_df, unmatched_df = sieve.KeyBloomFilter(right_df, ["id"]).split(left_df)
    assert (candidates_df.count(), unmatched_df.count()) == (passing, 10_000 - passing)
    edge_case_df = create_small_dataframe(
        spark, "id int, twice bigint", [(None, 1), (10, 2)]
    )
    left_df = left_df.union(edge_case_df.select("id"))
    right_df = right_df.union(edge_case_df)
    assert collect_sorted_rows(
        sieve.bloom_left_join(left_df, right_df, ["id"])
    ) == collect_sorted_rows(left_df.join(right_df, "id", "left"))


def test_upsert_rewrites_unchanged_rows_without_shuffle(spark, awkward_folder, writes):
    merged_df = refresh.upsert_price_corrections(spark, awkward_folder)
    for df in (writes[PRICE_DATA], writes[COMBINED_METRICS]):
        plan_above_scan = explain_plan(df).partition("FileScan")[0]
        assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan
    assert_same_rows(
        merged_df, run_sql(refresh_sql.UPSERT_PRICE_CORRECTIONS, awkward_folder)
    )


def test_large_micro_batch_is_written_without_extra_shuffle(awkward, writes):
    streamed_df = streams.stream_refresh(awkward.spark, awkward.folder)
    for df in (writes[PRICE_DATA], writes[COMBINED_METRICS]):
        existing_rows_plan, _, new_rows_plan = explain_plan(df).rpartition("\n   +- ")
        assert "\n+- Union" in existing_rows_plan and not re.search(
            r"\bExchange", new_rows_plan
        )
    assert_same_rows(streamed_df, awkward.combined)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_compress_to_under_half_size(awkward, tmp_path, file_format):
    folder = tmp_path / "landed"
    bar_files.write_bar_files(awkward.price_bars, {file_format: str(folder)})
    (uncompressed_bytes,) = (
        awkward.spark.read.text(str(folder))
        .selectExpr("sum(octet_length(value))")
        .first()
    )
    assert (
        sum(file.stat().st_size for file in folder.glob("part-*"))
        < uncompressed_bytes / 2
    )
    parsed_df = bar_files.read_bar_files_permissive(
        awkward.spark, {file_format: str(folder)}
    )
    assert_same_rows(parsed_df.drop("line", "file"), awkward.price_bars)
