"""End-to-end CLI tests, from argument parsing to stored tables."""

from datetime import date, datetime

import pytest

from moodtape.cli import main
from moodtape.schemas import AUDIT_LOG, COMBINED_METRICS, PRICE_DATA
from tests.awkward import generate_edge_case_feeds, write_feed
from tests.builders import collect_sorted_rows


def test_nightly_run_for_selected_symbols_is_queryable(
    spark, store, awkward_folder, tmp_path
):
    path_args = ["--input", awkward_folder, "--store", store.root.path]
    run_args = [
        "--symbols",
        "HOT",
        "FLAT",
        "--start",
        "2025-06-01",
        "--at",
        "2025-09-01T08:00+02:00",
    ]
    assert main(["nightly", *path_args, *run_args]) == 0
    assert (
        collect_sorted_rows(store.read(AUDIT_LOG).select("timestamp"))
        == [(datetime(2025, 9, 1, 6),)] * 7
    )

    sql = "SELECT count(DISTINCT symbol) AS n, min(date) AS first FROM price_data"
    output = str(tmp_path / "result")
    assert (
        main(["sql", sql, "--store", store.root.path, "--released", "--output", output])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(2, date(2025, 6, 1))]

    panel_args = [
        "--store",
        store.root.path,
        "--released",
        "--symbols",
        "FLAT",
        "--lookback",
        "20",
        "--momentum",
        "7",
    ]
    assert (
        main(["query", "top_movers", *panel_args, "--output", f"{output}-panel"]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}-panel").select("symbol", "position")
    ) == [("FLAT", 1)]
    assert (
        main(["show", "watchlist_trends", "--store", store.root.path, "--released"])
        == 0
    )


def test_stream_ingests_available_files(spark, store, awkward_folder, tmp_path):
    write_feed(
        tmp_path / "price_bars.parquet" / "first.parquet",
        "price_bars",
        generate_edge_case_feeds()["price_bars"],
    )
    assert (
        main(["load-sentiment", "--input", awkward_folder, "--store", store.root.path])
        == 0
    )
    assert (
        main(
            [
                "stream",
                "refresh",
                "--input",
                str(tmp_path),
                "--store",
                store.root.path,
                "--symbols",
                "FLAT",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(store.read(PRICE_DATA).select("symbol").distinct()) == [
        ("FLAT",)
    ]
    assert not store.read(COMBINED_METRICS).dropna(subset=["fear_greed"]).isEmpty()


def test_exits_nonzero_when_there_is_no_data(spark, store, awkward_folder):
    assert (
        main(
            [
                "refresh",
                "--input",
                awkward_folder,
                "--store",
                store.root.path,
                "--symbols",
                "NEVER",
            ]
        )
        == 1
    )
    assert main(["audit", "--store", store.root.path]) == 1


def test_queries_are_listed_and_run_by_name(spark, awkward_folder, capsys):
    assert main(["queries"]) == 0
    assert "max_drawdown" in capsys.readouterr().out
    assert main(["query", "missing_symbols", "--input", awkward_folder]) == 0
    assert "no_usable_date" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", awkward_folder])
    with pytest.raises(SystemExit):
        main(["query", "daily_health", "--input", awkward_folder, "--lookback", "5"])
