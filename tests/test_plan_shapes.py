"""Regression tests for the physical plan properties that queries need to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import explode, lit, sequence

from moodtape.operators import market, series, twins
from moodtape.operators.features import history_tails
from moodtape.queries.catalog import QUERIES
from moodtape.schemas import COMBINED_METRICS
from moodtape.sources import bar_files
from moodtape.sources.scratch import materialize


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.select("*").explain(mode)
    return output.getvalue()


def test_refresh_deduplicates_before_shuffle_and_sorts_once(awkward):
    plan = explain_plan(awkward.combined)
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, date", plan)) == 1
    assert plan.count("Sort [") == 1
    assert (
        "partial_min_by" in plan
        and "SortAggregate" not in plan
        and "SortMergeJoin" not in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(awkward):
    plan = explain_plan(market.daily_volume(awkward.combined), "formatted")
    assert "GreaterThanOrEqual(date,2020-01-01T00:00)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,date:timestamp_ntz,volume:bigint>"
        in plan
    )
    assert "Window" not in plan


@pytest.mark.parametrize(
    "operator", [series.latest_snapshot, market.daily_movers, history_tails]
)
def test_top_n_limit_is_applied_before_shuffle(awkward, operator):
    assert re.search(
        r"WindowGroupLimit .*, Partial",
        explain_plan(operator(materialize(awkward.prices))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_health",
        "scope_counts",
        "default_symbols",
        "watchlist_tail_risk",
        "volatility_outliers",
        "audit_replay",
    ],
)
def test_large_inputs_avoid_nested_loop_joins_global_windows_and_python_udfs(
    spark, awkward_folder, many_partitions, name
):
    plan = explain_plan(QUERIES[name](spark, awkward_folder))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_reading_landed_files_splits_skewed_partitions(
    awkward, many_partitions, tmp_path, capsys
):
    skewed_df = awkward.price_bars.filter("symbol = 'HOT'").withColumn(
        "seq", explode(sequence(lit(1), lit(30)))
    )
    folders = {"parquet": str(tmp_path / "landed")}
    bar_files.write_bar_files(
        awkward.price_bars.union(skewed_df).repartition(8), folders
    )
    bars = bar_files.read_prices(awkward.spark, folders, awkward.tracked_symbols)
    bars.toArrow()
    bars.explain()
    assert "skew=true" in capsys.readouterr().out


def test_return_profiles_are_not_replicated_per_lsh_band(awkward, monkeypatch):
    captured_dfs = []
    original_compare = twins.compare_in_tiles
    monkeypatch.setattr(
        twins,
        "compare_in_tiles",
        lambda df, *args: captured_dfs.append(df) or original_compare(df, *args),
    )
    twins.approx_correlated_pairs(awkward.featured_bars)
    assert not any("double" in dtype for _, dtype in captured_dfs[0].dtypes)
    assert len(captured_dfs[0].first().signature) == 4
