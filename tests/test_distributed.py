"""Tests that skew-resistant operators match their naive equivalents, with thresholds low enough to force every split."""

import random
import statistics
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    last,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from moodtape.distributed.components import connected_components
from moodtape.distributed.median import aggregate_with_median
from moodtape.distributed.ordering import (
    with_preceding_value,
    with_row_number,
    with_preceding_sum,
)
from moodtape.distributed.salting import HotKeys
from moodtape.distributed.tiles import compare_in_tiles
from moodtape.operators import comovement
from moodtape.queries import watchlists_sql
from moodtape.sources.scratch import materialize, create_small_dataframe
from tests.builders import series, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_median_is_exact_for_ties_outliers_and_odd_or_even_counts(spark):
    rng = random.Random(1)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(60_000)],
        "odd": [rng.paretovariate(0.2) for _ in range(20_001)],
        "mostly zero": [rng.choice([0, 0, rng.gauss(0, 1)]) for _ in range(9000)],
        "two values": [1.0] * 3000 + [5.0] * 3000,
        "tie below the middle": [0.0] * 3000 + [rng.uniform(1, 2) for _ in range(3000)],
        "tie above the middle": [9.0] * 3000 + [rng.uniform(1, 2) for _ in range(3000)],
        **{
            f"size {size}": [rng.random() for _ in range(size)]
            for size in (*range(1, 12), 499, 500, 501, 1000, 1001)
        },
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    values_df = materialize(
        create_small_dataframe(spark, "name string, value double", rows).repartition(7)
    )
    medians_df = aggregate_with_median(
        values_df, ["name"], "value", "median", F.max("value"), values_per_task=5
    )
    expected = [
        (name, statistics.median(values), max(values))
        for name, values in groups.items()
    ]
    assert collect_sorted_rows(medians_df) == sorted(
        [*expected, ("no values", None, None)]
    )


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(
        spark.range(1000).select((col("id") * 37 % 250).alias("key")), ["key"]
    )
    assert numbered_df.collect() == [
        (position // 4, position + 1) for position in range(1000)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_preceding_sum_and_value_match_window_functions(spark, many_partitions):
    key = when(col("id") % 3 > 0, -1).otherwise(col("id") % 7).alias("key")
    df = spark.range(3000).select(
        key, "id", when(col("id") % 701 == 5, col("id")).alias("rare")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_sum(df, ["key"], ["id"], col("rare"), "total"),
        df.withColumn("total", zeroifnull(F.sum("rare").over(preceding_window))),
    )
    assert_same_rows(
        with_preceding_value(df, ["key"], ["id"], "rare", "last"),
        df.withColumn("last", last("rare", True).over(preceding_window)),
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, many_partitions):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 500)
    )
    other_df = spark.range(800).select(
        (col("id") % 400).alias("key"), col("id").alias("other")
    )
    joined_df = HotKeys(skewed_df, "key", slice_rows=20).join(
        skewed_df, other_df, spread_by=["id"], fans_out=True
    )
    assert_same_rows(joined_df, skewed_df.join(other_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_connected_components_of_chain_and_star_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(60)]
    star_edges = [(500, n) for n in range(100, 400)]
    edges_df = create_small_dataframe(
        spark,
        "a int, b int",
        [*chain_edges, *star_edges, (900, 901), (901, 900), (900, 900)],
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    assert sorted(row.nodes for row in components_df.collect()) == [
        [*range(61)],
        [*range(100, 400), 500],
        [900, 901],
    ]


def test_tiles_compare_each_pair_once(spark, many_partitions):
    def emit_pairs(tile, pair_mask):
        a, b = np.nonzero(pair_mask)
        return {"a": tile["symbol"][a], "b": tile["symbol"][b]}

    large_group = [f"L{n:02}" for n in range(23)]
    small_group = ["S1", "S2"]
    rows = (
        [(1, s, n % 4, 5) for n, s in enumerate(large_group)]
        + [(2, s, 0, 1) for s in small_group]
        + [(3, "ALONE", 0, 1)]
    )
    members_df = create_small_dataframe(
        spark, "id long, symbol string, block long, blocks long", rows
    )
    pairs_df = compare_in_tiles(members_df, ["id"], emit_pairs, "a string, b string")
    assert collect_sorted_rows(pairs_df) == [
        *combinations(large_group, 2),
        *combinations(small_group, 2),
    ]


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        (
            comovement.watchlist_pair_correlation,
            watchlists_sql.WATCHLIST_PAIR_CORRELATION,
        ),
        (comovement.comovement_groups, watchlists_sql.COMOVEMENT_GROUPS),
    ],
    ids=["pairs", "groups"],
)
def test_multi_block_watchlists_match_reference_sql(awkward, view, sql):
    assert_same_rows(
        view(awkward.featured_bars, awkward.watchlists, block_symbols=3),
        run_sql(sql, awkward.folder),
    )


def test_pair_correlation_uses_only_overlapping_days(spark):
    base_returns = list(np.random.default_rng(0).normal(0, 0.01, 91))
    returns = {
        "A": [1e9, *base_returns[1:]],
        "B": [None, *base_returns[1:36]],
        "FLAT": [0.3] * 36 + base_returns[36:],
    }
    watchlists_df = create_small_dataframe(
        spark,
        "watchlist_id long, symbols array<string>",
        [(1, ["A", "B"]), (2, ["B", "FLAT"])],
    )
    pairs_df = comovement.watchlist_pair_correlation(
        series(spark, "returns double", returns), watchlists_df
    )
    assert collect_sorted_rows(pairs_df) == [
        ("A", "B", 1, 35, pytest.approx(1, abs=1e-12)),
        ("B", "FLAT", 1, 35, None),
    ]
