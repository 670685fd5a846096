"""Pairwise return correlations and co-movement groups for watchlist symbols.

The return profiles of a watchlist's symbols are compared in bounded-size tiles using matrix
products. This avoids a self-join on daily returns, and only the results are emitted as rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    sort_array,
)

from moodtape.distributed.components import connected_components
from moodtape.distributed.salting import HotKeys
from moodtape.distributed.tiles import Arrays, compare_in_tiles
from moodtape.operators.profiles import build_return_profiles
from moodtape.operators.watchlist_scopes import (
    LISTINGS_PER_SLICE,
    distinct_watchlist_symbols,
)
from moodtape.sources.scratch import materialize

MIN_OVERLAP_DAYS = 30
SYMBOLS_PER_BLOCK = 256

# A sum of squared deviations this small relative to the sum of squares is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


def watchlist_pair_correlation(
    prices: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_OVERLAP_DAYS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Correlate recent returns for symbol pairs that share a watchlist and overlap by at least ``min_days`` days."""

    def correlate_tile(tile: Arrays, pair_mask: np.ndarray) -> Arrays:
        overlap_days, corr = _compute_pairwise_correlations(tile["profile"])
        a, b = np.nonzero(pair_mask & (overlap_days >= min_days))
        symbols = tile["symbol"]
        return {
            "a": symbols[a],
            "b": symbols[b],
            "lists": tile["lists"][a],
            "days": overlap_days[a, b],
            "corr": corr[a, b],
        }

    members = _build_watchlist_profile_blocks(
        build_return_profiles(prices), watchlists, min_days, block_symbols
    )
    pairs = compare_in_tiles(
        members,
        ["list_id"],
        correlate_tile,
        "a string, b string, lists long, days long, corr double",
    )
    return pairs.groupBy(col("a").alias("symbol_a"), col("b").alias("symbol_b")).agg(
        F.sum("lists").alias("watchlist_count"),
        F.max("days").alias("day_count"),
        F.max("corr").alias("corr"),
    )


def comovement_groups(
    prices: DataFrame,
    watchlists: DataFrame,
    min_corr: float = 0.7,
    min_days: int = MIN_OVERLAP_DAYS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group recently traded symbols into connected components of highly correlated pairs that share a watchlist.

    Each group is identified by its minimum symbol, and an isolated symbol forms its own group. Each
    tile emits at most one edge per symbol, regardless of how many of its pairs are correlated.
    """

    def build_tile_edges(tile: Arrays, pair_mask: np.ndarray) -> Arrays:
        overlap_days, corr = _compute_pairwise_correlations(tile["profile"])
        roots = _label_connected_components(
            pair_mask & (overlap_days >= min_days) & (corr >= min_corr)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return {"a": tile["symbol"][roots[non_roots]], "b": tile["symbol"][non_roots]}

    profiles = materialize(build_return_profiles(prices))
    members = _build_watchlist_profile_blocks(
        profiles, watchlists, min_days, block_symbols
    )
    edges = compare_in_tiles(
        members, ["list_id"], build_tile_edges, "a string, b string"
    ).distinct()
    labels = materialize(
        connected_components(edges).withColumnRenamed("node", "symbol")
    )
    groups = labels.groupBy("component").agg(
        F.min("symbol").alias("lowest"), count("*").alias("size")
    )
    symbol_groups = HotKeys(labels, "component").join(
        labels, groups, spread_by=["symbol"]
    )
    return (
        profiles.select("symbol")
        .join(symbol_groups, "symbol", "left")
        .select(
            "symbol",
            coalesce("lowest", "symbol").alias("group_symbol"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _build_watchlist_profile_blocks(
    profiles: DataFrame, watchlists: DataFrame, min_days: int, block_symbols: int
) -> DataFrame:
    """Split each distinct symbol set into blocks of profiles; ``lists`` counts the watchlists with that set."""
    symbol_sets = watchlists.groupBy(
        sort_array(distinct_watchlist_symbols()).alias("symbols")
    ).agg(F.min("watchlist_id").alias("list_id"), count("*").alias("lists"))
    listings = symbol_sets.filter(size("symbols") > 1).select(
        "list_id",
        "lists",
        ceil(size("symbols") / block_symbols).alias("blocks"),
        posexplode("symbols").alias("place", "symbol"),
    )
    eligible_profiles = profiles.filter(col("return_count") >= min_days).select(
        "symbol", "profile"
    )
    members = HotKeys(listings, "symbol", LISTINGS_PER_SLICE).join(
        listings, eligible_profiles, spread_by=["list_id"]
    )
    return members.withColumn("block", col("place") % col("blocks")).drop("place")


def _compute_pairwise_correlations(
    returns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's count of shared non-NaN days and its correlation over them (NaN if undefined)."""
    present = (~np.isnan(returns)).astype(float)
    # Centre on the median to keep the sums accurate when an outlier falls on a day missing from the other row.
    medians = np.sort(returns, axis=1)[
        np.arange(len(returns)), present.sum(axis=1).astype(int) // 2
    ]
    centred = np.where(present, returns - medians[:, None], 0.0)
    overlap_days = present @ present.T
    sums = centred @ present.T
    sum_squares = centred**2 @ present.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_deviations = sum_squares - sums**2 / overlap_days
        norms = np.sqrt(
            np.where(
                sum_sq_deviations > _ROUNDING_TOLERANCE * sum_squares,
                sum_sq_deviations,
                np.nan,
            )
        )
        corr = (centred @ centred.T - sums * sums.T / overlap_days) / (norms * norms.T)
    return overlap_days.astype(np.int64), np.clip(corr, -1.0, 1.0)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the minimum index in its connected component."""
    adjacency = adjacency | adjacency.T
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels[next_labels]
