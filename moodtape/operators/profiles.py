"""Return profiles: fixed-length vectors of each symbol's recent returns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from moodtape.operators.scope import DEFAULT_LOOKBACK_DAYS, latest_date

PROFILE_DAYS = DEFAULT_LOOKBACK_DAYS + 1


def build_return_profiles(prices: DataFrame) -> DataFrame:
    """Collect returns for the 91 days ending on the market's ``last_date``, for each symbol with a bar in that range.

    The ``profile`` array is ordered from oldest to newest, with nulls for missing returns.
    """
    with_age = prices.withColumn("last_date", latest_date(prices)).withColumn(
        "age", datediff("last_date", "date")
    )
    return_maps = (
        with_age.filter(col("age") < PROFILE_DAYS)
        .groupBy("symbol", "last_date")
        .agg(
            map_from_entries(collect_list(struct("age", "returns"))).alias("by_age"),
            count("returns").alias("return_count"),
        )
    )
    ages = sequence(lit(PROFILE_DAYS - 1), lit(0))
    return return_maps.withColumn(
        "profile", transform(ages, lambda age: try_element_at("by_age", age))
    ).drop("by_age")


def fill_return_profiles(
    prices: DataFrame, min_returns: int = 60, keep_constant: bool = False
) -> DataFrame:
    """Return zero-filled profiles with at least ``min_returns`` returns, dropping constant profiles by default."""
    filled = (
        build_return_profiles(prices)
        .filter(col("return_count") >= min_returns)
        .withColumn(
            "profile", transform("profile", lambda value: coalesce(value, lit(0.0)))
        )
        .drop("return_count")
    )
    return (
        filled
        if keep_constant
        else filled.filter(array_min("profile") < array_max("profile"))
    )


def to_unit_vectors(profiles: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalize filled profiles so that the dot product of any two is their correlation."""
    centred = profiles - profiles.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
