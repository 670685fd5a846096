"""Full return histories as arrays, for models that process each symbol's time series sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct


def collect_return_histories(prices: DataFrame, min_returns: int) -> DataFrame:
    """Collect date-ordered ``dates`` and ``returns`` arrays for each symbol with at least ``min_returns`` returns.

    A symbol has at most one bar per day, so array size is bounded by the number of calendar days.
    """
    sorted_returns = sort_array(collect_list(struct("date", "returns")))
    histories = (
        prices.filter(col("returns").isNotNull())
        .groupBy("symbol")
        .agg(sorted_returns.alias("days"))
    )
    return histories.filter(size("days") >= min_returns).select(
        "symbol", col("days.date").alias("dates"), col("days.returns").alias("returns")
    )
