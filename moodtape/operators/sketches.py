"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from moodtape.operators.bars import normalize_dated_bars

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_symbols(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per month, per year and overall.

    Yearly and overall estimates are unions of the monthly HyperLogLog sketches, so each row is sketched once.
    """
    monthly_sketches = (
        normalize_dated_bars(landed)
        .groupBy(_truncate_to_month("date"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("symbol"), HLL_PRECISION).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "date"), HLL_PRECISION).alias("bars"),
        )
    )
    month_str = col("month").cast("string")
    periods = monthly_sketches.withColumn(
        "period",
        explode(array(month_str.substr(1, 7), month_str.substr(1, 4), lit("all"))),
    )
    return periods.groupBy("period").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_count"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("bar_count"),
    )


def approx_volatility_quantiles(
    prices: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of volatility per month across all symbols."""
    quantiles = percentile_approx(
        "volatility", list(QUANTILES.values()), round(1 / rank_error)
    )
    grouped_by_month = prices.filter(col("volatility").isNotNull()).groupBy(
        _truncate_to_month("date")
    )
    return grouped_by_month.agg(
        count("*").alias("value_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_heavy_symbols(landed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters per landing month: every symbol with at least ``min_share`` of rows, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to keep
    the error below a quarter of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    num_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    monthly_top_k = landed.groupBy(_truncate_to_month("landed_at")).agg(
        count("*").alias("month_rows"),
        expr(f"approx_top_k(symbol, {top_k}, {num_counters})").alias("top"),
    )
    candidates = monthly_top_k.select(
        "month", inline("top").alias("symbol", "estimated_rows"), "month_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("month_rows")
    )


def _truncate_to_month(column: str) -> Column:
    return trunc(col(column).cast("date"), "month").alias("month")
