"""Iterative sigma clipping, which computes a threshold that is robust to outliers.

Clipping can take dozens of iterations, and scanning the data for each would be wasteful. Instead,
Spark aggregates the values into a histogram with exact moments per bucket, and the iterations run
on those buckets. Only buckets that straddle a threshold are split by another scan. Once no bucket
straddles a threshold, the results are exact.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, var_pop, when

from moodtape.functions.numeric import clamp, finite, log_bucket
from moodtape.sources.scratch import materialize, create_small_dataframe

STEPS_SCHEMA = (
    "round_no int, value_count bigint, mean double, threshold double, removed bigint"
)

_BUCKETS_PER_SPLIT = 512


@dataclass(frozen=True)
class _BucketStats:
    low: float
    high: float
    count: int
    mean: float
    variance: float


class _ClippingStep(NamedTuple):
    value_count: int
    mean: float
    threshold: float
    removed: int


def sigma_clip_threshold(
    df: DataFrame, column: str = "volatility", sigmas: float = 3.0
) -> DataFrame:
    """Remove values above the mean plus ``sigmas`` standard deviations until convergence; return one row per step."""
    values = materialize(df.select(finite(col(column)).alias("value")).dropna())
    buckets = _summarise_buckets(values, log_bucket(col("value")))
    while True:
        steps, buckets_to_split = _simulate_clipping(buckets, sigmas)
        if not buckets_to_split:
            step_rows = [(round_no, *step) for round_no, step in enumerate(steps, 1)]
            return create_small_dataframe(df.sparkSession, STEPS_SCHEMA, step_rows)
        buckets = [
            bucket for bucket in buckets if bucket not in buckets_to_split
        ] + _split_buckets(values, buckets_to_split)


def _summarise_buckets(
    values: DataFrame, bucket_key: Column | str
) -> list[_BucketStats]:
    low, high = F.min("value"), F.max("value")
    agg_exprs = (
        low,
        high,
        F.count("*"),
        clamp(avg("value"), low, high),
        var_pop("value"),
    )
    return [
        _BucketStats(*row[1:])
        for row in values.groupBy(bucket_key).agg(*agg_exprs).collect()
    ]


def _split_buckets(values: DataFrame, buckets: set[_BucketStats]) -> list[_BucketStats]:
    value = col("value")
    sub_bucket_ids = (
        when(
            value.between(bucket.low, bucket.high),
            floor(
                (value - bucket.low) / (bucket.high - bucket.low) * _BUCKETS_PER_SPLIT
            )
            + index * (_BUCKETS_PER_SPLIT + 1),
        )
        for index, bucket in enumerate(buckets)
    )
    return _summarise_buckets(
        values.withColumn("part", coalesce(*sub_bucket_ids)).dropna(), "part"
    )


def _simulate_clipping(
    buckets: list[_BucketStats], sigmas: float
) -> tuple[list[_ClippingStep], set[_BucketStats]]:
    """Clip whole buckets at a time, and return the steps and the buckets that straddle a threshold."""
    steps, buckets_to_split = [], set()
    while buckets:
        count = sum(bucket.count for bucket in buckets)
        mean = math.fsum(bucket.count / count * bucket.mean for bucket in buckets)
        variance = math.fsum(
            bucket.count / count * (bucket.variance + (bucket.mean - mean) ** 2)
            for bucket in buckets
        )
        threshold = mean + sigmas * math.sqrt(variance)
        buckets_to_split |= {
            bucket for bucket in buckets if bucket.low <= threshold < bucket.high
        }
        buckets = [bucket for bucket in buckets if bucket.mean <= threshold]
        steps.append(
            _ClippingStep(
                count, mean, threshold, count - sum(bucket.count for bucket in buckets)
            )
        )
        if not steps[-1].removed:
            break
    return steps, buckets_to_split
