"""Exact medians for groups too large for one task.

Spark's ``median`` holds every distinct value of a group in memory. Clamping the values to a range
that contains the median preserves the result and reduces the number of distinct values. While the
range holds too many values, a histogram locates the bucket containing the median, and that bucket
becomes the next range. Six such passes exhaust the precision of a double.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from moodtape.functions.numeric import clamp, log_bucket
from moodtape.sources.scratch import materialize

VALUES_PER_TASK = 100_000

_NUM_SLICES = 16
_NUM_BUCKETS = 1024


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Group by non-null ``keys`` and compute the exact median of ``value_col`` as ``output_col``, plus ``extra_aggs``.

    ``df`` is scanned several times and never fully shuffled, so it should be cheap to read.
    """
    value = col(value_col)
    low = col("bracket_low")
    high = col("bracket_high")
    bounds = df.groupBy(*keys).agg(count(value).alias("inside"))
    bounded_df = df
    clamped_value = value
    bucket = log_bucket(value)
    while not bounds.filter(col("inside") > values_per_task).isEmpty():
        bounds = materialize(
            _find_median_buckets(
                bounded_df.filter(value.isNotNull()), keys, value, bucket
            )
        )
        # Salt the join key so large groups don't cause skew if Spark shuffles instead of broadcasting.
        replicated = bounds.drop("inside").withColumn(
            "slice", explode(sequence(lit(0), lit(_NUM_SLICES - 1)))
        )
        salted = df.withColumn("slice", pmod(F.hash(*df.columns), lit(_NUM_SLICES)))
        bounded_df = salted.join(replicated, [*keys, "slice"], "left").drop("slice")
        clamped_value = clamp(value, low, high)
        linear_bucket = floor(
            zeroifnull(try_divide(value - low, high - low)) * _NUM_BUCKETS
        )
        bucket = (
            when(value < low, -1)
            .when(value > high, _NUM_BUCKETS + 1)
            .otherwise(linear_bucket)
        )
    return bounded_df.groupBy(*keys).agg(
        median(clamped_value).alias(output_col), *extra_aggs
    )


def _find_median_buckets(
    df: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    """Return each group's tightest histogram bounds on the median, and the most distinct values ``inside`` them."""
    histogram = df.groupBy(*keys, bucket.alias("cell")).agg(
        count("*").alias("size"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )
    running_window = Window.partitionBy(*keys).orderBy("least")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("size").over(running_window),
            "half": F.sum("size").over(group_window) / 2,
        }
    )
    median_buckets = cumulative.filter(
        col("half").between(col("reached") - col("size"), col("reached"))
    )
    # If the median falls between two buckets, the lower one's max and the upper one's min are the two middle values.
    upper_bucket_min = F.max("least")
    lower_bucket_max = F.min("most")
    return median_buckets.groupBy(*keys).agg(
        least(upper_bucket_min, lower_bucket_max).alias("bracket_low"),
        greatest(upper_bucket_min, lower_bucket_max).alias("bracket_high"),
        when(upper_bucket_min < lower_bucket_max, F.sum("size"))
        .otherwise(0)
        .alias("inside"),
    )
