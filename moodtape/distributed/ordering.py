"""Order-dependent columns over groups of any size.

A window function processes each group in a single task. These helpers range-partition the rows into
blocks of similar size, run the window within each block, and carry state forward through one summary
row per block and group. Group-wide windows only see these summaries, at most one per shuffle partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from moodtape.distributed.partitions import get_shuffle_partitions
from moodtape.sources.scratch import checkpoint, materialize

SortOrder = Sequence[Column | str]

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches row order.
MAX_SORTED_PARTITIONS = 100_000
# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive global row number starting at 1. The result is sorted within and across partitions."""
    num_partitions = min(get_shuffle_partitions(df), MAX_SORTED_PARTITIONS)
    sorted_df = checkpoint(
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
    )
    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=1,
        )
    )
    # Passing the offsets as a JSON string takes a single JVM call regardless of the partition count.
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), spark_partition_id())
    return sorted_df.withColumn(
        output_col, offset + monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    )


def with_range_block_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a ``block`` id that is non-decreasing in ``order_by`` order.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` over the preceding rows of each group, 0 for the first row."""
    blocks = with_range_block_id(df, [*keys, *order_by])
    block_totals = blocks.groupBy(*keys, "block").agg(F.sum(value).alias("carried"))
    block_offsets = block_totals.withColumn(
        "carried", F.sum("carried").over(_preceding_rows_window(keys, ["block"]))
    )
    local_sum = F.sum(value).over(_preceding_rows_window([*keys, "block"], order_by))
    joined = blocks.join(block_offsets, [*keys, "block"])
    return joined.withColumn(
        output_col, zeroifnull(local_sum) + zeroifnull("carried")
    ).drop("block", "carried")


def with_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows of each group. ``order_by`` must have no ties."""
    blocks = with_range_block_id(df, [*keys, *order_by])
    sort_key = when(col(value_col).isNotNull(), struct(*order_by))
    last_per_block = blocks.groupBy(*keys, "block").agg(
        max_by(value_col, sort_key).alias("carried")
    )
    carry_forward = last_per_block.withColumn(
        "carried", last("carried", True).over(_preceding_rows_window(keys, ["block"]))
    )
    local_last = last(value_col, True).over(
        _preceding_rows_window([*keys, "block"], order_by)
    )
    joined = blocks.join(carry_forward, [*keys, "block"])
    return joined.withColumn(output_col, coalesce(local_last, "carried")).drop(
        "block", "carried"
    )


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
