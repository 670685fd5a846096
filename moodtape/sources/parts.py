"""Partition large tables by month and by a hash bucket of the symbol, and prune those partitions.

The folder name encodes the partition: ``part=m202403_b7of16`` is March 2024, bucket 7 of 16. A name that
omits the month or bucket matches any value for it, so one table can mix different partition layouts.
"""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    pmod,
    xxhash64,
    year,
    zeroifnull,
)

from moodtape.schemas import Table

PARTITION_COLUMN = "part"

_PARTITION_PATH_PATTERN = re.compile(
    rf"(?:/{PARTITION_COLUMN}=(?:m(-?\d+))?_?(?:b(\d+)of(\d+))?)?$"
)


class Partition(NamedTuple):
    """The partition values encoded in a folder name."""

    month: int | None
    bucket: int
    buckets: int


def parse_partition(folder: str) -> Partition:
    """Parse the partition values from a folder path."""
    month, bucket, num_buckets = _PARTITION_PATH_PATTERN.search(folder).groups()
    return Partition(month and int(month), int(bucket or 0), int(num_buckets or 1))


def partition_name_expr(table: Table, num_buckets: int) -> Column | None:
    """Return an expression for each row's partition name, or None if the table is unpartitioned."""
    components = [concat(lit("m"), _month_partition_expr())] * table.by_month
    if table.by_symbol and num_buckets > 1:
        components.append(
            concat(lit("b"), _symbol_bucket_expr(num_buckets), lit(f"of{num_buckets}"))
        )
    return concat_ws("_", *components) if components else None


def prune_partitions_by_keys(folders: list[str], keys: DataFrame) -> list[str]:
    """Return the folders that may contain the ``date`` and ``symbol`` values in ``keys``. Both columns are optional.

    Only distinct months and bucket numbers are collected to the driver.
    """

    def get_layout(partition: Partition) -> tuple[bool, int]:
        return partition.month is not None and "date" in keys.columns, (
            partition.buckets if "symbol" in keys.columns else 1
        )

    def collect_partition_values(
        by_month: bool, num_buckets: int
    ) -> set[tuple[int, int]]:
        if not by_month and num_buckets == 1:
            return {(0, 0)}
        values_df = keys.select(
            _month_partition_expr() if by_month else lit(0),
            _symbol_bucket_expr(num_buckets) if num_buckets > 1 else lit(0),
        )
        return set(map(tuple, values_df.toDF("month", "bucket").distinct().collect()))

    def may_contain_keys(partition: Partition) -> bool:
        by_month, num_buckets = get_layout(partition)
        return (
            partition.month if by_month else 0,
            partition.bucket % num_buckets,
        ) in values_by_layout[by_month, num_buckets]

    values_by_layout = {
        layout: collect_partition_values(*layout)
        for layout in {get_layout(parse_partition(folder)) for folder in folders}
    }
    return [folder for folder in folders if may_contain_keys(parse_partition(folder))]


def prune_partitions_before(folders: list[str], min_date: date) -> list[str]:
    """Return the folders that may contain rows dated on or after ``min_date``."""
    folder_months = ((folder, parse_partition(folder).month) for folder in folders)
    return [
        folder
        for folder, month in folder_months
        if month is None or month >= 100 * min_date.year + min_date.month
    ]


def _month_partition_expr() -> Column:
    return zeroifnull(100 * year("date") + F.month("date"))


def _symbol_bucket_expr(num_buckets: int) -> Column:
    return pmod(xxhash64("symbol"), lit(num_buckets))
