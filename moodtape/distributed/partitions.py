"""Partitioning helpers for compute-heavy stages with small inputs."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions. The explicit count stops AQE from coalescing small ones."""
    return df.repartition(get_shuffle_partitions(df), *keys)
