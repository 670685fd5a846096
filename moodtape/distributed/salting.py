"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moodtape.distributed.partitions import spread

MAX_HOT_KEYS = 20_000
ROWS_PER_SALT = 250_000


class HotKeys:
    """The skewed values of ``key`` in ``rows``, with the number of salt buckets for each.

    The target bucket size is the larger of ``slice_rows`` and the total row count divided by
    ``MAX_HOT_KEYS``. A hot key has more rows than one bucket holds, so there are fewer than
    ``MAX_HOT_KEYS`` of them for any input size and they can be broadcast.
    """

    def __init__(self, rows: DataFrame, key: str, slice_rows: int = ROWS_PER_SALT):
        self._key = key
        key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
        bucket_size = greatest(
            lit(slice_rows), key_counts.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
        )
        salt_counts = key_counts.select(
            key, ceil(col("count") / bucket_size).alias("slices")
        )
        self._hot = broadcast(salt_counts.filter(col("slices") > 1))

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        spread_by: Sequence[str],
        also_on: Sequence[str] = (),
        fans_out: bool = False,
    ) -> DataFrame:
        """Perform a salted inner join on the key and ``also_on``.

        Hot-key rows in ``skewed_df`` are salted with a hash of ``spread_by``, and matching rows in
        ``other_df`` are replicated for every salt. Set ``fans_out`` when output size dominates the join's
        cost: both sides are then repartitioned by the salted key, even if one is broadcast.
        """
        num_salts = coalesce("slices", lit(1))
        salted = self._with_slices(skewed_df).withColumn(
            "salt", pmod(xxhash64(*spread_by), num_salts)
        )
        replicated = self._with_slices(other_df).withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_keys = [self._key, *also_on, "salt"]
        if fans_out:
            salted = spread(salted, *join_keys)
            replicated = spread(replicated, *join_keys)
        return (
            salted.drop("slices")
            .join(replicated.drop("slices"), join_keys)
            .drop("salt")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hot-key rows and the remaining rows, without shuffling either."""
        return rows.join(self._hot, self._key, "left_semi"), rows.join(
            self._hot, self._key, "left_anti"
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hot, self._key, "left")
