"""Principal components of the market's recent returns."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.distributed.tiles import to_numpy
from moodtape.operators.profiles import (
    PROFILE_DAYS,
    fill_return_profiles,
    to_unit_vectors,
)
from moodtape.sources.scratch import create_small_dataframe

FACTORS_SCHEMA = "factor int, date date, loading double, variance_share double"


def market_factors(prices: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the top ``num_factors`` principal components of the symbols' standardised return profiles.

    Each task computes partial sums of its profiles' outer products, which Spark then aggregates. Only
    the 91 x 91 mean matrix is decomposed on the driver. Each factor's sign is chosen so that its
    largest loading by magnitude is positive.
    """
    schema = "cell long, total double, profiles long, last_date date"
    matrix_entries = (
        fill_return_profiles(prices)
        .select("last_date", "profile")
        .mapInArrow(_sum_outer_products, schema)
        .groupBy("cell", "last_date")
        .agg((F.sum("total") / F.sum("profiles")).alias("mean"))
        .collect()
    )
    loadings = []
    if matrix_entries:
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(
                [entry.mean for entry in sorted(matrix_entries)], (PROFILE_DAYS, -1)
            )
        )
        dates = [
            matrix_entries[0].last_date - timedelta(offset)
            for offset in reversed(range(PROFILE_DAYS))
        ]
        for factor in range(1, num_factors + 1):
            component = eigenvectors[:, -factor] * np.sign(
                max(eigenvectors[:, -factor], key=abs)
            )
            loadings += [
                (factor, day, float(value), float(eigenvalues[-factor]))
                for day, value in zip(dates, component)
            ]
    return create_small_dataframe(prices.sparkSession, FACTORS_SCHEMA, loadings)


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_unit_vectors(to_numpy(batch["profile"]))
        total = (vectors.T @ vectors).ravel()
        yield pa.record_batch(
            {
                "cell": np.arange(total.size),
                "total": total,
                "profiles": np.full(total.size, len(vectors)),
                "last_date": pa.repeat(batch["last_date"][0], total.size),
            }
        )
