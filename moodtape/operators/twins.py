"""Market-wide search for highly correlated assets using locality-sensitive hashing (LSH).

Each return profile is hashed to a bit signature using 256 random hyperplanes (Charikar, 2002).
Profiles separated by a small angle differ in few bits and usually match on at least one band.
Only symbols and signatures are shuffled per band. Pairs that share a band are filtered by Hamming
distance, and only the remaining candidates are joined back to their profiles.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    from_json,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zip_with,
)

from moodtape.distributed.tiles import Arrays, to_numpy, compare_in_tiles
from moodtape.operators.profiles import (
    PROFILE_DAYS,
    fill_return_profiles,
    to_unit_vectors,
)
from moodtape.sources.scratch import materialize

SIGNATURE_BITS = 256
BLOCK_SYMBOLS = 1024


class LshLayout(NamedTuple):
    """LSH parameters: bits per band, number of bands and maximum Hamming distance between signatures."""

    bits: int
    bands: int
    max_distance: int


def approx_correlated_pairs(
    prices: DataFrame,
    min_corr: float = 0.95,
    miss_rate: float = 0.001,
    block_symbols: int = BLOCK_SYMBOLS,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs whose recent returns correlate by at least ``min_corr``, with their exact correlation.

    A pair at the threshold is missed with probability ``miss_rate``, more correlated pairs far less often.
    Oversized buckets are split into tiles, and all of their pairs are still compared.
    """

    @arrow_udf("struct<unit: array<double>, signature: array<bigint>>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(to_numpy(batch))
        sign_bits = (
            unit_vectors
            @ np.random.default_rng(seed).standard_normal(
                (PROFILE_DAYS, SIGNATURE_BITS)
            )
            > 0
        )
        columns = [
            _to_arrow_list_array(unit_vectors),
            _to_arrow_list_array(np.packbits(sign_bits, axis=1).view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["unit", "signature"])

    profiles = materialize(
        fill_return_profiles(prices)
        .withColumn("signed", compute_signatures("profile"))
        .select("symbol", "signed.*")
    )
    layout = choose_lsh_layout(profiles.count(), min_corr, miss_rate)
    pairs = _find_candidate_pairs(profiles.drop("unit"), layout, block_symbols, seed)
    for side in "ab":
        pairs = pairs.join(
            profiles.drop("signature").toDF(f"symbol_{side}", f"unit_{side}"),
            f"symbol_{side}",
        )
    dot_product = aggregate(
        zip_with("unit_a", "unit_b", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    correlations = pairs.select(
        "symbol_a", "symbol_b", least(dot_product, lit(1.0)).alias("corr")
    )
    return correlations.filter(col("corr") >= min_corr)


def choose_lsh_layout(symbols: int, min_corr: float, miss_rate: float) -> LshLayout:
    """Choose a band width that makes bucket collisions rare, and enough bands to meet ``miss_rate``."""
    bits = max(symbols, 1).bit_length() + 4
    flip_prob = math.acos(min_corr) / math.pi
    distances = np.arange(SIGNATURE_BITS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_BITS, distance)) for distance in distances]
    )
    distance_pmf = (
        binomial_coeffs
        * flip_prob**distances
        * (1 - flip_prob) ** (SIGNATURE_BITS - distances)
    )
    max_distance = int(np.searchsorted(distance_pmf.cumsum(), 1 - miss_rate / 2))
    band_miss_prob = 1 - (1 - distances[: max_distance + 1] / SIGNATURE_BITS) ** bits
    bands = next(
        n
        for n in count(1)
        if distance_pmf[: max_distance + 1] @ (1 - band_miss_prob**n) >= 1 - miss_rate
    )
    return LshLayout(bits, bands, max_distance)


def _find_candidate_pairs(
    signatures: DataFrame, layout: LshLayout, block_symbols: int, seed: int
) -> DataFrame:
    """Return the distinct symbol pairs whose signatures share a band and are within the maximum Hamming distance."""
    bit_positions = np.random.default_rng([seed, 1]).integers(
        SIGNATURE_BITS, size=(layout.bands, layout.bits)
    )
    masks = np.packbits(
        (bit_positions[:, :, None] == np.arange(SIGNATURE_BITS)).any(axis=1), axis=1
    ).view(np.int64)

    def filter_pairs(tile: Arrays, pair_mask: np.ndarray) -> Arrays:
        a, b = np.nonzero(pair_mask)
        diff_bits = tile["signature"][a] ^ tile["signature"][b]
        matches = np.flatnonzero(
            np.bitwise_count(diff_bits.view(np.uint64)).sum(axis=1)
            <= layout.max_distance
        )
        # Emit each pair only from its first matching band, which avoids a shuffle to deduplicate.
        for earlier_mask in masks[: tile["band"][0] if len(matches) else 0]:
            matches = matches[(diff_bits[matches] & earlier_mask).any(axis=1)]
        return {
            "symbol_a": tile["symbol"][a[matches]],
            "symbol_b": tile["symbol"][b[matches]],
        }

    bucket_keys = ["band", "bucket"]
    exploded_bands = posexplode(
        from_json(lit(str(masks.tolist())), "array<array<bigint>>")
    ).alias("band", "mask")
    bucket = xxhash64(
        *(
            col("signature")[word].bitwiseAND(col("mask")[word])
            for word in range(masks.shape[1])
        )
    )
    bucketed = (
        signatures.select("*", exploded_bands).withColumn("bucket", bucket).drop("mask")
    )
    bucket_sizes = bucketed.groupBy(bucket_keys).count().filter(col("count") > 1)
    block_counts = materialize(
        bucket_sizes.select(
            *bucket_keys, ceil(col("count") / block_symbols).alias("blocks")
        )
    )
    members = bucketed.join(block_counts, bucket_keys).withColumn(
        "block", pmod(xxhash64("symbol"), "blocks")
    )
    return compare_in_tiles(
        members, bucket_keys, filter_pairs, "symbol_a string, symbol_b string"
    )


def _to_arrow_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
