"""Hashed word n-gram feature vectors for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from moodtape.llm.batches import tokenize_words

# Whitespace is the delimiter. A token is either a run of letters and digits or a run of ASCII punctuation.
_BYTE_CLASSES = bytes(
    0 if value <= 0x20 else 1 if value > 0x7F or chr(value).isalnum() else 2
    for value in range(256)
)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_START, _AGAIN = np.uint64(1), np.uint64(2)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]`` at the same slice of ``indices``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector. All rows must be non-empty."""
        return np.add.reduceat(weights[self.indices] * self.values, self.offsets[:-1])


def ngram_features(texts: pa.Array, max_words: int, bits: int) -> SparseRows:
    """Return unit vectors over ``2 ** bits`` buckets, holding the square root of each bucket's relative n-gram frequency.

    Case is preserved. Each text is prefixed with a start token, whose relative frequency encodes the
    text length. A word equal to the previous word is replaced with a repeat token, so consecutive
    repetition produces the same features in any language.
    """
    words = tokenize_words(texts, _BYTE_CLASSES, lower=False)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    tokens = np.insert(
        np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[words.codes],
        words.firsts[:-1],
        _START,
    )
    tokens[1:][(tokens[1:] == tokens[:-1]) & (tokens[1:] != _START)] = _AGAIN
    row_ids = np.repeat(np.arange(len(texts)), np.diff(words.firsts) + 1)

    keys = []
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for shift in range(max_words):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint64(31) ^ tokens[shift:]
        ) * _HASH_FACTOR
        buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
        keys.append(
            (row_ids[shift:] << bits | buckets)[
                row_ids[shift:] == row_ids[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
    totals = np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
    return SparseRows(offsets, keys & ((1 << bits) - 1), np.sqrt(counts / totals))
