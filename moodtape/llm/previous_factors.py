"""Longest-previous-factor arrays (Crochemore and Ilie, 2008) for one bucket of suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 8192


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix ``data[start:]`` with any listed before it.

    The best match is always the nearest earlier suffix to the left or to the right in suffix array
    order. Lengths are capped at ``max_length``, and every suffix must be at least that many bytes long.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(
        prefixes.view(f"S{max_length}").ravel(), kind="stable"
    ).astype(np.int32)
    prev_smaller = previous_smaller_indices(suffix_array)
    next_smaller = (
        len(suffix_array) - 1 - previous_smaller_indices(suffix_array[::-1])[::-1]
    )

    factors = np.zeros(len(suffix_array), np.int64)
    for neighbours in (prev_smaller, next_smaller):
        valid_ranks = np.flatnonzero(
            (neighbours >= 0) & (neighbours < len(suffix_array))
        )
        for batch_start in range(0, len(valid_ranks), _COMPARE_BATCH_SIZE):
            batch = valid_ranks[batch_start : batch_start + _COMPARE_BATCH_SIZE]
            suffixes = suffix_array[batch]
            lcp_lengths = _common_prefix_lengths(
                prefixes[suffixes], prefixes[suffix_array[neighbours[batch]]]
            )
            factors[suffixes] = np.maximum(factors[suffixes], lcp_lengths)
    return factors


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1 if there is none.

    Values must be distinct and non-negative. Uses binary lifting over a sparse table of range minima
    to skip ranges whose minimum is larger than the element.
    """
    sparse_table = [np.concatenate([np.array([-1], values.dtype), values])]
    while (stride := 1 << (len(sparse_table) - 1)) < len(values):
        prev_level = sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [
                    prev_level[:stride],
                    np.minimum(prev_level[stride:], prev_level[:-stride]),
                ]
            )
        )
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level].take(positions) > values) * (1 << level)
    return positions - 1


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)
