"""An FM-index (Ferragina and Manzini, 2000) over one shard's word codes, with vectorized phrase search."""

import numpy as np

from moodtape.llm.batches import sizes_to_offsets

SAMPLE_RATE = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``symbols`` must end in a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(4 - len(packed) % 4, np.uint8)]
        ).view("<u4")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 5] >> (positions & 31) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 5
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & ((1 << (positions & 31)) - 1)
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet matrix level, a stable partition with zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, stored in a wavelet tree with a sampled suffix array.

    The tree is laid out level by level as a wavelet matrix, least significant bit first.
    This puts the leaves in symbol order, so descending with symbol ``c`` from row ``i`` ends at
    the number of smaller symbols plus ``rank(c, i)``, which is one step of backward search.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

        max_symbol = int(symbols.max())
        bwt = symbols.astype(np.min_scalar_type(max_symbol))[suffix_array - 1]
        self._levels = []
        for level in range(max_symbol.bit_length()):
            bits = bwt & (1 << level) > 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range ``[low, high)`` that matches each phrase ``symbols[end - length:end]``."""
        bounds = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[ends[active] - step]
            rows = bounds[:, active]
            for level, bit_vector in enumerate(self._levels):
                rows = bit_vector.descend(rows, symbol >> level & 1)
            bounds[:, active] = rows
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
