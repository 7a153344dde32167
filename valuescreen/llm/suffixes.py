"""Suffix array, longest common prefix (LCP) and range minimum queries for a single shard."""

import numpy as np

MAX_SYMBOLS = (1 << 21) - 1


class SuffixArray:
    """Suffix array built by prefix doubling.

    Symbol values and the sequence length are bounded by ``MAX_SYMBOLS`` so that two ranks and a
    position fit in one sort key. Suffixes that share their first ``depth`` symbols may appear in
    any order.
    """

    def __init__(self, symbols: np.ndarray, depth: int = MAX_SYMBOLS):
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(
                f"a shard holds {MAX_SYMBOLS} symbols at most, not {len(symbols)}"
            )
        bits = MAX_SYMBOLS.bit_length()
        size = len(symbols)
        positions = np.arange(size)
        self._ranks = [np.append(symbols.astype(np.int32) + 1, np.int32(0))]
        while True:
            ranks = self._ranks[-1][:-1]
            prefix_length = 1 << len(self._ranks) - 1
            keys = ranks.astype(np.int64) << bits
            keys[:-prefix_length] |= ranks[prefix_length:]
            keys <<= bits
            keys |= positions
            keys.sort()
            self.order = keys & MAX_SYMBOLS
            keys >>= bits
            dense_ranks = np.cumsum(
                np.append(True, keys[1:] != keys[:-1]), dtype=np.int32
            )
            self._ranks.append(np.zeros(size + 1, np.int32))
            self._ranks[-1][self.order] = dense_ranks
            if 2 * prefix_length >= depth or dense_ranks[-1] == size:
                break

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct suffixes, exact up to ``depth``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths


class SparseTable:
    """Sparse table for range minimum queries, storing the minimum of every power-of-two range."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << level - 1
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )

    def previous_smaller(self) -> np.ndarray:
        """Return the index of each element's previous smaller value, or -1 if there is none."""
        values = self._table[0]
        left = np.arange(len(values))
        for level, minima in reversed(list(enumerate(self._table))):
            start = left - (1 << level)
            can_skip = (start >= 0) & (minima.take(start, mode="clip") >= values)
            left -= can_skip * (1 << level)
        return left - 1

    def next_smaller(self) -> np.ndarray:
        """Return the index of each element's next smaller value, or the length if there is none."""
        values = self._table[0]
        right = np.arange(1, len(values) + 1)
        for level, minima in reversed(list(enumerate(self._table))):
            in_bounds = right + (1 << level) <= len(values)
            right += (in_bounds & (minima.take(right, mode="clip") >= values)) * (
                1 << level
            )
        return right
