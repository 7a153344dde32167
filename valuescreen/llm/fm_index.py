"""A per-shard FM-index that computes matching statistics by backward search.

Based on Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (SPIRE 2010). The search is vectorised across all queries.
"""

import numpy as np

from valuescreen.llm.arrays import counts_to_offsets
from valuescreen.llm.suffixes import SparseTable, SuffixArray


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix) that stores one bit per symbol per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> bit & 1).astype(bool)
            padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
            words = np.packbits(padded, bitorder="little").view("<u4")
            # Each block packs 32 data bits (low half) with the count of preceding ones (high half).
            blocks = counts_to_offsets(np.bitwise_count(words))[:-1] << 32 | words
            self._levels.append((blocks, len(bits) - np.count_nonzero(bits)))
            symbols = symbols[np.argsort(bits, kind="stable")]
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (blocks, num_zeros) in enumerate(self._levels):
            block = blocks.take(positions >> 5)
            ones_before = (block >> 32) + np.bitwise_count(
                block & (1 << (positions & 31)) - 1
            )
            positions = np.where(
                symbols >> bit & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """An FM-index over the Burrows-Wheeler transform of texts, each with an ordinal (lower is earlier).

    Symbols are dense codes below ``alphabet_size``. The original texts are not stored.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        ordinals: np.ndarray,
        alphabet_size: int,
    ):
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        text = np.insert(symbols, offsets[1:], alphabet_size + np.arange(len(ordinals)))
        alphabet_size += len(ordinals)
        suffix_array = SuffixArray(text)
        order = suffix_array.order
        self._size = len(text)
        self._transform = WaveletTree(text[order - 1], alphabet_size)
        self._first_rows = counts_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._ages = SparseTable(np.repeat(ordinals, np.diff(offsets) + 1)[order])
        self._depths = np.concatenate(
            [[-1], suffix_array.common_prefix(order[:-1], order[1:]), [-1]]
        )
        lcp_table = SparseTable(self._depths)
        self._enclosing = np.stack(
            [lcp_table.previous_smaller(), lcp_table.next_smaller()]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ordinals: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        Query ``i`` is ``symbols[starts[i]:ends[i]]`` and only matches indexed texts with an ordinal
        below ``ordinals[i]``. Positions outside the queries are 0.
        """
        statistics = np.zeros(len(symbols), np.int64)
        positions, match_lengths = ends - 1, np.zeros(len(ends), np.int64)
        intervals = np.stack([match_lengths, match_lengths + self._size])
        while (active := positions >= starts).any():
            positions, starts, ordinals, match_lengths = (
                x[active] for x in (positions, starts, ordinals, match_lengths)
            )
            intervals = intervals[:, active]
            extended = self._first_rows[symbols[positions]] + self._transform.rank(
                symbols[positions], intervals
            )
            found = extended[0] < extended[1]
            found[found] = self._ages.minimum(*extended[:, found]) < ordinals[found]
            intervals = np.where(found, extended, intervals)
            match_lengths += found
            statistics[positions] = match_lengths
            needs_retry = ~found & (match_lengths > 0)
            intervals[:, needs_retry], match_lengths[needs_retry] = self._shorten(
                intervals[:, needs_retry]
            )
            positions -= ~needs_retry
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match to its parent LCP interval, where it has more occurrences."""
        boundaries = np.where(
            self._depths[intervals[0]] >= self._depths[intervals[1]],
            intervals[0],
            intervals[1],
        )
        return self._enclosing[:, boundaries], self._depths[boundaries]
