"""Byte-level substring deduplication using suffix arrays and longest previous factors.

A suffix's longest match among earlier suffixes is with the nearest suffix array entry, to its left
or right, that has a smaller text position (Crochemore and Ilie, "Computing Longest Previous Factor
in Linear Time and Applications", 2008).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from valuescreen.llm.arrays import count_remaining_in_row
from valuescreen.llm.repeats import SHARD_SYMBOLS, RepeatSearch
from valuescreen.llm.suffixes import SparseTable, SuffixArray
from valuescreen.llm.words import to_flat_bytes


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    shard_symbols: int = SHARD_SYMBOLS,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur earlier in the corpus.

    Occurrences are ordered by document id, then start offset. They may overlap but never span
    documents. If ``keep_first`` is false, the first occurrence is removed as well. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept_bytes``, which is
    binary because a span boundary may split a multibyte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is left unchanged. Null ids
    sort last, and different texts with the same id are ordered by hash. Identical rows get the same
    result: they count as one occurrence with ``keep_first``, and as duplicates of each other without.
    """
    return _ByteRepeatSearch(min_bytes, shard_symbols, keep_first).apply(
        docs, "n_bytes", "kept_bytes"
    )


def find_previous_factors(
    data: np.ndarray, mask: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the positions selected by ``mask``, two earlier matches for each, and their lengths.

    Matches are drawn from the selected positions, one from each side in suffix order. The larger of
    the two lengths is the longest previous factor, exact up to ``depth``.
    """
    suffix_array = SuffixArray(data, depth)
    positions = suffix_array.order[mask[suffix_array.order]]
    sparse_table = SparseTable(positions)
    neighbors = np.stack([sparse_table.previous_smaller(), sparse_table.next_smaller()])
    # A missing neighbor on either side maps to the empty suffix.
    sources = np.append(positions, len(data))[neighbors]
    lengths = np.stack(
        [suffix_array.common_prefix(positions, side) for side in sources]
    )
    return positions, sources, lengths


@dataclass(frozen=True)
class _ByteRepeatSearch(RepeatSearch):
    keep_first: bool

    def symbols(self, texts):
        return to_flat_bytes(texts)

    def excerpts(self, text, starts, ends):
        return [text[start:end] for start, end in zip(starts, ends)]

    def repeat_starts(self, shard, offsets):
        data, _ = to_flat_bytes(shard["data"])
        has_full_window = count_remaining_in_row(offsets) >= self.window
        positions, sources, lengths = find_previous_factors(
            data, has_full_window, self.window
        )
        duplicate_starts = positions[lengths.max(axis=0) >= self.window]
        # A substring's first occurrence is always among the sources of its second occurrence.
        return (
            duplicate_starts
            if self.keep_first
            else np.append(duplicate_starts, sources[lengths >= self.window])
        )

    def originals_among(self, occurrences, copies):
        return np.where(self.keep_first | (copies == 1), 1, 0)

    def remove(self, text, starts, ends):
        return len(text), b"".join(
            self.excerpts(text, [0, *ends], [*starts, len(text)])
        )
