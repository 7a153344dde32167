"""Vectorised building blocks for work inside a task.

Many rows are handled as one flat array and ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one, with the SplitMix64 step."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` symbols, built by doubling the covered length."""
    hashes = symbols.astype(np.uint64, copy=False)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        covered += step
    return splitmix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of rows that have the given lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_remaining_in_row(offsets: np.ndarray) -> np.ndarray:
    """For every element, how many elements its row has from there on."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, one run after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_rows(operation: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty=0):
    """Reduce each row with a ufunc; a row without elements gives ``empty``."""
    reduced = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    filled = offsets[:-1] < offsets[1:]
    reduced[filled] = operation.reduceat(values, offsets[:-1][filled])
    return reduced


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    changed = np.ones(len(columns[0]) + 1, bool)
    changed[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite the half-open spans that overlap or touch, and put the result in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows with at most ``limit`` elements in all. A longer row comes on its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield slice(first, last)
        first = last


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Flat values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the offsets of an Arrow array of lists. A null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)
