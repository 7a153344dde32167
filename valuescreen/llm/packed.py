"""Shuffle integer tables as compressed blocks instead of individual rows.

A Spark row holding a key and a count takes about 30 bytes before compression and a microsecond to
shuffle. Sorted keys take three or four bytes each when delta-encoded and split into byte planes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from valuescreen.llm.arrays import find_run_offsets
from valuescreen.llm.frames import ColumnBatch

BLOCK_SCHEMA = "shard long, block binary"

_MERGE_THRESHOLD = 1 << 21


def pack_block(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress 64-bit keys, which should be sorted, and their value columns into one block."""
    table = np.stack([np.diff(keys, prepend=0), *values]).astype("<i8", copy=False)
    byte_planes = table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=table.nbytes)
    # Each byte plane has its own distribution, so flush after each to entropy-code it separately.
    chunks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in byte_planes
        for plane in column
    ]
    return b"".join([bytes([len(table)]), *chunks, compressor.flush()])


def unpack_blocks(blocks: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Decompress each block into a matrix whose first row holds the keys."""
    for block in blocks:
        block = block.as_py()
        byte_planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
            block[0], 8, -1
        )
        table = byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
        np.cumsum(table[0], out=table[0])
        yield table


def partition_into_blocks(
    shard_ids: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> ColumnBatch:
    """Partition entries by shard and return one ``BLOCK_SCHEMA`` row per shard."""
    order = np.argsort(shard_ids, kind="stable")
    run_offsets = find_run_offsets(shard_ids[order])
    shard_indices = [
        order[start:end] for start, end in zip(run_offsets, run_offsets[1:])
    ]
    return {
        "shard": shard_ids[order[run_offsets[:-1]]],
        "block": [
            pack_block(*(column[indices] for column in (keys, *values)))
            for indices in shard_indices
        ],
    }


def sum_blocks(blocks: pa.Array | pa.ChunkedArray, columns: int = 2) -> np.ndarray:
    """Return the sorted distinct keys of the blocks, with their values summed by key."""
    totals = np.zeros((columns, 0), np.int64)
    buffer = []
    buffered_count = 0
    for table in unpack_blocks(blocks):
        buffer.append(table)
        buffered_count += table.shape[1]
        if buffered_count > max(_MERGE_THRESHOLD, totals.shape[1]):
            totals = _sum_by_key([totals, *buffer])
            buffer = []
            buffered_count = 0
    return _sum_by_key([totals, *buffer])


def _sum_by_key(tables: list[np.ndarray]) -> np.ndarray:
    table = np.concatenate(tables, axis=1)
    table = table.take(np.argsort(table[0], kind="stable"), axis=1)
    starts = find_run_offsets(table[0])[:-1]
    return np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])
