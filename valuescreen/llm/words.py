"""Vectorised tokenization of Arrow text arrays, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from valuescreen.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to its first matching pattern (1-based), or 0 if none."""
    combined = re.compile(b"|".join(b"(%s)" % pattern for pattern in patterns))
    matches = (combined.fullmatch(bytes([value])) for value in range(256))
    return bytes(match.lastindex if match else 0 for match in matches)


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words stored as byte ranges of ``data``, grouped by source text through ``offsets``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words, in order, as a single binary array."""
        return to_binary_array(self.data[self.inside], counts_to_offsets(self.lengths))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_byte_ranges(self.data, self.starts, self.lengths)


def split_words(
    texts: pa.Array, class_table: bytes = NOT_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split non-null texts into maximal runs of one byte class; ``lower`` lowercases A-Z only."""
    data, offsets = to_flat_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    data = np.frombuffer(raw, np.uint8)
    class_ids = np.frombuffer(raw.translate(class_table), np.uint8)
    in_word = class_ids > 0
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = class_ids[1:] == class_ids[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_run[:-1])
    ends = np.flatnonzero(in_word & ~continues_run[1:]) + 1
    return TokenizedTexts(
        data, in_word, starts, ends - starts, np.searchsorted(starts, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, without tokenizing it."""
    data, offsets = to_flat_bytes(strings)
    return _hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and word offsets."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    utf32_bytes = to_flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), counts_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        chunks[starts[range_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - tail_offsets, 8)]
    )
    tails = splitmix64(tails ^ splitmix64(tail_offsets.view(np.uint64)))
    hashes[long_idx] += reduce_rows(np.add, tails, counts_to_offsets(tail_counts))
    return splitmix64(hashes + lengths.view(np.uint64))
