"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), applied to words
instead of characters.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    iter_bounded_slices,
    to_list_array,
    merge_spans,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    count_remaining_in_row,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    join_as_struct,
    stored,
    text_as_bytes,
    flatten_struct,
    with_computed_columns,
)
from valuescreen.llm.words import TokenizedTexts, build_byte_class_table, split_words

MAX_BROADCAST_BYTES = 16 << 20

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_STRIP_WORDS = 256
_COMPARISON_BATCH_SIZE = 1 << 18
_RESULT_SCHEMA = (
    "n_words long, n_hit long, hit_spans array<struct<start: int, end: int>>, "
    "item_ids array<string>"
)


class WuManber:
    """Wu-Manber lookup tables for distinct, equal-length patterns given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.slots = 1 << (16 * patterns[:, self.block - 1 :].size).bit_length() - 2
        self.shifts = np.full(
            self.slots, min(self.length - self.block + 1, 255), np.uint8
        )
        for end in range(self.block, self.length + 1):
            suffix_hashes = _hash_blocks(patterns.T[end - self.block : end])
            self.shifts[suffix_hashes % self.slots] = min(self.length - end, 255)
        # Bucket patterns by suffix, adding the prefix hash to separate most that share a suffix.
        bucket_keys = splitmix64(suffix_hashes) + _hash_blocks(patterns.T[: self.block])
        self.order = np.argsort(bucket_keys)
        self.buckets = bucket_keys[self.order]

    def candidates(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (start, pattern index) candidates, with no false negatives."""
        ends = self._zero_shifts(word_hashes)
        starts = ends - self.length
        keys = splitmix64(self._blocks(word_hashes, ends)) + self._blocks(
            word_hashes, starts + self.block
        )
        bucket_starts = np.searchsorted(self.buckets, keys)
        sizes = np.searchsorted(self.buckets, keys, "right") - bucket_starts
        for batch in iter_bounded_slices(
            counts_to_offsets(sizes), _COMPARISON_BATCH_SIZE
        ):
            yield np.repeat(starts[batch], sizes[batch]), self.order[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]

    def _zero_shifts(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return candidate end positions, scanning fixed-size chunks in lockstep, one cursor each."""
        cursors = np.arange(self.length, len(word_hashes) + 1, _STRIP_WORDS)
        limits = np.minimum(cursors + _STRIP_WORDS, len(word_hashes) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._blocks(word_hashes, cursors) % self.slots]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _blocks(self, word_hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_blocks(
            [word_hashes[ends - offset] for offset in range(self.block, 0, -1)]
        )


class _WindowIndex:
    """Inverted index from distinct benchmark windows of one length to the items containing them."""

    def __init__(
        self, codes, hashes, starts: np.ndarray, item_indices: np.ndarray, length: int
    ):
        positions = starts[:, None] + np.arange(length)
        _, first_indices, window_ids = np.unique(
            codes[positions], axis=0, return_index=True, return_inverse=True
        )
        self.starts = starts[first_indices]
        self.search = WuManber(hashes[positions[first_indices]])
        pairs = np.unique(window_ids << 32 | item_indices)
        self.items = pairs & 0xFFFFFFFF
        self.item_offsets = counts_to_offsets(np.bincount(pairs >> 32))

    def items_of(self, rows: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Pair each row with every item containing its window, packed as ``row << 32 | item``."""
        rows, window_ids = np.divmod(np.unique(rows << 32 | window_ids), 1 << 32)
        counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        item_indices = self.items[concat_ranges(self.item_offsets[window_ids], counts)]
        return np.repeat(rows, counts) << 32 | item_indices


class BenchmarkIndex:
    """Search index over the word windows of benchmark items.

    Each window length is searched separately so that short patterns do not cap the shift distance
    for long ones.
    """

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = _words(items["text"].combine_chunks())
        self.item_ids = encoded_ids.dictionary
        self.words = words.strings()
        codes = words.encoded()[0]
        hashes = words.hashes()
        rows = offsets_to_row_indices(words.offsets)
        lengths = np.minimum(np.diff(words.offsets), window)[rows]
        is_valid_start = count_remaining_in_row(words.offsets) >= lengths
        self.window_sets = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero(is_valid_start & (lengths == length))
            item_indices = encoded_ids.indices.to_numpy()[rows[starts]]
            self.window_sets.append(
                _WindowIndex(codes, hashes, starts, item_indices, length)
            )

    def search(self, texts: pa.Array) -> ColumnBatch:
        """Compute the ``find_contamination`` result columns for a batch of texts."""
        words = _words(texts)
        starts, ends, item_hits = ([np.zeros(0, np.int64)] for _ in range(3))
        for window_index, rows, positions, window_ids in self._occurrences(words):
            starts.append(rows << 32 | positions - words.offsets[rows])
            ends.append(starts[-1] + window_index.search.length)
            item_hits.append(window_index.items_of(rows, window_ids))
        starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
        item_hits = np.unique(np.concatenate(item_hits))
        row_starts = np.arange(len(texts) + 1) << 32
        span_offsets = np.searchsorted(starts, row_starts)
        spans = pc.make_struct(
            starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, field_names=["start", "end"]
        )
        item_ids = self.item_ids.take(item_hits & 0xFFFFFFFF)
        return {
            "n_words": np.diff(words.offsets),
            "n_hit": reduce_rows(np.add, ends - starts, span_offsets),
            "hit_spans": to_list_array(span_offsets, spans),
            "item_ids": to_list_array(np.searchsorted(item_hits, row_starts), item_ids),
        }

    def _occurrences(self, words: TokenizedTexts) -> Iterator[tuple]:
        """Yield the candidates that lie within a single text and match their window exactly."""
        hashes, strings = words.hashes(), words.strings()
        for window_index in self.window_sets:
            for positions, window_ids in window_index.search.candidates(hashes):
                rows = np.searchsorted(words.offsets, positions, "right") - 1
                is_match = (
                    positions + window_index.search.length <= words.offsets[rows + 1]
                )
                for offset in range(window_index.search.length):
                    expected = self.words.take(
                        window_index.starts[window_ids[is_match]] + offset
                    )
                    is_match[is_match] = pc.equal(
                        strings.take(positions[is_match] + offset), expected
                    )
                yield window_index, rows[is_match], positions[is_match], window_ids[
                    is_match
                ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A window is
    ``window`` consecutive words of a ``benchmark`` row (``item_id``, ``text``), or the whole text
    if it is shorter. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word indices, end exclusive) and
    ``item_ids`` (distinct, sorted as strings).

    Null and empty texts have no words in either input. A null ``item_id`` is reported as the empty
    string. Benchmark items are deduplicated, and duplicate documents get identical results.

    A benchmark of up to ``broadcast_bytes`` is broadcast and matched in one pass without shuffling
    the documents. A larger one is hash-partitioned into shards of about that size; each shard takes
    one pass, and the hits are merged.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_as_bytes()).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 0
    )
    num_shards = math.ceil(total_bytes / broadcast_bytes)
    if num_shards <= 1:
        return _search_documents(docs, items, window)

    digest = F.sha2(text_as_bytes(), 256)
    texts = docs.select("text", digest.alias("digest"))
    hits = None
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        shard_hits = (
            _search_documents(texts, shard_items, window)
            .drop("text")
            .dropDuplicates(["digest"])
        )
        hits = stored(
            shard_hits if hits is None else _merge_hits(hits.unionByName(shard_hits)),
            "hits",
        )
    joined, struct_col = join_as_struct(docs, {"digest": digest}, hits)
    return flatten_struct(
        joined, struct_col, ["n_words", "n_hit", "hit_spans", "item_ids"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, leaving their columns unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, window).where("n_hit = 0").select("row.*")
    )


def _search_documents(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window)
    )

    def search_benchmark(texts: pa.Array):
        return index.value.search(texts)

    return with_computed_columns(
        docs, [text_as_bytes()], search_benchmark, _RESULT_SCHEMA
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge the results from different benchmark shards into one row per text digest."""
    merge_spans_sql = """aggregate(
        sort_array(flatten(collect_list(hit_spans))),
        CAST(array() AS array<struct<start: int, end: int>>),
        (done, span) -> CASE WHEN span.start <= try_element_at(done, -1).end
            THEN array_append(slice(done, 1, size(done) - 1), named_struct(
                'start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, span.end)))
            ELSE array_append(done, span) END)"""
    merged = hits.groupBy("digest").agg(
        F.max("n_words").alias("n_words"),
        F.expr(merge_spans_sql).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return merged.withColumn(
        "n_hit",
        F.expr(
            "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _WORD_BYTE_CLASSES, lower=True)


def _hash_blocks(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = columns[0]
    for column in columns[1:]:
        hashes = splitmix64(hashes) + column
    return hashes
