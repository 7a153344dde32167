"""Find repeated substrings by partitioning a corpus so that equal windows share one small index.

A window is a fixed number of consecutive symbols (bytes or words). Its anchor is its minimizer:
the shorter n-gram in it with the smallest hash, so equal windows have equal anchors. A segment is
a span of a document whose windows share an anchor.

1. Scan the corpus for anchors. Segments with a unique anchor contain no repeat and are skipped.
2. Extract the remaining candidate segments. Duplicates are reduced map-side to the earliest
   occurrence and a count, so a passage is shuffled once per task however many copies it has.
3. Split hot keys (anchors with too many distinct segments) by re-anchoring their segments on
   longer n-grams. The longest n-gram is the window itself.
4. Pack the segments into shards without splitting an anchor, and index each shard to find the
   original windows, which are kept. Every other window of a candidate is a repeat.

Hashes are used only for partitioning. Windows are compared for equality by content.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    iter_bounded_slices,
    flatten_list_array,
    hash_ngrams,
    to_list_array,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    count_remaining_in_row,
    find_run_offsets,
    find_true_runs,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    join_as_struct,
    map_batches,
    slices,
    stored,
    text_as_bytes,
    with_computed_columns,
)
from valuescreen.operators.combining import union_all

SHARD_SYMBOLS = 1 << 17

_SCAN_SYMBOLS = 1 << 17
_SEGMENT_WINDOWS = 512
_HOT_KEY_THRESHOLD = 512
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_CONTENT_COLUMNS = ["anchor", "size", "periodic", "data"]
_SEGMENT_SCHEMA = """doc_id long, version long, anchor long, size int, periodic boolean, data binary,
    copies long, starts array<int>"""


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Base class for distributed repeat search. Subclasses define the symbols and the index."""

    window: int
    shard_symbols: int

    @abstractmethod
    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an integer per symbol, equal for equal symbols, and the offsets of the texts."""

    @abstractmethod
    def excerpts(
        self, text: bytes, starts: Sequence[int], ends: Sequence[int]
    ) -> list[bytes]:
        """Extract each of the given symbol ranges as a separate text."""

    @abstractmethod
    def repeat_starts(self, shard: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows to remove, in symbols of the shard's ``data``.

        Segments arrive in corpus order, each with its ``doc_id`` and ``anchor``.
        """

    @abstractmethod
    def originals_among(
        self, occurrences: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Return how many of each segment's ``occurrences`` in its earliest document may be kept.

        ``copies`` is the segment's occurrence count across the whole corpus.
        """

    @abstractmethod
    def remove(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[int, bytes]:
        """Return the text's symbol count and the text with the given symbol ranges removed."""

    def apply(self, docs: DataFrame, size_col: str, kept_col: str) -> DataFrame:
        """Add each text's symbol count, ``n_removed``, ``removed_spans`` and deduplicated text."""
        if self.window < 2:
            raise ValueError(f"a window has at least two symbols, not {self.window}")
        join_keys = _document_keys()
        texts_df = docs.select(
            *(key.alias(name) for name, key in join_keys.items()), text_as_bytes()
        )
        joined_df, struct_col = join_as_struct(
            docs, join_keys, self._range_bounds(texts_df)
        )

        def remove_repeats(texts: pa.Array, bounds: pa.Array) -> ColumnBatch:
            bounds, offsets = flatten_list_array(bounds)
            rows = []
            for text, lo, hi in zip(texts.to_pylist(), offsets, offsets[1:]):
                starts, ends = self._covered(bounds[lo:hi])
                size, kept_text = self.remove(text, starts, ends)
                spans = list(zip(starts.tolist(), ends.tolist()))
                rows.append((size, int((ends - starts).sum()), spans, kept_text))
            return dict(
                zip((size_col, "n_removed", "removed_spans", kept_col), zip(*rows))
            )

        schema = (
            f"{size_col} long, n_removed long, "
            f"removed_spans array<struct<start: int, end: int>>, {kept_col} binary"
        )
        input_cols = [text_as_bytes(), F.col(struct_col)["bounds"]]
        return with_computed_columns(
            joined_df, input_cols, remove_repeats, schema
        ).drop(struct_col)

    def _range_bounds(self, texts_df: DataFrame) -> DataFrame:
        """Collect the endpoints of all candidate and original window ranges per document."""
        ngram_sizes = [
            max(self.window // 3, 1),
            self.window - self.window // 8,
            self.window,
        ]
        candidates_df = stored(self._suspects(texts_df, ngram_sizes[0]), "suspects")
        raw_segments_df = map_batches(
            texts_df.join(candidates_df, _DOCUMENT_KEY_COLUMNS),
            self._cut_suspects,
            _SEGMENT_SCHEMA,
        )
        segments_df = stored(_deduplicate_segments(raw_segments_df), "segments")
        non_skewed_dfs = []
        for ngram_size in ngram_sizes[1:]:
            is_hot_key = (F.count("*") > _HOT_KEY_THRESHOLD) | (
                F.sum("size") > self.shard_symbols
            )
            anchors_df = segments_df.groupBy("anchor").agg(
                is_hot_key.alias("is_crowded")
            )
            hot_keys_df = stored(anchors_df.where("is_crowded"), "crowded")
            if hot_keys_df.isEmpty():
                break
            non_skewed_dfs.append(segments_df.join(hot_keys_df, "anchor", "left_anti"))
            raw_segments_df = self._anchor_again(
                segments_df.join(hot_keys_df, "anchor", "left_semi"), ngram_size
            )
            segments_df = stored(_deduplicate_segments(raw_segments_df), "segments")
        partitioned_df = (
            union_all([*non_skewed_dfs, segments_df])
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        originals_df = map_batches(
            partitioned_df,
            self._search_shards,
            "doc_id long, version long, bounds array<int>",
        )
        candidate_bounds_sql = (
            "flatten(transform(segments, s -> array(s.start, s.start + s.windows)))"
        )
        bounds_df = originals_df.unionByName(
            candidates_df.selectExpr(
                *_DOCUMENT_KEY_COLUMNS, f"{candidate_bounds_sql} AS bounds"
            )
        )
        collected_bounds = F.flatten(F.collect_list("bounds")).alias("bounds")
        return stored(
            bounds_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(collected_bounds), "bounds"
        )

    def _covered(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol spans covered by repeated windows.

        Original ranges lie within candidate ranges, so equal endpoints cancel in pairs.
        """
        if not len(bounds):
            return bounds, bounds
        positions, counts = np.unique(bounds, return_counts=True)
        positions = positions[counts % 2 == 1]
        return merge_spans(positions[::2], positions[1::2] + self.window - 1)

    def _suspects(self, texts_df: DataFrame, ngram_size: int) -> DataFrame:
        """Find each document's candidate segments: those whose anchor occurs more than once.

        Only the first occurrence of an anchor in a batch needs to be compared with other batches.
        The rest are known to repeat and are partitioned by document to avoid skew on hot anchors.
        Each task sorts its input so that a retry produces the same batches.
        """

        def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                row_indices, starts, window_counts, anchors, is_periodic = (
                    self._segments(batch, "text", ngram_size)
                )
                is_later_occurrence = np.ones(len(anchors), bool)
                _, first_indices, counts = np.unique(
                    anchors, return_index=True, return_counts=True
                )
                is_later_occurrence[first_indices] = False
                is_repeated = is_later_occurrence | is_periodic
                is_repeated[first_indices] |= counts > 1
                yield {
                    name: batch[name].take(row_indices)
                    for name in _DOCUMENT_KEY_COLUMNS
                } | {
                    "start": starts,
                    "windows": window_counts,
                    "anchor": anchors,
                    "periodic": is_periodic,
                    "later": is_later_occurrence,
                    "again": is_repeated,
                }

        schema = (
            "doc_id long, version long, start int, windows int, anchor long, "
            "periodic boolean, later boolean, again boolean"
        )
        window_spec = Window.partitionBy(
            F.expr("if(later, xxhash64(doc_id, version), anchor)")
        )
        return (
            map_batches(
                texts_df.sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS),
                extract_anchors,
                schema,
            )
            .withColumn("met", F.count("*").over(window_spec))
            .where("again OR met > 1")
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(
                F.expr(
                    "collect_list(struct(start, windows, anchor, periodic)) AS segments"
                )
            )
            .withColumn("segments", F.sort_array("segments"))
            .withColumn(
                "segments",
                F.expr("filter(segments, (s, i) -> i = 0 OR s <> segments[i - 1])"),
            )
        )

    def _cut_suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Extract each document's distinct candidate segments with all their start positions."""
        for batch in slices(batches):
            segments = batch["segments"].flatten()
            starts, window_counts, anchors, is_periodic = map(
                np.asarray, segments.flatten()
            )
            sizes = window_counts + self.window - 1
            offsets = counts_to_offsets(batch["segments"].value_lengths().to_numpy())
            indices_by_segment = defaultdict(list)
            for index, key in enumerate(
                self._cut(batch["text"], offsets, starts, sizes)
            ):
                indices_by_segment[key].append(index)
            row_indices, data = zip(*indices_by_segment)
            copies = np.array([len(indices) for indices in indices_by_segment.values()])
            grouped_indices = np.array(
                [index for indices in indices_by_segment.values() for index in indices]
            )
            first_indices = grouped_indices[counts_to_offsets(copies)[:-1]]
            yield {
                name: batch[name].take(list(row_indices))
                for name in _DOCUMENT_KEY_COLUMNS
            } | {
                "anchor": anchors[first_indices],
                "size": sizes[first_indices],
                "periodic": is_periodic[first_indices],
                "data": data,
                "copies": copies,
                "starts": to_list_array(
                    counts_to_offsets(copies), starts[grouped_indices]
                ),
            }

    def _anchor_again(self, segments_df: DataFrame, ngram_size: int) -> DataFrame:
        """Split segments into shorter ones by re-anchoring them on a longer n-gram."""

        def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in slices(batches, _SCAN_SYMBOLS, "data"):
                row_indices, shifts, window_counts, anchors, is_periodic = (
                    self._segments(batch, "data", ngram_size)
                )
                sizes = window_counts + self.window - 1
                offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
                passthrough_cols = (*_DOCUMENT_KEY_COLUMNS, "copies", "starts")
                yield {
                    name: batch[name].take(row_indices) for name in passthrough_cols
                } | {
                    "anchor": anchors,
                    "size": sizes,
                    "periodic": is_periodic,
                    "data": [
                        data
                        for _, data in self._cut(batch["data"], offsets, shifts, sizes)
                    ],
                    "shift": shifts,
                }

        starts_sql = "sort_array(flatten(collect_list(transform(starts, start -> start + shift))))"
        return (
            map_batches(segments_df, split_segments, f"{_SEGMENT_SCHEMA}, shift int")
            .groupBy(*_DOCUMENT_KEY_COLUMNS, *_CONTENT_COLUMNS)
            .agg(F.sum("copies").alias("copies"), F.expr(starts_sql).alias("starts"))
        )

    def _cut(
        self, texts: pa.Array, offsets, starts, sizes
    ) -> Iterator[tuple[int, bytes]]:
        starts, ends = starts.tolist(), (starts + sizes).tolist()
        for row_index, (text, lo, hi) in enumerate(
            zip(texts.to_pylist(), offsets, offsets[1:])
        ):
            for data in self.excerpts(text, starts[lo:hi], ends[lo:hi]):
                yield row_index, data

    def _segments(
        self, batch: pa.RecordBatch, column: str, ngram_size: int
    ) -> list[np.ndarray]:
        """Return each segment's row index, start, window count, anchor and periodic flag.

        A segment is periodic if it contains its anchor more than once.
        """
        empty = np.zeros(0, np.int64)
        results = [(empty, empty, empty, empty, empty > 0)]
        row_offset = 0
        for batch_slice in slices([batch], _SCAN_SYMBOLS, column):
            symbols, offsets = self.symbols(batch_slice[column])
            for chunk_start in range(0, len(symbols) - self.window + 1, _SCAN_SYMBOLS):
                chunk = symbols[
                    chunk_start : chunk_start + _SCAN_SYMBOLS + self.window - 1
                ]
                row_indices, *rest = _find_anchored_segments(
                    chunk, offsets - chunk_start, self.window, ngram_size
                )
                results.append((row_indices + row_offset, *rest))
            row_offset += len(batch_slice)
        return [np.concatenate(arrays) for arrays in zip(*results)]

    def _search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        for shard in _pack_shards(batches, self.shard_symbols):
            positions, position_offsets = flatten_list_array(shard["starts"])
            order = np.lexsort(
                [positions[position_offsets[:-1]], shard["version"], shard["doc_id"]]
            )
            shard = shard.take(order)
            offsets = counts_to_offsets(shard["size"].to_numpy())
            starts, ends = find_true_runs(self._original_windows(shard, offsets))
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            bounds = np.stack([starts, ends], axis=1) - offsets[row_indices, None]
            occurrences = np.diff(position_offsets)[order]
            keep_counts = self.originals_among(occurrences, shard["copies"].to_numpy())[
                row_indices
            ]
            shifts = positions[
                concat_ranges(position_offsets[order[row_indices]], keep_counts)
            ]
            bounds = np.repeat(bounds, keep_counts, axis=0) + shifts[:, None]
            yield {
                name: shard[name].take(np.repeat(row_indices, keep_counts))
                for name in _DOCUMENT_KEY_COLUMNS
            } | {
                "bounds": to_list_array(2 * np.arange(len(bounds) + 1), bounds.ravel())
            }

    def _original_windows(
        self, shard: pa.RecordBatch, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the shard positions where an original window starts.

        Only segments that are periodic or share their anchor with another segment are indexed.
        """
        _, anchor_ids, anchor_counts = np.unique(
            shard["anchor"], return_inverse=True, return_counts=True
        )
        indexed_rows = np.flatnonzero(
            (anchor_counts[anchor_ids] > 1) | np.asarray(shard["periodic"])
        )
        is_original = count_remaining_in_row(offsets) >= self.window
        sizes = np.diff(offsets)[indexed_rows]
        if len(indexed_rows):
            repeat_positions = self.repeat_starts(
                shard.take(indexed_rows), counts_to_offsets(sizes)
            )
            is_original[
                concat_ranges(offsets[indexed_rows], sizes)[repeat_positions]
            ] = False
        return is_original


def _document_keys() -> dict[str, Column]:
    """Return the key columns that identify and order documents. Null ids sort last."""
    return {
        "doc_id": F.coalesce(
            F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)
        ),
        "version": F.xxhash64(text_as_bytes()),
    }


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return each distinct segment with its total count and its starts in its earliest document."""
    earliest = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "starts")).alias("earliest")
    return (
        segments_df.groupBy(*_CONTENT_COLUMNS)
        .agg(earliest, F.sum("copies").alias("copies"))
        .select("earliest.*", *_CONTENT_COLUMNS, "copies")
    )


def _find_anchored_segments(
    symbols: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> tuple:
    """Find the segments in a chunk of texts. Periodic text gives few segments of bounded length."""
    hashes = hash_ngrams(symbols, ngram_size)
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    ngrams_covered = 1
    while ngrams_covered <= window - ngram_size:
        step = min(ngrams_covered, window - ngram_size + 1 - ngrams_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        ngrams_covered += step
    boundaries = np.concatenate(
        [find_run_offsets(minimizers), offsets, offsets - window + 1]
    )
    boundaries = np.unique(boundaries.clip(0, len(minimizers)))
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    fits_in_row = boundaries[:-1] + window <= offsets[row_indices + 1]
    row_indices = row_indices[fits_in_row]
    starts = boundaries[:-1][fits_in_row]
    ends = boundaries[1:][fits_in_row]
    anchors = hashes[minimizers[starts] & np.uint64(0xFFFFFFFF)].view(np.int64)
    starts = starts - offsets[row_indices]
    ends = ends - offsets[row_indices]
    run_offsets = find_run_offsets(row_indices, anchors, starts // _SEGMENT_WINDOWS)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return (
        row_indices[first],
        starts[first],
        ends[last] - starts[first],
        anchors[first],
        last > first,
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], max_symbols: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchor_offsets = find_run_offsets(batch["anchor"].to_numpy())
        cumulative_sizes = counts_to_offsets(batch["size"].to_numpy())[anchor_offsets]
        shards = [
            batch[anchor_offsets[span.start] : anchor_offsets[span.stop]]
            for span in iter_bounded_slices(cumulative_sizes, max_symbols)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending
