"""A sharded trigram model with interpolated modified Kneser-Ney smoothing.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The vocabulary is not pruned. Frequent words get small integer IDs, which are
broadcast, and every other word uses its hash with the sign bit set. N-grams are stored as matrices
of word IDs, with rows v, u, w for trigrams ``u v w``, and rows v, w for bigrams.

The model is range-partitioned by context (v, u) so that shards have equal expected load, and a
frequent ``v`` spans many shards. Each shard also holds the bigram counts for its ``v`` values, and
the unigram counts for the rare ones, so scoring a token takes a single lookup.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_run_offsets,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    compute_frequency_cutoffs,
    map_batches,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
    slices,
    stored,
    text_as_bytes,
)
from valuescreen.llm.packed import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    pack_block,
    sum_blocks,
    unpack_blocks,
)
from valuescreen.llm.words import TokenizedTexts, build_byte_class_table, split_words
from valuescreen.operators.combining import union_all

MAX_BROADCAST_WORDS = 500_000
SHARD_TOKENS = 1 << 20

_RARE, _START, _END, _FIRST_WORD = range(4)
_WORD_ID_BITS = 21
_WORD_ID_MASK = (1 << _WORD_ID_BITS) - 1
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9a-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_SLICE_BYTES = 8 << 20
_LOOKUPS_PER_SHARD_TOKEN = 8
_NGRAM_MERGE_THRESHOLD = 1 << 20
_NGRAM_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, rare_words binary"
# Costs (negative log probabilities) are summed in fixed point, so totals are order-independent.
_COST_UNIT = 2.0**-20
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])


class Vocabulary:
    """Maps words to IDs and contexts to shards."""

    def __init__(self, hashes: np.ndarray, frequencies: np.ndarray, num_shards: int):
        self.size = len(frequencies)
        self.shards = num_shards
        self._words = pd.Index(hashes)
        self._shares = frequencies / frequencies.sum()
        self._before = counts_to_offsets(frequencies)[:-1] / frequencies.sum()

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each token or end-of-text marker, and its row index."""
        tokens = _tokenize(texts)
        hashes = tokens.hashes().view(np.int64)
        indices = self._words.get_indexer(hashes)
        word_ids = np.where(indices < 0, hashes | -1 << 63, indices + _FIRST_WORD)
        lengths = np.diff(tokens.offsets)
        offsets = counts_to_offsets(np.where(lengths > 0, lengths + 3, 0))
        padded = np.full(offsets[-1], _START)
        padded[concat_ranges(offsets[:-1] + 2, lengths)] = word_ids
        padded[offsets[1:][lengths > 0] - 1] = _END
        starts = np.flatnonzero(padded[2:] != _START)
        return (
            np.stack([padded[shift:][starts] for shift in (1, 0, 2)]),
            offsets_to_row_indices(offsets)[starts],
        )

    def shard_of(
        self, last_words: np.ndarray, previous_words: np.ndarray
    ) -> np.ndarray:
        """Return each context's shard, range-partitioning by estimated cumulative probability.

        A rare word has a zero-width range, so all contexts that end in it share a shard.
        """
        return self._shard_at(last_words, self._place(previous_words, 0.0))

    def span_of(self, last_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards for contexts ending in each word."""
        first_shards = self._shard_at(last_words, 0.0)
        return first_shards, self._shard_at(last_words, 1.0) - first_shards + 1

    def _shard_at(
        self, word_ids: np.ndarray, fraction: np.ndarray | float
    ) -> np.ndarray:
        return (
            (self._place(word_ids, fraction) * self.shards)
            .astype(np.int64)
            .clip(0, self.shards - 1)
        )

    def _place(self, word_ids: np.ndarray, fraction: np.ndarray | float) -> np.ndarray:
        vocab_ids = np.maximum(word_ids, _RARE)
        fraction = np.where(word_ids < 0, 1 + word_ids * 2.0**-63, fraction)
        return self._before[vocab_ids] + self._shares[vocab_ids] * fraction


@dataclass(frozen=True)
class _SmoothingParams:
    """``discounts`` by n-gram order, and counts of distinct ``predecessors`` of frequent words."""

    discounts: dict[int, np.ndarray]
    predecessors: np.ndarray
    bigrams: int
    unseen_probability: float

    def unigrams(
        self, word_ids: np.ndarray, rare_predecessor_counts: np.ndarray
    ) -> np.ndarray:
        """Return the smoothed unigram probability of each word."""
        frequent_predecessor_counts = self.predecessors[np.maximum(word_ids, _RARE)]
        counts = np.where(
            word_ids < 0, rare_predecessor_counts, frequent_predecessor_counts
        )
        discounted_counts = counts - self.discounts[1][np.minimum(counts, 3)]
        return discounted_counts / max(self.bigrams, 1) + self.unseen_probability


class _NgramCounts:
    """Lookup table for one shard's n-grams of one order. Index -1 holds the values for misses."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        context_codes, contexts = pd.factorize(_hash_ngram_ids(ngrams[:-1]))
        capped_counts = np.minimum(counts, 3)
        totals = np.bincount(context_codes, counts)
        # Sum per discount level so that floating-point rounding does not depend on n-gram order.
        discount_mass = sum(
            discounts[k] * np.bincount(context_codes, capped_counts == k)
            for k in (1, 2, 3)
        )
        self._grams = pd.Index(_hash_ngram_ids(ngrams))
        self._contexts = pd.Index(contexts)
        self._own = np.append(
            (counts - discounts[capped_counts]) / totals[context_codes], 0.0
        )
        self._left = np.append(discount_mass / totals, 1.0)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's index, discounted probability and backoff weight."""
        ngram_indices = self._grams.get_indexer(_hash_ngram_ids(ngrams))
        context_indices = self._contexts.get_indexer(_hash_ngram_ids(ngrams[:-1]))
        return ngram_indices, self._own[ngram_indices], self._left[context_indices]


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``counts`` holds n-gram blocks keyed by ``shard`` and ``n``."""

    counts: DataFrame
    vocabulary: Broadcast
    smoothing: Broadcast
    shard_tokens: int

    def perplexities(self, texts: DataFrame, num_passes: int) -> DataFrame:
        """Compute ``perplexity`` per ``doc_id`` with tokens by joining its trigrams to the counts.

        Documents are processed in ``num_passes`` passes, so only one pass's lookups are on disk at
        a time. Shards with too many lookups for one task are replicated to spread the load.
        """
        spark = texts.sparkSession
        vocabulary = self.vocabulary
        shard_loads = _sum_vectors(
            texts, partial(_count_lookups, vocabulary), vocabulary.value.shards
        )
        copies = 1 + shard_loads // (
            num_passes * self.shard_tokens * _LOOKUPS_PER_SHARD_TOKEN
        )
        broadcast_copies = spark.sparkContext.broadcast(copies)
        counts = map_batches(
            self.counts,
            partial(_with_replica_counts, broadcast_copies),
            f"{_NGRAM_BLOCK_SCHEMA}, n int, copies long",
        ).withColumn("copy", F.expr("explode(sequence(0L, copies - 1))"))
        partition_fn = partial(_partition_lookups, vocabulary, broadcast_copies)
        score_fn = partial(_score_lookups, self.smoothing, int(copies.sum()))
        results = []
        for pass_index in range(num_passes):
            pass_texts = texts.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index
            )
            lookups = map_batches(
                pass_texts,
                partition_fn,
                f"{_NGRAM_BLOCK_SCHEMA}, copy long, doc_ids binary",
            )
            costs = map_cogroups(
                counts, lookups, ["shard", "copy"], score_fn, BLOCK_SCHEMA
            )
            perplexities = map_groups(
                costs,
                ["shard"],
                _compute_perplexities,
                "doc_id long, perplexity double",
            )
            results.append(stored(perplexities, "perplexities"))
        return union_all(results)


def train_trigram_model(
    corpus: DataFrame,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> TrigramModel:
    """Train a trigram model on the ``text`` column of a trusted corpus, without pruning.

    Tokens are runs of letters and digits, with A-Z lower-cased, and runs of punctuation. Each text
    is treated as one sentence. At most ``broadcast_words`` words are broadcast, which affects
    performance but not results. Null and blank texts are ignored, and duplicate rows are counted
    each time. An empty corpus gives a uniform model.
    """
    if broadcast_words + _FIRST_WORD > _WORD_ID_MASK:
        raise ValueError(
            f"the numbers of {broadcast_words} words do not fit {_WORD_ID_BITS} bits"
        )
    texts = corpus.select(text_as_bytes())
    sc = corpus.sparkSession.sparkContext
    local_vocabulary = _build_vocabulary(texts, broadcast_words, shard_tokens)
    vocabulary = sc.broadcast(local_vocabulary)

    def count_ngrams(df: DataFrame, count_fn, n: int, label: str) -> DataFrame:
        blocks = map_batches(df, partial(count_fn, vocabulary), _NGRAM_BLOCK_SCHEMA)
        return stored(
            map_groups(
                blocks, ["shard"], partial(_merge_shard_blocks, n), _NGRAM_BLOCK_SCHEMA
            ),
            label,
        )

    trigrams = count_ngrams(texts, _count_trigrams, 3, "trigrams")
    bigrams = count_ngrams(trigrams, _count_continuations, 2, "bigrams")
    lower_orders = map_batches(
        bigrams,
        partial(_partition_lower_orders, vocabulary),
        f"{_NGRAM_BLOCK_SCHEMA}, n int",
    )
    counts = trigrams.withColumn("n", F.lit(3)).union(
        stored(lower_orders, "lower-orders")
    )
    smoothing = _estimate_smoothing(trigrams, bigrams, local_vocabulary.size)
    return TrigramModel(counts, vocabulary, sc.broadcast(smoothing), shard_tokens)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _TOKEN_BYTE_CLASSES, lower=True)


def _build_vocabulary(texts: DataFrame, size: int, shard_tokens: int) -> Vocabulary:
    """Build a vocabulary that assigns small IDs to at most ``size`` of the most frequent words."""
    partial_counts = map_batches(texts, _count_words, "word long, count long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    min_count, num_tokens = (
        compute_frequency_cutoffs(word_counts, [], size).fillna({"total": 0}).first()
    )
    frequent_words = word_counts.where(F.col("count") >= min_count).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    frequencies = frequent_words["count"].to_numpy()
    frequencies = np.concatenate(
        [[1 + num_tokens - frequencies.sum(), 1, 1], frequencies]
    )
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(num_tokens / shard_tokens)
    )
    return Vocabulary(frequent_words["word"].to_numpy(), frequencies, num_shards)


def _estimate_smoothing(
    trigrams: DataFrame, bigrams: DataFrame, size: int
) -> _SmoothingParams:
    predecessor_counts = _sum_vectors(bigrams, partial(_count_predecessors, size), size)
    histograms = {
        1: _sum_vectors(bigrams, _compute_rare_counts_of_counts, 6)
        + _histogram(predecessor_counts),
        2: _sum_vectors(bigrams, _compute_counts_of_counts, 6),
        3: _sum_vectors(trigrams, _compute_counts_of_counts, 6),
    }
    discounts = {
        n: _estimate_discounts(histogram[:5]) for n, histogram in histograms.items()
    }
    num_words = histograms[1].sum()
    num_bigrams = int(histograms[2].sum())
    backoff_weight = (
        histograms[1] @ discounts[1][np.minimum(np.arange(6), 3)] / num_bigrams
        if num_bigrams
        else 1.0
    )
    # The end-of-text marker always counts as a word, and one extra entry covers all unseen words.
    return _SmoothingParams(
        discounts,
        predecessor_counts,
        num_bigrams,
        backoff_weight / (max(num_words, 1) + 1),
    )


def _sum_vectors(df: DataFrame, vector_fn, length: int) -> np.ndarray:
    """Sum the vectors that ``vector_fn`` yields for the batches of every partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        total = sum(vector_fn(batches), np.zeros(length, np.int64))
        yield {"place": np.flatnonzero(total), "amount": total[total != 0]}

    partial_sums = map_batches(df, sum_partition, "place int, amount long")
    sums = partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(length, np.int64)
    total[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return total


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using defaults if the data is too sparse."""
    counts = np.arange(1, 4)
    frequency = counts_of_counts[1:]
    if not frequency.all():
        return _FALLBACK_DISCOUNTS
    base_discount = frequency[0] / (frequency[0] + 2 * frequency[1])
    discounts = counts - (counts + 1) * base_discount * frequency[1:] / frequency[:-1]
    return np.append(0.0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _histogram(counts: np.ndarray) -> np.ndarray:
    """Return how many counts are 1, 2, 3, 4 and 5+, at indices 1 to 5."""
    return np.bincount(np.minimum(counts[counts > 0], 5), minlength=6)


def _hash_ngram_ids(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, word_ids: splitmix64(acc) + word_ids, ngrams.view(np.uint64)
    ).view(np.int64)


def _encode_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Bit-pack each n-gram into one compressible integer, with a placeholder for each rare word."""
    return reduce(
        lambda acc, word_ids: acc << _WORD_ID_BITS | np.maximum(word_ids, _RARE),
        ngrams,
        0,
    )


def _group_by_shard(
    shards: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct shards and their n-gram indices, sorted by key for better compression."""
    order = np.argsort(_encode_ngram_keys(ngrams))
    order = order[np.argsort(shards[order], kind="stable")]
    offsets = find_run_offsets(shards[order])
    return shards[order[offsets[:-1]]], [
        order[start:end] for start, end in zip(offsets, offsets[1:])
    ]


def _pack_ngrams(tables: Iterable[Sequence[np.ndarray]]) -> ColumnBatch:
    """Serialize each table of n-grams and values to a row, with rare IDs in ``rare_words``."""
    blocks, rare_words = [], []
    for ngrams, *values in tables:
        blocks.append(pack_block(_encode_ngram_keys(ngrams), *values))
        rare_words.append(ngrams[ngrams < 0].astype("<i8", copy=False).tobytes())
    return {"block": blocks, "rare_words": rare_words}


def _unpack_ngrams(
    n: int, batches: Iterable[pa.RecordBatch | pa.Table]
) -> Iterator[tuple]:
    shifts = _WORD_ID_BITS * np.arange(n)[::-1, None]
    for batch in batches:
        for (keys, *values), rare_words in zip(
            unpack_blocks(batch["block"]), batch["rare_words"]
        ):
            ngrams = keys >> shifts & _WORD_ID_MASK
            ngrams[ngrams == _RARE] = np.frombuffer(rare_words.as_py(), "<i8")
            yield ngrams, *values


def _partition_ngrams(
    shards: np.ndarray, ngrams: np.ndarray, *values: np.ndarray
) -> ColumnBatch:
    shards, groups = _group_by_shard(shards, ngrams)
    tables = (
        [column.take(indices, axis=-1) for column in (ngrams, *values)]
        for indices in groups
    )
    return {"shard": shards, **_pack_ngrams(tables)}


def _sum_ngram_counts(tables: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams across ``tables`` and their summed counts."""
    ngrams, counts = (np.concatenate(column, axis=-1) for column in zip(*tables))
    keys = _encode_ngram_keys(ngrams)
    order = np.argsort(keys)
    has_rare_word = (ngrams < 0).any(axis=0)[order]
    rare_indices = order[has_rare_word]
    order[has_rare_word] = rare_indices[
        np.lexsort([*ngrams[::-1, rare_indices], keys[rare_indices]])
    ]
    ngrams = ngrams.take(order, axis=1)
    starts = find_run_offsets(*ngrams)[:-1]
    return ngrams.take(starts, axis=1), np.add.reduceat(counts[order], starts)


def _merge_shard_blocks(n: int, blocks: pa.Table) -> ColumnBatch:
    tables, num_buffered = [], 0
    for ngrams, counts in _unpack_ngrams(n, [blocks]):
        tables.append((ngrams, counts))
        num_buffered += len(counts)
        if num_buffered > max(_NGRAM_MERGE_THRESHOLD, len(tables[0][1])):
            tables = [_sum_ngram_counts(tables)]
            num_buffered = 0
    return {"shard": blocks["shard"][:1], **_pack_ngrams([_sum_ngram_counts(tables)])}


def _count_words(batches) -> Iterator[ColumnBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        word_hashes, counts = np.unique(
            _tokenize(batch["text"]).hashes(), return_counts=True
        )
        yield {"word": word_hashes.view(np.int64), "count": counts}


def _count_trigrams(vocabulary: Broadcast, batches) -> Iterator[ColumnBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        ngrams = vocabulary.value.trigrams(batch["text"])[0]
        ngrams, counts = _sum_ngram_counts([(ngrams, np.ones_like(ngrams[0]))])
        yield _partition_ngrams(vocabulary.value.shard_of(*ngrams[:2]), ngrams, counts)


def _count_continuations(vocabulary: Broadcast, batches) -> Iterator[ColumnBatch]:
    """Compute each bigram's continuation count: the number of distinct words that precede it.

    Bigrams are partitioned as contexts, which co-locates all that end in the same rare word.
    """
    for trigrams, counts in _unpack_ngrams(3, batches):
        bigrams, counts = _sum_ngram_counts([(trigrams[::2], np.ones_like(counts))])
        yield _partition_ngrams(
            vocabulary.value.shard_of(*bigrams[::-1]), bigrams, counts
        )


def _compute_counts_of_counts(batches) -> Iterator[np.ndarray]:
    return (
        _histogram(counts)
        for batch in batches
        for _, counts in unpack_blocks(batch["block"])
    )


def _count_predecessors(size: int, batches) -> Iterator[np.ndarray]:
    for (_, word_ids), _ in _unpack_ngrams(2, batches):
        yield np.bincount(word_ids[word_ids >= 0], minlength=size)


def _compute_rare_counts_of_counts(batches) -> Iterator[np.ndarray]:
    for (_, word_ids), _ in _unpack_ngrams(2, batches):
        yield _histogram(np.unique(word_ids[word_ids < 0], return_counts=True)[1])


def _partition_lower_orders(vocabulary: Broadcast, batches) -> Iterator[ColumnBatch]:
    """Replicate each bigram to all shards its first word spans, and route rare words to theirs.

    A rare word's predecessor count is stored with its unigram and with every bigram ending in it.
    """
    for bigrams, counts in _unpack_ngrams(2, batches):
        word_ids, codes, predecessor_counts = np.unique(
            bigrams[1], return_inverse=True, return_counts=True
        )
        is_rare = word_ids < 0
        unigram_table = word_ids[None, is_rare], predecessor_counts[is_rare]
        bigram_table = bigrams, counts, np.where(is_rare, predecessor_counts, 0)[codes]
        for ngrams, *values in (unigram_table, bigram_table):
            first_shards, spans = vocabulary.value.span_of(ngrams[0])
            replicated = (
                np.repeat(column, spans, axis=-1) for column in (ngrams, *values)
            )
            rows = _partition_ngrams(concat_ranges(first_shards, spans), *replicated)
            yield {**rows, "n": np.full(len(rows["shard"]), len(ngrams))}


def _count_lookups(vocabulary: Broadcast, batches) -> Iterator[np.ndarray]:
    for batch in slices(batches):
        shards = vocabulary.value.shard_of(
            *vocabulary.value.trigrams(batch["text"])[0][:2]
        )
        yield np.bincount(shards, minlength=vocabulary.value.shards)


def _with_replica_counts(copies: Broadcast, batches) -> Iterator[ColumnBatch]:
    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns))
        yield columns | {"copies": copies.value[batch["shard"].to_numpy()]}


def _partition_lookups(
    vocabulary: Broadcast, copies: Broadcast, batches
) -> Iterator[ColumnBatch]:
    """Emit a block of trigrams per slice and shard, each with an index into its ``doc_ids``."""
    for batch in slices(batches, _SLICE_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        ngrams, doc_indices = vocabulary.value.trigrams(batch["text"])
        shards, groups = _group_by_shard(vocabulary.value.shard_of(*ngrams[:2]), ngrams)
        doc_id_blocks = []
        for indices in groups:
            has_lookups = np.bincount(doc_indices[indices], minlength=len(doc_ids)) > 0
            doc_indices[indices] = np.cumsum(has_lookups)[doc_indices[indices]] - 1
            doc_id_blocks.append(pack_block(doc_ids[has_lookups]))
        blocks = _pack_ngrams(
            (ngrams.take(indices, axis=1), doc_indices[indices]) for indices in groups
        )
        replica_ids = TaskContext.get().partitionId() % copies.value[shards]
        yield {"shard": shards, "copy": replica_ids, "doc_ids": doc_id_blocks, **blocks}


def _load_ngrams_of_order(
    counts: pa.Table, n: int, values: int
) -> tuple[np.ndarray, ...]:
    """Return a shard's n-grams of order ``n``, followed by their value columns."""
    tables = map(
        np.vstack, _unpack_ngrams(n, [counts.filter(counts["n"].to_numpy() == n)])
    )
    table = np.hstack([np.zeros((n + values, 0), np.int64), *tables])
    return table[:n], *table[n:]


def _score_lookups(
    smoothing: Broadcast, buckets: int, counts: pa.Table, lookups: pa.Table
) -> Iterator[ColumnBatch]:
    """Compute each document's cost and token count in one shard, hash-partitioned by document.

    A token's probability is its unigram probability times a context gain. The gain depends on the
    unigram probability only for a seen bigram, which stores the count needed to compute it. The
    unigram factor is added to the cost of the next token, whose shard holds that count. For the
    end-of-text marker it is added to the cost of the first token.
    """
    if not len(lookups):
        return
    params = smoothing.value
    (rare_words,), word_predecessors = _load_ngrams_of_order(counts, 1, values=1)
    *bigram_table, bigram_predecessors = _load_ngrams_of_order(counts, 2, values=2)
    bigrams = _NgramCounts(*bigram_table, params.discounts[2])
    trigrams = _NgramCounts(
        *_load_ngrams_of_order(counts, 3, values=1), params.discounts[3]
    )
    rare_words = pd.Index(rare_words)
    word_predecessors = np.append(word_predecessors, 0)
    bigram_predecessors = np.append(bigram_predecessors, 0)
    results = []
    lookup_blocks = zip(_unpack_ngrams(3, [lookups]), unpack_blocks(lookups["doc_ids"]))
    for (ngrams, doc_indices), (doc_ids,) in lookup_blocks:
        _, trigram_probs, trigram_backoff = trigrams.look_up(ngrams)
        bigram_indices, bigram_probs, bigram_backoff = bigrams.look_up(ngrams[::2])
        unigram_probs = params.unigrams(ngrams[2], bigram_predecessors[bigram_indices])
        gains = (
            trigram_probs + trigram_backoff * bigram_probs
        ) / unigram_probs + trigram_backoff * bigram_backoff
        last_words = np.where(ngrams[0] == _START, _END, ngrams[0])
        costs = -np.log(
            gains
            * params.unigrams(
                last_words, word_predecessors[rare_words.get_indexer(last_words)]
            )
        )
        totals = np.bincount(doc_indices, np.rint(costs / _COST_UNIT)).astype(np.int64)
        results.append(np.stack([doc_ids, totals, np.bincount(doc_indices)]))
    doc_ids, totals, token_counts = np.concatenate(results, axis=1)
    yield partition_into_blocks(
        splitmix64(doc_ids.view(np.uint64)).view(np.int64) % buckets,
        doc_ids,
        totals,
        token_counts,
    )


def _compute_perplexities(costs: pa.Table) -> ColumnBatch:
    doc_ids, totals, token_counts = sum_blocks(costs["block"], columns=3)
    return {"doc_id": doc_ids, "perplexity": np.exp(totals / token_counts * _COST_UNIT)}
