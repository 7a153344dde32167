"""Word-level substring deduplication across documents, using one FM-index per shard."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.fm_index import FmIndex
from valuescreen.llm.repeats import SHARD_SYMBOLS, RepeatSearch
from valuescreen.llm.words import split_words


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_symbols: int = 2 * SHARD_SYMBOLS
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Repeats within a document are kept.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal ranges of word indices) and
    ``kept_text`` (the remaining words joined by single spaces).

    Null text has no words. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. Rows with a null id are all treated as having the maximum id.
    """
    deduped_df = _WordRepeatSearch(min_words, shard_symbols).apply(
        docs, "n_words", "kept_text"
    )
    return deduped_df.withColumn("kept_text", F.col("kept_text").cast("string"))


class _WordRepeatSearch(RepeatSearch):
    def symbols(self, texts):
        words = split_words(texts)
        return words.hashes(), words.offsets

    def excerpts(self, text, starts, ends):
        words = text.split()
        return [b" ".join(words[start:end]) for start, end in zip(starts, ends)]

    def repeat_starts(self, shard, offsets):
        codes, vocabulary = split_words(shard["data"]).encoded()
        doc_ranks = np.unique(shard["doc_id"], return_inverse=True)[1]
        index = FmIndex(codes, offsets, doc_ranks, len(vocabulary))
        # Skip the earliest document for each anchor, since it has no earlier document to match.
        _, first_rows, anchor_codes = np.unique(
            shard["anchor"], return_index=True, return_inverse=True
        )
        query_rows = np.flatnonzero(doc_ranks > doc_ranks[first_rows][anchor_codes])
        match_lengths = index.matching_statistics(
            codes, offsets[query_rows], offsets[query_rows + 1], doc_ranks[query_rows]
        )
        return np.flatnonzero(match_lengths >= self.window)

    def originals_among(self, occurrences, copies):
        return occurrences

    def remove(self, text, starts, ends):
        words = text.split()
        kept_spans = zip([0, *ends], [*starts, len(words)])
        return len(words), b" ".join(
            b" ".join(words[a:b]) for a, b in kept_spans if a < b
        )
