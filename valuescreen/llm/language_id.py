"""Word-based language identification, backing off to character n-grams for unknown words.

The method is from Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).

The model has one table for words and one per n-gram length, and grows with the training data.
Small tables and the most frequent words are broadcast. The remaining words are joined to the large
tables. Scores are integers, so the broadcast and join paths give bit-identical results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, dropwhile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    flatten_list_array,
    hash_ngrams,
    to_list_array,
    offsets_to_row_indices,
    reduce_rows,
    count_remaining_in_row,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    compute_frequency_cutoffs,
    join_as_struct,
    map_batches,
    slices,
    stored,
    text_as_bytes,
    text_as_valid_utf8,
    flatten_struct,
    with_computed_columns,
)
from valuescreen.llm.words import (
    build_byte_class_table,
    to_padded_code_points,
    split_words,
    hash_strings,
)
from valuescreen.operators.combining import salted_join, union_all

UNDETERMINED = "und"
MAX_BROADCAST_SCORES = 1 << 21
MAX_LANGUAGES = 10_000

_WHOLE_WORD = 0
_LETTER_BYTE_CLASSES = build_byte_class_table(rb"[a-z\x80-\xFF]")
_SLICE_BYTES = 16 << 20
_WORD_SLICE_BYTES = 1 << 17
_STEPS_PER_NAT = 1 << 12
_PREDICTION_SCHEMA = "lang_pred string, score double"


class _FeatureTable:
    """Lookup table of per-language ``scores`` for words, or for n-grams of one length."""

    def __init__(self, size: int, rows: pa.Table, num_languages: int):
        self._size = size
        self._features = pd.Index(rows["feature"].to_numpy())
        self._scores = (
            flatten_list_array(rows["scores"])[0]
            .reshape(len(rows), num_languages)
            .T.copy()
        )

    def mean_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return mean known-feature scores per language and word, and a mask of matched words."""
        features, word_indices = _features(words, self._size)
        indices = self._features.get_indexer(features)
        indices, word_indices = indices[indices >= 0], word_indices[indices >= 0]
        totals = np.stack(
            [
                np.bincount(word_indices, scores[indices], len(words))
                for scores in self._scores
            ]
        )
        match_counts = np.bincount(word_indices, minlength=len(words))
        return totals.astype(np.int64) // np.maximum(match_counts, 1), match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted ``languages`` and per-language ``scores`` of all ``features``.

    A score is the log of a feature's relative frequency in a language, minus the log of the
    frequency assumed for absent features, which therefore score 0. A word is looked up in
    ``first_tables``, then in the features of ``joined_sizes``, then in ``last_tables``.
    """

    languages: list[str]
    features: DataFrame
    first_tables: Broadcast
    joined_sizes: list[int]
    last_tables: Broadcast


def train_language_model(
    examples: DataFrame,
    max_ngram_size: int = 5,
    absent_frequency: float = 1e-7,
    broadcast_scores: int = MAX_BROADCAST_SCORES,
) -> LanguageModel:
    """Train a model by counting the words and character n-grams of ``text`` per ``lang``.

    Rows with a null language or text are ignored, and duplicate rows are counted each time. No
    features are pruned. A feature absent from a language is assigned ``absent_frequency``, or the
    frequency of half a count in the largest language if that is lower. At most ``broadcast_scores``
    scores per table are broadcast, which affects performance but never results.
    """
    sizes = (_WHOLE_WORD, *range(max_ngram_size, 0, -1))
    labelled = examples.select(
        F.col("lang").cast("string"), text_as_valid_utf8()
    ).dropna()
    word_counts = map_batches(
        labelled, _count_words, "lang string, word string, count long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    schema = "lang string, size int, feature long, count long"
    counts = map_batches(
        stored(word_counts, "words"), partial(_count_features, sizes), schema
    )
    counts = stored(counts, "feature-counts")
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, which cannot all be languages"
        )

    features = stored(_score_features(counts, languages, absent_frequency), "features")
    max_rows = broadcast_scores // max(len(languages), 1)
    row_counts = dict(features.groupBy("size").count().collect())
    joined_sizes = list(
        dropwhile(lambda size: row_counts.get(size, 0) <= max_rows, reversed(sizes))
    )[::-1]

    def collect_table(size: int) -> _FeatureTable:
        table_df = features.where(F.col("size") == size)
        if size in joined_sizes:
            table_df = table_df.where(
                F.col("count")
                >= compute_frequency_cutoffs(table_df, [], max_rows).first().cut
            )
        return _FeatureTable(
            size, table_df.select("feature", "scores").toArrow(), len(languages)
        )

    small_tables = [collect_table(size) for size in sizes if size not in joined_sizes]
    first_tables, last_tables = (
        ([collect_table(_WHOLE_WORD)], small_tables)
        if joined_sizes
        else (small_tables, [])
    )
    broadcast = examples.sparkSession.sparkContext.broadcast
    return LanguageModel(
        languages,
        features,
        broadcast(first_tables),
        joined_sizes,
        broadcast(last_tables),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Texts that are null or contain no letters get "und" and 0, as do all texts if the model has no
    languages. Ties go to the first language in sort order, and duplicate rows get identical
    results. A small model needs no shuffle. A large one shuffles the rare words and joins the
    results back on hashes of the text and ``doc_id``, which may be null or duplicated.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    languages = model.languages
    tables = model.first_tables
    slice_bytes = 4 * _SLICE_BYTES // max(len(languages), 8)

    def predict_language(texts: pa.Array) -> ColumnBatch:
        text_scores = _score_texts(tables.value, len(languages), texts)
        return _predict_languages(
            languages, text_scores["scores"], text_scores["n_words"]
        )

    if not model.joined_sizes:
        return with_computed_columns(
            docs,
            [text_as_valid_utf8()],
            predict_language,
            _PREDICTION_SCHEMA,
            slice_bytes,
        )
    join_keys = {
        "id_hash": F.xxhash64("doc_id"),
        "text_hash": F.xxhash64(text_as_bytes()),
    }
    texts = docs.select(
        *(key.alias(name) for name, key in join_keys.items()), text_as_valid_utf8()
    )
    inputs = [F.col("scores"), F.col("n_words")]
    predict_fn = partial(_predict_languages, languages)
    predictions = with_computed_columns(
        _score_texts_with_join(texts, model, slice_bytes),
        inputs,
        predict_fn,
        _PREDICTION_SCHEMA,
    )
    predictions = stored(
        predictions.select(*join_keys, "lang_pred", "score").distinct(), "languages"
    )
    return flatten_struct(
        *join_as_struct(docs, join_keys, predictions), ["lang_pred", "score"]
    )


def _score_features(
    counts: DataFrame, languages: list[str], absent_frequency: float
) -> DataFrame:
    """Return one row per feature, with its total ``count`` and per-language ``scores``."""
    language_sums = (
        F.sum(F.when(F.col("lang") == language, F.col("count")))
        for language in languages
    )
    counts_by_language = F.array(*language_sums).cast("array<long>")
    totals = counts.groupBy("size").agg(counts_by_language.alias("totals"))
    frequency_floor = F.least(F.lit(absent_frequency), 0.5 / F.array_max("totals"))

    def compute_score(count: Column, total: Column) -> Column:
        quantized = F.round(F.log(count / total / frequency_floor) * _STEPS_PER_NAT)
        return F.greatest(quantized.cast("int"), F.lit(0))

    return (
        counts.groupBy("size", "feature")
        .agg(counts_by_language.alias("counts"), F.sum("count").alias("count"))
        .join(F.broadcast(totals), "size")
        .select(
            "size",
            "feature",
            "count",
            F.zip_with("counts", "totals", compute_score).alias("scores"),
        )
    )


def _score_with_backoff(
    tables: list[_FeatureTable], num_languages: int, words: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each word's scores from the first matching table, and a mask of unmatched words."""
    scores = np.zeros((num_languages, len(words)), np.int64)
    unmatched = np.ones(len(words), bool)
    for table in tables:
        scores[:, unmatched], matched = table.mean_scores(words.filter(unmatched))
        unmatched[unmatched] = ~matched
    return scores, unmatched


def _score_texts(
    tables: list[_FeatureTable], num_languages: int, texts: pa.Array
) -> ColumnBatch:
    """Return each text's summed word ``scores``, its word count and its ``unscored`` words."""
    codes, words, offsets = _tokenize(texts)
    scores, unmatched = _score_with_backoff(tables, num_languages, words)
    totals = np.stack(
        [reduce_rows(np.add, lang_scores[codes], offsets) for lang_scores in scores],
        axis=1,
    )
    unscored_indices = np.flatnonzero(unmatched[codes])
    return {
        "scores": to_list_array(
            num_languages * np.arange(len(texts) + 1), totals.ravel()
        ),
        "n_words": pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), np.diff(offsets), 0
        ),
        "unscored": to_list_array(
            unscored_indices.searchsorted(offsets), words.take(codes[unscored_indices])
        ),
    }


def _predict_languages(
    languages: list[str], scores: pa.Array, n_words: pa.Array
) -> ColumnBatch:
    totals = flatten_list_array(scores)[0].reshape(-1, len(languages))
    n_words = n_words.to_numpy()
    log_odds = (totals - totals.max(axis=1, keepdims=True)) / _STEPS_PER_NAT
    # Words in a text are not independent, so use sqrt(n_words) as the softmax temperature.
    odds = np.exp(log_odds / np.sqrt(np.maximum(n_words, 1))[:, None])
    predictions = pa.array(languages).take(totals.argmax(axis=1))
    return {
        "lang_pred": pc.if_else(n_words > 0, predictions, UNDETERMINED),
        "score": np.where(n_words > 0, 1 / odds.sum(axis=1), 0.0),
    }


def _score_texts_with_join(
    texts: DataFrame, model: LanguageModel, slice_bytes: int
) -> DataFrame:
    """Score each text's common words map-side, then add its rare words' scores with a join."""
    tables = model.first_tables
    num_languages = len(model.languages)

    def score_common_words(texts: pa.Array) -> ColumnBatch:
        return _score_texts(tables.value, num_languages, texts)

    schema = "scores array<long>, n_words long, unscored array<binary>"
    text_scores = with_computed_columns(
        texts, [F.col("text")], score_common_words, schema, slice_bytes
    ).drop("text")
    text_scores = stored(
        text_scores.withColumn("row", F.monotonically_increasing_id()), "tallies"
    )
    occurrences = text_scores.select("row", F.explode("unscored").alias("word"))
    word_scores = _score_words_with_join(occurrences.select("word").distinct(), model)
    occurrences = occurrences.select("row", F.xxhash64("word").alias("key"))
    rare_by_row = salted_join(occurrences, word_scores, ["key"], ["row"]).groupBy("row")
    total_scores = F.zip_with("scores", "added", lambda common, rare: common + rare)
    return text_scores.join(
        rare_by_row.agg(_sum_score_arrays(num_languages).alias("added")), "row", "left"
    ).withColumn("scores", F.coalesce(total_scores, "scores"))


def _score_words_with_join(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``scores`` for distinct words by hash ``key``, using one join per large table."""
    tables = model.last_tables
    num_languages = len(model.languages)
    unmatched, results = words, []
    for size in model.joined_sizes:
        keyed_words = stored(unmatched.select("word"), "rare-words").withColumn(
            "key", F.xxhash64("word")
        )
        word_features = map_batches(
            keyed_words, partial(_explode_features, size), "key long, feature long"
        )
        feature_scores = model.features.where(F.col("size") == size).select(
            "feature", "scores"
        )
        if size == _WHOLE_WORD:
            mean_scores = word_features.join(feature_scores, "feature")
        else:
            mean_scores = (
                salted_join(word_features, feature_scores, ["feature"], ["key"])
                .groupBy("key")
                .agg(
                    _sum_score_arrays(num_languages).alias("sums"),
                    F.count("*").alias("n"),
                )
                .withColumn(
                    "scores", F.expr("transform(sums, total -> int(total DIV n))")
                )
            )
        results.append(stored(mean_scores.select("key", "scores"), "word-scores"))
        unmatched = keyed_words.join(results[-1], "key", "left_anti")

    def score_by_ngrams(words: pa.Array) -> ColumnBatch:
        scores, _ = _score_with_backoff(tables.value, num_languages, words)
        return {
            "scores": to_list_array(
                num_languages * np.arange(len(words) + 1), scores.T.ravel()
            )
        }

    inputs = [F.col("word")]
    backoff_scores = with_computed_columns(
        unmatched, inputs, score_by_ngrams, "scores array<int>", _WORD_SLICE_BYTES
    )
    return union_all(
        [*results, stored(backoff_scores.select("key", "scores"), "word-scores")]
    )


def _sum_score_arrays(num_languages: int) -> Column:
    return F.array(*(F.sum(F.col("scores")[i]) for i in range(num_languages)))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into lower-cased letter runs; return dictionary codes, words and row offsets."""
    cleaned = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    )
    words = split_words(cleaned, _LETTER_BYTE_CLASSES)
    return *words.encoded(), words.offsets


def _features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words, or of their n-grams of ``size``, and each hash's word index."""
    if size == _WHOLE_WORD:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    code_points, offsets = to_padded_code_points(words)
    starts = np.flatnonzero(count_remaining_in_row(offsets) >= size)
    return (
        hash_ngrams(code_points, size)[starts].view(np.int64),
        offsets_to_row_indices(offsets)[starts],
    )


def _explode_features(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in slices(batches, _WORD_SLICE_BYTES, "word"):
        features, word_indices = _features(batch["word"], size)
        yield {"key": batch["key"].take(word_indices), "feature": features}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        for language, rows in _group_by_language(batch):
            codes, words, _ = _tokenize(rows["text"])
            counts = np.bincount(codes, minlength=len(words))
            yield {
                "lang": pa.repeat(language, len(words)),
                "word": words,
                "count": counts,
            }


def _count_features(
    sizes: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch_group in batched(slices(batches, _WORD_SLICE_BYTES, "word"), 16):
        for language, rows in _group_by_language(pa.concat_batches(batch_group)):
            for size in sizes:
                hashes, word_indices = _features(rows["word"], size)
                codes, features = pd.factorize(hashes)
                yield {
                    "lang": pa.repeat(language, len(features)),
                    "size": np.full(len(features), size),
                    "feature": features,
                    "count": np.bincount(
                        codes, rows["count"].to_numpy()[word_indices]
                    ).astype(np.int64),
                }


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))
