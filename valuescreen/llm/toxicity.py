"""Toxicity scoring with a string-kernel support vector machine.

Each labeled sentence or document is a bag of words that is toxic if any of its words is toxic
(Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002). All words in clean
texts are negative examples, and the most predictive words in toxic texts are positive examples.

A text's score is that of its highest-margin word, multiplied by the precision on labeled texts with
the same number of flagged words and at least the same maximum margin. The labels therefore
calibrate the margin a single word needs to flag a text, and non-toxic text never dilutes the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.llm.arrays import offsets_to_row_indices, find_run_offsets
from valuescreen.llm.frames import (
    ColumnBatch,
    map_batches,
    slices,
    stored,
    text_as_valid_utf8,
    with_computed_columns,
)
from valuescreen.llm.string_kernel import MARGIN_FLOOR, KernelSvm, SubsequenceKernel
from valuescreen.llm.words import split_words

_SLICE_BYTES = 2 << 20
_MAX_WORD_LENGTH = 64
_MIN_SPELLED_OUT_LETTERS = 3
_STEM_LENGTHS = (5, 7)
_MAX_KEYWORDS_PER_TEXT = 5
_SCORE_SLOPE = 6.0
_MAX_HIT_COUNT = 3
_BINS_PER_MARGIN = 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``texts_per_class`` texts per class are sampled by id hash. A word or stem is a candidate
    toxic keyword if it is at least ``min_lift`` times as frequent in toxic texts as in clean ones.
    The first of the ``rounds`` uses the ``words_per_round`` most frequent clean words as negatives,
    and each later round adds up to that many hard negatives (the highest-margin clean words).
    ``words_per_round`` also caps the number of toxic words.
    """

    texts_per_class: int = 5000
    min_lift: float = 8.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    rounds: int = 4
    words_per_round: int = 1000
    cost: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and a table that calibrates its output for whole texts.

    ``precisions`` has one row per flagged word count (1, 2, 3+) and one column per max-margin bin.
    """

    machine: KernelSvm
    precisions: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        rows, codes, words = _words(texts)
        margins = self.machine.margins(words)[codes]
        max_margins = np.full(len(texts), MARGIN_FLOOR)
        np.maximum.at(max_margins, rows, margins)
        hit_counts = np.bincount(rows[margins >= 0], minlength=len(texts)).clip(
            1, _MAX_HIT_COUNT
        )
        bins = (max_margins.round(9) * _BINS_PER_MARGIN).clip(
            0, self.precisions.shape[1] - 1
        )
        precisions = self.precisions[hit_counts - 1, bins.astype(np.int64)]
        return np.round(precisions / (1 + np.exp(-_SCORE_SLOPE * max_margins)), 9)


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``.

    Null labels and ids are ignored. Identical texts are deduplicated and count as toxic if any of
    their labels is toxic. If no word distinguishes the toxic texts, the model flags nothing.
    """
    schema = "bag long, toxic int, word string, uses long"
    bags_df = map_batches(
        _sample_labeled_texts(docs_df, labels_df, config.texts_per_class),
        _build_bags_of_words,
        schema,
    )
    bags_df = stored(bags_df, "labelled-words")
    toxic_words_df = _select_toxic_keywords(bags_df, config.min_lift)
    clean_words_df = (
        bags_df.where("toxic = 0")
        .groupBy("word")
        .count()
        .join(toxic_words_df, "word", "left_anti")
    )
    clean_words_df = stored(clean_words_df, "clean-words")
    positives = _collect_top_words(toxic_words_df, "count", config.words_per_round)
    negatives = _collect_top_words(clean_words_df, "count", config.words_per_round)
    if not positives:
        svm = KernelSvm(config.kernel, pa.array([], pa.string()), np.zeros(0))
        return ToxicityModel(svm, np.ones((_MAX_HIT_COUNT, 1)))
    svm = _fit_word_classifier(positives, negatives, config)
    for _ in range(config.rounds - 1):
        hard_negatives = _collect_top_words(
            _with_margins(clean_words_df, svm), "margin", config.words_per_round
        )
        negatives = hard_negatives | negatives
        svm = _fit_word_classifier(positives, negatives, config)
    return ToxicityModel(svm, _estimate_precisions(bags_df, svm))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score between 0 and 1 as ``output_col``; 0.5 or higher means toxic.

    The score depends only on the row's full text. Case, digits and punctuation within a word are
    ignored, spelled-out letters are joined into a word, and the kernel tolerates inserted or missing
    letters. A harmless word that resembles a toxic one may therefore be a false positive unless it
    appears in a clean training text. Null or empty text gets the lowest score. No shuffle is
    required, and duplicate rows get identical results.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array):
        return {output_col: broadcast_model.value.scores(texts)}

    input_cols = [text_as_valid_utf8()]
    return with_computed_columns(
        docs_df, input_cols, score_texts, f"`{output_col}` double", _SLICE_BYTES
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each word's row index and dictionary code, plus the vocabulary.

    Words are normalized to lowercase letters. Overlong words are split into overlapping chunks.
    """
    tokens = split_words(texts)
    rows, (codes, raw_words) = offsets_to_row_indices(tokens.offsets), tokens.encoded()
    words = pc.utf8_lower(
        pc.replace_substring_regex(raw_words.cast(pa.string()), r"\PL+", "")
    )
    lengths = pc.utf8_length(words).to_numpy()[codes]

    letter_indices = np.flatnonzero(lengths == 1)
    run_offsets = find_run_offsets(
        letter_indices - np.arange(len(letter_indices)), rows[letter_indices]
    )
    extra_words = [
        (rows[i], words[codes[i]].as_py())
        for i in np.where(lengths > _MAX_WORD_LENGTH)[0]
    ]
    for run in np.flatnonzero(np.diff(run_offsets) >= _MIN_SPELLED_OUT_LETTERS):
        run_indices = letter_indices[run_offsets[run] : run_offsets[run + 1]]
        extra_words.append(
            (rows[run_indices[0]], "".join(words.take(codes[run_indices]).to_pylist()))
        )
    chunks = [
        (row, word[start : start + _MAX_WORD_LENGTH])
        for row, word in extra_words
        for start in range(0, len(word), _MAX_WORD_LENGTH // 2)
    ]
    rows = np.append(rows, np.array([row for row, _ in chunks], np.int64))
    codes = np.append(
        codes, np.arange(len(words), len(words) + len(chunks), dtype=np.int32)
    )
    words = pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LENGTH)
    words = pa.concat_arrays(
        [words, pa.array([chunk for _, chunk in chunks], pa.string())]
    )
    encoded = words.dictionary_encode()
    return rows, encoded.indices.to_numpy()[codes], encoded.dictionary


def _sample_labeled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample ids per class and return their distinct texts. The cap makes the ids safe to broadcast."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    doc_labels_df = doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    clean_df, toxic_df = (
        doc_labels_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_ids_df = F.broadcast(stored(clean_df.union(toxic_df), "labelled-ids"))
    texts_df = (
        docs_df.select("doc_id", "text")
        .join(sampled_ids_df, "doc_id")
        .select(text_as_valid_utf8(), "toxic")
    )
    return texts_df.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.xxhash64("text").alias("bag")
    )


def _build_bags_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in slices(batches):
        rows, codes, words = _words(batch["text"])
        packed_keys, counts = np.unique(rows << 32 | codes, return_counts=True)
        rows, codes = np.divmod(packed_keys, 1 << 32)
        bag_columns = {name: batch[name].take(rows) for name in ("bag", "toxic")}
        yield bag_columns | {"word": words.take(codes), "uses": counts}


def _select_toxic_keywords(bags_df: DataFrame, min_lift: float) -> DataFrame:
    """Select the most predictive words of each toxic text, with the ``count`` of texts per word.

    A word's features (``cue``) are the word itself and its stems. A stem counts once per distinct
    word that has it in a text. A feature's ``evidence`` is its log-likelihood ratio divided by the
    log of the feature count, which rarely exceeds 1 by chance. Every toxic text must contain a toxic
    word, so the threshold for its top-ranked word is only 0.5. Words with less than 10% of the top
    word's evidence are dropped, as they are mostly rare words from texts with many near-duplicates.
    """
    class_sizes = dict(bags_df.groupBy("toxic").agg(F.countDistinct("bag")).collect())
    n_toxic, n_clean = (class_sizes.get(label, 0) + 1 for label in (1, 0))
    full_word = F.concat("word", F.lit(" "))
    features = F.array_distinct(
        F.array(full_word, *(full_word.substr(1, length) for length in _STEM_LENGTHS))
    )
    features_df = bags_df.where("word <> ''").withColumn("cue", F.explode(features))
    counts_df = (
        features_df.groupBy("cue")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
        .where("in_toxic > 0")
    )
    counts_df = stored(counts_df, "cues")

    def llr_term(count_col: str, n_texts: int) -> Column:
        expected = (F.col("in_toxic") + F.col("in_clean")) * (
            n_texts / (n_toxic + n_clean)
        )
        return F.coalesce(
            F.col(count_col) * F.log(F.col(count_col) / expected), F.lit(0.0)
        )

    llr = llr_term("in_toxic", n_toxic) + llr_term("in_clean", n_clean)
    evidence = F.round(llr / math.log(counts_df.count() + 2), 6).cast("decimal(18, 6)")
    meets_min_lift = (
        F.col("in_toxic") / n_toxic >= min_lift * F.col("in_clean") / n_clean
    )
    rank_window = Window.partitionBy("bag").orderBy(F.desc("total"), "word")
    keywords_df = (
        features_df.where("toxic = 1")
        .join(
            counts_df.where(meets_min_lift).select("cue", evidence.alias("evidence")),
            "cue",
        )
        .groupBy("bag", "word")
        .agg(
            F.sum("evidence").alias("total"),
            F.max("evidence").alias("best"),
            F.bool_or(F.col("cue") == full_word).alias("is_lifted"),
        )
        .where("is_lifted AND best > 0.5")
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("share", F.col("total") / F.max("total").over(rank_window))
        .where(
            f"place = 1 OR best > 1 AND share >= 0.1 AND place <= {_MAX_KEYWORDS_PER_TEXT}"
        )
    )
    return stored(keywords_df.groupBy("word").count(), "toxic-words")


def _estimate_precisions(bags_df: DataFrame, svm: KernelSvm) -> np.ndarray:
    """Estimate text-level precision by flagged word count and max-margin threshold.

    The result is non-decreasing along both axes. Each cell is smoothed with one toxic pseudo-count,
    so precision is 1 until labels show otherwise, and low-margin false positives do not reduce the
    precision at higher margins.
    """
    hit_count = F.least(F.sum("uses"), F.lit(_MAX_HIT_COUNT)).alias("hits")
    margin_bin = F.floor(F.max("margin") * _BINS_PER_MARGIN).alias("step")
    flagged_by_bag = (
        _with_margins(bags_df, svm).where("margin >= 0").groupBy("bag", "toxic")
    )
    rows = (
        flagged_by_bag.agg(hit_count, margin_bin)
        .groupBy("toxic", "hits", "step")
        .count()
        .collect()
    )
    text_counts = np.zeros(
        (2, _MAX_HIT_COUNT, max((row.step for row in rows), default=0) + 2)
    )
    for row in rows:
        text_counts[row.toxic, row.hits - 1, : row.step + 1] += row["count"]
    precisions = (text_counts[1] + 1) / (text_counts.sum(axis=0) + 1)
    return np.maximum.accumulate(np.maximum.accumulate(precisions, axis=0), axis=1)


def _collect_top_words(
    words_df: DataFrame, sort_col: str, limit: int
) -> dict[str, int]:
    """Collect the top ``limit`` words as a word-to-count dict, ordered by ``sort_col`` descending."""
    top_df = words_df.orderBy(F.desc(sort_col), "word").limit(limit)
    return dict(top_df.select("word", "count").collect())


def _with_margins(words_df: DataFrame, svm: KernelSvm) -> DataFrame:
    broadcast_svm = words_df.sparkSession.sparkContext.broadcast(svm)

    def compute_margins(words: pa.Array):
        return {"margin": broadcast_svm.value.margins(words).round(9)}

    return with_computed_columns(
        words_df, [F.col("word")], compute_margins, "margin double"
    )


def _fit_word_classifier(
    positives: dict[str, int], negatives: dict[str, int], config: ToxicityTrainingConfig
):
    """Fit the word-level SVM, using the first words of each class as landmarks.

    Sample weights increase with document frequency. Toxic landmarks are augmented with positives
    (``*`` inserted at each interior position) and negatives (each half of the word), which refines
    the decision boundary most around the most frequent toxic words.
    """
    toxic_landmarks = list(positives)[: config.landmarks // 2]
    signed_weights = {}
    for word in reversed(toxic_landmarks):
        relative_freq, half = (
            positives[word] / positives[toxic_landmarks[0]],
            (len(word) + 1) // 2,
        )
        signed_weights |= {
            f"{word[:i]}*{word[i:]}": relative_freq for i in range(1, len(word))
        }
        signed_weights |= {word[:half]: -relative_freq, word[-half:]: -relative_freq}
    for sign, counts in ((1, positives), (-1, negatives)):
        signed_weights |= {
            word: sign * (1 + math.log(count)) for word, count in counts.items()
        }
    return KernelSvm.fit(
        config.kernel,
        landmarks=pa.array([*toxic_landmarks, *negatives][: config.landmarks]),
        words=pa.array(list(signed_weights)),
        signs=np.sign(list(signed_weights.values())),
        costs=config.cost * np.abs(list(signed_weights.values())),
    )
