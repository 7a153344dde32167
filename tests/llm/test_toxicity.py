"""Tests for the string kernel and toxicity classifier. All sentences and insults are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm.string_kernel import (
    BIAS,
    MARGIN_FLOOR,
    KernelSvm,
    SubsequenceKernel,
)
from valuescreen.llm.toxicity import score_toxicity, train_toxicity
from valuescreen.session import create_local_dataframe

KERNEL = SubsequenceKernel()
WORDS = st.lists(st.text("abcñ東", max_size=9), min_size=1, max_size=5)
INSULTS = ["blockhead", "nitwit", "dunce"]


def subsequences(word: str) -> dict:
    padded, weights = f" {word} ", Counter()
    for length in KERNEL.lengths:
        for positions in combinations(range(len(padded)), length):
            if (gaps := positions[-1] - positions[0] + 1 - length) <= KERNEL.max_gaps:
                weights[tuple(padded[position] for position in positions)] += (
                    KERNEL.decay**gaps
                )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_kernel_matrix_and_margins_match_brute_force(words, landmarks):
    landmark_vectors = list(map(subsequences, landmarks))
    expected = np.array(
        [
            [
                sum(
                    value * landmark_vector.get(key, 0)
                    for key, value in word_vector.items()
                )
                for landmark_vector in landmark_vectors
            ]
            for word_vector in map(subsequences, words)
        ]
    )
    assert KERNEL.matrix(pa.array(words), pa.array(landmarks)) == pytest.approx(
        expected
    )
    coefficients = np.linspace(2, -1, len(landmarks))
    margins = KernelSvm(KERNEL, pa.array(landmarks), coefficients).margins(
        pa.array(words)
    )
    assert margins == pytest.approx(
        np.maximum(BIAS + expected @ coefficients, MARGIN_FLOOR)
    )


@pytest.fixture(scope="module")
def flagged(spark):
    generator = TextGenerator(1)
    sentences = [
        f"{generator.text(6)} {word} {generator.text(3)}."
        for word in INSULTS * 15 + [""] * 155
    ]
    sentences[100] = "Wit blocked the dune."
    labels = [(n, int(n < 45)) for n in range(200)] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        make_documents_df(spark, sentences),
        create_local_dataframe(spark, "doc_id long, toxic int", labels),
    )

    def get_toxic_texts(texts: list) -> list:
        scores = index_by_doc_id(
            score_toxicity(make_documents_df(spark, texts), model), "score"
        )
        assert all(0 < score < 1 for (score,) in scores.values())
        return [text for doc_id, text in enumerate(texts) if scores[doc_id] >= (0.5,)]

    return get_toxic_texts


def test_flags_obfuscated_insults(flagged):
    variants = ["NITWIT!", "n.i.t.w.i.t", "d u n c e", "dun4ce"]
    variants += ["bloxckhead", "blockheaad", "nittwit"]
    texts = [f"what {variant} then" for variant in variants]
    assert flagged(texts) == texts


def test_does_not_flag_similar_words_seen_in_one_negative_example(flagged):
    assert flagged(["a blocked head wit dune"]) == []


def test_flags_single_insult_regardless_of_document_length(flagged):
    long_text = TextGenerator(2).text(60_000)
    clean_texts = [*BLANK_TEXTS, long_text, "1234", "d u", "n c e", "z" * 5000]
    assert flagged([*clean_texts, f"{long_text} dunce"]) == [f"{long_text} dunce"]


def test_does_not_flag_single_insult_when_labelled_non_toxic(spark):
    generator = TextGenerator(3)
    phrases = ["nitwit dunce"] * 40 + ["nitwit", "dunce"] * 3 + [""] * 254
    sentences = [
        f"{generator.text(6)} {phrase} {generator.text(3)}." for phrase in phrases
    ]
    labels_df = create_local_dataframe(
        spark, "doc_id long, toxic int", [(n, int(n < 40)) for n in range(300)]
    )
    model = train_toxicity(make_documents_df(spark, sentences), labels_df)
    texts = [
        "ba ke",
        "ba dunce ke",
        "dunce, dunce",
        f"nitwit {generator.text(20_000)} dunce",
    ]
    scores = index_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), model), "score"
    )
    assert scores[0] < scores[1] < (0.5,) < min(scores[2], scores[3])


def test_flags_single_clear_insult_despite_borderline_false_positives(spark):
    generator = TextGenerator(4)
    phrases = ["nitwit nitwit"] * 60 + ["dunce dunce"] * 8 + ["dunce"] * 2 + [""] * 230
    sentences = [
        f"{generator.text(6)} {phrase} {generator.text(3)}." for phrase in phrases
    ]
    labels_df = create_local_dataframe(
        spark, "doc_id long, toxic int", [(n, int(n < 68)) for n in range(300)]
    )
    model = train_toxicity(make_documents_df(spark, sentences), labels_df)
    borderline_score, toxic_score = model.scores(
        pa.array(["ba dunce ke", "ba nitwit ke"])
    )
    assert borderline_score < 0.5 < toxic_score
