"""Tests for the sharded Kneser-Ney model against a reference model, and for quality thresholds."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import sliding_windows
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm import quality
from valuescreen.llm.kneser_ney import train_trigram_model
from valuescreen.llm.quality import classify_quality, select_trusted_documents

START = "<start>"
END = "<end>"
UNKNOWN = "<unknown>"


def tokens(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[0-9a-z\x80-\xFF]+|[^0-9a-z\x80-\xFF\s]+", (text or "").encode().lower()
    )


class ReferenceTrigramModel:
    def __init__(self, texts: list):
        self.known = {word for text in texts for word in tokens(text)}
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            n, counts_by_context = Counter(counts.values()), defaultdict(dict)
            base_discount = n[1] / (n[1] + 2 * n[2])
            discounts = [
                0,
                *(k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            discounts_valid = min(discounts[1:]) > 0
            self.orders[order] = counts_by_context, (
                discounts if discounts_valid else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [word if word in self.known else UNKNOWN for word in tokens(text)]
        return sliding_windows((START, START, *words, END), 3) if words else []

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts_by_context, discounts = self.orders[len(ngram)]
        word_counts = counts_by_context.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not word_counts:
            return backoff_prob
        count = word_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in word_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(word_counts.values())

    def perplexity(self, text: str | None) -> float | None:
        neg_log_probs = [
            -math.log(self.probability(ngram)) for ngram in self.trigrams(text)
        ]
        return (
            math.exp(sum(neg_log_probs) / len(neg_log_probs)) if neg_log_probs else None
        )


def generate_texts(generator: TextGenerator, num_texts: int) -> list[str]:
    words = ["the", "The", ",", "?!", *TextGenerator(0).words(1500)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(generator.choices(words, weights, k=generator.randint(1, 80)))
        for _ in range(num_texts)
    ]


@pytest.mark.parametrize(
    ("broadcast_words", "shard_tokens"), [(10_000, 1 << 20), (500, 300)]
)
def test_perplexities_match_reference_model(spark, broadcast_words, shard_tokens):
    generator = TextGenerator(1)
    trusted_texts = [*generate_texts(generator, 150), *BLANK_TEXTS]
    texts = [
        *BLANK_TEXTS,
        *trusted_texts[:5],
        *generate_texts(generator, 20),
        generator.text(9),
        *["unseen " * 900] * 9,
    ]
    reference = ReferenceTrigramModel(trusted_texts)
    vocabulary = [*reference.known, END, UNKNOWN]
    assert sum(
        reference.probability((b"the", b",", w)) for w in vocabulary
    ) == pytest.approx(1)

    model = train_trigram_model(
        make_documents_df(spark, trusted_texts), broadcast_words, shard_tokens
    )
    classified_df = classify_quality(
        make_documents_df(spark, texts).withColumn("lang", F.lit("xx")), model
    )
    expected = [
        (value and pytest.approx(value, 1e-5),)
        for value in map(reference.perplexity, texts)
    ]
    assert index_by_doc_id(classified_df, "perplexity") == dict(enumerate(expected))


def test_perplexities_are_independent_of_broadcast_limit(spark):
    generator = TextGenerator(4)
    trusted_df = make_documents_df(spark, [*generate_texts(generator, 100), "solitary"])
    docs_df = make_documents_df(
        spark, ["solitary", "unseen", *generate_texts(generator, 30)]
    )
    baseline, *other_results = (
        index_by_doc_id(
            train_trigram_model(trusted_df, limit, 300).perplexities(docs_df, 1),
            "perplexity",
        )
        for limit in (10_000, 50, 0)
    )
    assert other_results == [baseline, baseline]
    assert baseline[0] < baseline[1]


def test_threshold_is_computed_per_language(spark):
    generator = TextGenerator(2)
    foreign_text = TextGenerator(3, "q w").text(60)
    texts = [
        *generate_texts(generator, 30),
        *(f"{text} {foreign_text}" for text in generate_texts(generator, 30)),
        None,
    ]
    docs_df = make_documents_df(spark, texts).withColumn(
        "lang", F.expr("if(doc_id < 30, 'xx', NULL)")
    )
    model = train_trigram_model(make_documents_df(spark, generate_texts(generator, 99)))
    rows = classify_quality(docs_df, model, keep_quantile=0.8, passes=1).collect()
    assert Counter(row.lang for row in rows if row.keep) == {"xx": 24, None: 24}
    assert Counter(row.tier for row in rows) == {
        "head": 20,
        "middle": 20,
        "tail": 20,
        None: 1,
    }
    assert all(
        row.keep == ((row.perplexity or math.inf) <= row.max_perplexity) for row in rows
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_selects_same_trusted_documents_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", limit)
    ids_df = spark.sql("VALUES (1), (1), (NULL), (7) AS t(doc_id)")
    assert select_trusted_documents(
        make_documents_df(spark, "abc"), ids_df
    ).collect() == [("b",)]
