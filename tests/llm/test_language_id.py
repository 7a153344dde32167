"""Tests for language identification, using synthetic languages."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm.language_id import (
    MAX_BROADCAST_SCORES,
    identify_language,
    train_language_model,
)
from valuescreen.session import create_local_dataframe

SYLLABLES = {"aa": "ta ki mo ru", "bb": "sch ein ung ta", "cc": "да ле ко ми"}
EXAMPLES = [
    (lang, TextGenerator(1, syllables).text(400))
    for lang, syllables in SYLLABLES.items()
]
EXAMPLES += [
    ("bb", "kimorukimoru " * 40),
    ("bb", "rumokirumokiru"),
    (None, "zzz"),
    ("dd", None),
]


@pytest.fixture(scope="module")
def models(spark):
    examples_df = create_local_dataframe(spark, "lang string, text string", EXAMPLES)
    broadcast_limits = {
        "broadcast": MAX_BROADCAST_SCORES,
        "joined": 240,
        "all joined": 0,
    }
    return {
        strategy: train_language_model(examples_df, broadcast_scores=n)
        for strategy, n in broadcast_limits.items()
    }


@pytest.fixture(scope="module", params=["broadcast", "joined"])
def predict(spark, models, request):
    model = models[request.param]
    assert bool(model.joined_sizes) == (request.param == "joined")

    def predict_languages(*texts: str | None) -> list[str]:
        predictions = index_by_doc_id(
            identify_language(make_documents_df(spark, texts), model),
            "lang_pred",
            "score",
        )
        assert all(0 <= score <= 1 for _, score in predictions.values())
        return [predictions[doc_id][0] for doc_id in range(len(texts))]

    return predict_languages


def test_unseen_words_back_off_to_character_ngrams(predict):
    unseen_words = [
        "".join(TextGenerator(2, syllables).words(6)).upper()
        for syllables in SYLLABLES.values()
    ]
    assert predict(*unseen_words, "ддд") == [*SYLLABLES, "cc"]


def test_known_word_takes_precedence_over_ngrams(predict):
    assert predict("«Kimorukimoru»!", "morukitakimoki") == ["bb", "aa"]


def test_long_text_is_not_truncated(predict):
    prefix = TextGenerator(3, SYLLABLES["aa"]).text(20_000)
    suffix = TextGenerator(3, SYLLABLES["cc"]).text(50_000)
    assert predict(f"{prefix} {suffix}") == ["cc"]


def test_texts_without_letters_are_undetermined_and_ties_are_deterministic(predict):
    assert predict(*BLANK_TEXTS, "12 € — ́", "東") == ["und"] * 4 + [predict("京")[0]]
    assert predict("東") != ["und"]


def test_broadcast_and_join_strategies_match_brute_force(spark, models):
    generator = TextGenerator(4, " ".join(SYLLABLES.values()) + " x q")
    texts = [generator.text(generator.randint(1, 4)) for _ in range(200)]
    texts += [*BLANK_TEXTS, "rumokirumokiru", "ta " * 3 + "tata " * 3, "taki" * 20_000]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[3]),
    ]
    docs = create_local_dataframe(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS row"
    )
    broadcast_rows, joined_rows, all_joined_rows = (
        sorted(identify_language(docs, model).collect(), key=repr)
        for model in models.values()
    )
    assert (
        len(joined_rows) == len(rows)
        and broadcast_rows == joined_rows == all_joined_rows
    )
    expected = brute_force.languages(EXAMPLES, texts)
    for row in joined_rows:
        probabilities = expected[row.text]
        assert row.score == pytest.approx(probabilities[row.lang_pred], abs=1e-3)
        assert row.score == pytest.approx(max(probabilities.values()), abs=1e-3)
    assert identify_language(docs.limit(0), models["joined"]).collect() == []


def test_word_rarer_than_one_in_ten_million_stays_in_vocabulary(spark):
    common_df = spark.range(220).selectExpr(
        "if(id < 110, 'aa', 'bb') AS lang",
        "repeat(if(id < 110, 'ta ', 'ki '), 100000) AS text",
    )
    rare_df = create_local_dataframe(
        spark, "lang string, text string", [("bb", "tata")]
    )
    model = train_language_model(common_df.union(rare_df))
    assert index_by_doc_id(
        identify_language(make_documents_df(spark, ["tata"]), model), "lang_pred"
    ) == {0: ("bb",)}
