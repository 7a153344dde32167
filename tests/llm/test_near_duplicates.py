"""Tests for the Chosen Path similarity join against a brute-force reference."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm import near_duplicates
from valuescreen.llm.chosen_path import SimilarityConfig
from valuescreen.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from valuescreen.session import create_local_dataframe


def assert_matches_brute_force(spark, texts: list, **options) -> None:
    texts_by_id = dict(
        zip(TextGenerator(0).sample(range(-9000, 9000), len(texts)), texts)
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, texts_by_id), **options)
    assert index_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == brute_force.near_duplicates(texts_by_id, 5)


def make_near_duplicate_texts(
    generator: TextGenerator, num_texts: int, num_words: int
) -> list[str]:
    """Generate edited copies of earlier texts. Edits accumulate, so some pairs no longer match."""
    texts = [generator.text(num_words)]
    while len(texts) < num_texts:
        texts.append(
            generator.edited(generator.choice(texts), generator.choice([0, 1, 1, 2, 3]))
        )
    return texts


def test_transitive_chains_short_texts_and_large_cluster_match_brute_force(spark):
    generator = TextGenerator(1)
    chain = [generator.text(80)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    short_texts = [
        "one",
        " ONE\n",
        "one two",
        "two one",
        "É",
        "é",
        "a " * 5,
        "a " * 500,
        "a " * 4,
    ]
    assert_matches_brute_force(
        spark,
        [
            *BLANK_TEXTS * 2,
            *short_texts,
            *chain,
            *make_near_duplicate_texts(generator, 300, 90),
        ],
    )


def test_pairs_match_at_similarity_threshold_but_not_below(spark):
    generator, texts = TextGenerator(2), []
    for shared_shingles in [80, 79] * 300:
        words = generator.words(104)
        texts += [" ".join(words), " ".join(words[: shared_shingles + 4])]
    dropped_df = near_duplicate_groups(make_documents_df(spark, texts)).where(
        "NOT kept"
    )
    assert set(index_by_doc_id(dropped_df)) == set(range(1, len(texts), 4))


@pytest.mark.parametrize("rounds", [1, 3])
def test_nodes_too_large_for_one_task_match_brute_force(spark, monkeypatch, rounds):
    monkeypatch.setattr(near_duplicates, "_ROUNDS", rounds)
    assert_matches_brute_force(
        spark, make_near_duplicate_texts(TextGenerator(3), 120, 70), chunk_shingles=6000
    )


def test_many_pairs_just_below_threshold_match_brute_force(spark):
    generator = TextGenerator(5)
    template = generator.text(120)
    texts = [
        generator.edited(template, generator.choice([1, 2, 3, 3, 4, 4]))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, chunk_shingles=5000)


def test_higher_recall_requires_more_trees():
    assert SimilarityConfig(recall=0.9).trees < SimilarityConfig(recall=0.999).trees
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1.0)
    with pytest.raises(ValueError, match="too few"):
        assert SimilarityConfig(percent=1).trees


def test_keeps_one_row_per_duplicate_group(spark):
    text = TextGenerator(4).text(100)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (6, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_dataframe(spark, "doc_id long, text string", rows)
    )
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "5",
        "6",
        "None",
    ]
