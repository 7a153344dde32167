"""Tests for byte- and passage-level deduplication against brute-force implementations."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm.repeats import SHARD_SYMBOLS
from valuescreen.llm.substring_dedup import remove_repeated_passages
from valuescreen.llm.suffix_dedup import remove_repeated_bytes
from valuescreen.session import create_local_dataframe

# Small shards make nearly every anchor a hot key, which exercises all anchoring levels.
SHARD_SIZES = [SHARD_SYMBOLS, 150]


@pytest.fixture(scope="module")
def texts() -> dict:
    generator = TextGenerator(1)
    boilerplate = generator.text(25)
    original = generator.text(120)
    texts = [
        *BLANK_TEXTS,
        "short",
        "short",
        original,
        original,
        original.replace(" ", "\n "),
    ]
    texts += [generator.edited(original, 3) for _ in range(6)]
    texts += [
        f"{generator.text(n % 7)} {boilerplate} {generator.text(n % 5)}"
        for n in range(40)
    ]
    texts += [
        " ".join([passage, generator.text(3), passage, passage])
        for passage in map(generator.text, (11, 12, 30))
    ]
    texts += ["a" * 1500, "a" * 40, "b a " * 700, "x " * 600, "x " * 12, "é" * 50]
    halves = generator.text(8), generator.text(8)
    texts += [*halves, " ".join(halves), original.upper()]
    return dict(zip(generator.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("shard_symbols", SHARD_SIZES)
@pytest.mark.parametrize("keep_first", [True, False])
def test_remove_repeated_bytes_matches_brute_force(
    spark, texts, keep_first, shard_symbols
):
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, texts), 40, keep_first, shard_symbols
    )
    expected = brute_force.repeated_bytes(texts, 40, keep_first)
    assert (
        index_by_doc_id(deduped_df, "n_bytes", "removed_spans", "kept_bytes")
        == expected
    )


@pytest.mark.parametrize("shard_symbols", SHARD_SIZES)
def test_remove_repeated_passages_matches_brute_force(spark, texts, shard_symbols):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), 12, shard_symbols
    )
    expected = brute_force.repeated_passages(texts, 12)
    assert (
        index_by_doc_id(deduped_df, "n_words", "removed_spans", "kept_text") == expected
    )


def test_deduplicates_texts_longer_than_scan_size(spark):
    generator = TextGenerator(2)
    long_text = generator.text(140_000)
    texts = {1: long_text, 2: f"own {long_text[long_text.index(' ', 5000) :]} end"}
    deduped_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert index_by_doc_id(deduped_df, "kept_text") == {
        1: (long_text,),
        2: ("own end",),
    }
    deduped_df = remove_repeated_bytes(make_documents_df(spark, texts))
    assert index_by_doc_id(deduped_df, "kept_bytes") == {
        1: (long_text.encode(),),
        2: (b"own  end",),
    }


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    first_text = TextGenerator(3).text(60)
    second_text = TextGenerator(4).text(60)
    rows = [(1, first_text), (1, first_text), (1, second_text), (None, second_text)]
    docs_df = create_local_dataframe(spark, "doc_id long, text string", rows)

    def get_ids_with_removals(deduped_df) -> list:
        return sorted(str(row.doc_id) for row in deduped_df.collect() if row.n_removed)

    assert get_ids_with_removals(remove_repeated_passages(docs_df)) == ["None"]
    assert get_ids_with_removals(remove_repeated_bytes(docs_df)) == ["None"]
    assert get_ids_with_removals(remove_repeated_bytes(docs_df, keep_first=False)) == [
        "1",
        "1",
        "1",
        "None",
    ]
