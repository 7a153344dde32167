"""Tests for the Wu-Manber search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    WuManber,
    find_contamination,
)
from valuescreen.session import create_local_dataframe


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 300])
def test_finds_all_benchmark_matches(spark, broadcast_bytes):
    generator = TextGenerator(1)
    item_words = generator.words(30)
    binary_text = " ".join(generator.choices("01", k=200))
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:18])),
        (10, "Two, words"),
        (None, "lone"),
    ]
    items += [(1, None), (2, "?!"), (3, binary_text), (3, binary_text), (4, "x " * 12)]
    texts = [
        *BLANK_TEXTS,
        "TWO_words lone",
        "two",
        "words",
        "two words" * 3,
        "x " * 3000,
    ]
    texts += [
        f"{generator.text(n * 37)} {'-'.join(item_words[n : n + 9 + n % 3])}"
        for n in range(20)
    ]
    texts += [" ".join(generator.choices("01", k=900)) for _ in range(5)]
    benchmark_df = create_local_dataframe(spark, "item_id long, text string", items)
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, 10, broadcast_bytes
    )

    expected = {
        doc_id: (n_words, spans, item_ids, sum(end - start for start, end in spans))
        for doc_id, (n_words, spans, item_ids) in brute_force.contamination(
            dict(enumerate(texts)), items, 10
        ).items()
    }
    assert (
        index_by_doc_id(result_df, "n_words", "hit_spans", "item_ids", "n_hit")
        == expected
    )


def test_shifts_skip_most_positions_in_uncontaminated_text(monkeypatch):
    word_hashes = np.random.default_rng(0).integers(
        1 << 63, size=20_000, dtype=np.uint64
    )
    matcher = WuManber(word_hashes[:1000].reshape(-1, 10))
    visited = []
    original_blocks = matcher._blocks
    monkeypatch.setattr(
        matcher,
        "_blocks",
        lambda *args: visited.extend(args[1]) or original_blocks(*args),
    )
    assert not any(len(starts) for starts, _ in matcher.candidates(word_hashes[1000:]))
    assert len(visited) < len(word_hashes) / 6
