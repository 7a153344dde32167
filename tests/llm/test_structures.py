"""The arrays and indexes inside a task, against plain Python."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from valuescreen.llm.arrays import counts_to_offsets
from valuescreen.llm.fm_index import FmIndex, WaveletTree
from valuescreen.llm.packed import pack_block, unpack_blocks
from valuescreen.llm.suffix_dedup import find_previous_factors
from valuescreen.llm.suffixes import SuffixArray
from valuescreen.llm.words import split_words

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=70)
INTEGERS = st.integers(-(1 << 63), (1 << 63) - 1)

no_deadline = settings(deadline=None, database=None)


def common_prefix_length(left: list, right: list) -> int:
    return len(commonprefix([left, right]))


@no_deadline
@given(st.lists(st.text("aaaaAé\0 \n\xa0", max_size=40), min_size=1))
def test_words_and_their_hashes(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [text.encode().lower().split() for text in texts]
    flat = [word for own in expected for word in own]
    assert words.strings().to_pylist() == flat
    assert list(np.diff(words.offsets)) == list(map(len, expected))
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )


@no_deadline
@given(SYMBOLS)
def test_suffix_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(SuffixArray(np.array(symbols)).order) == expected


@no_deadline
@given(SYMBOLS)
def test_longest_previous_factors(symbols):
    positions, _, lengths = find_previous_factors(
        np.array(symbols), np.ones(len(symbols), bool), 128
    )
    for start, longest in zip(positions, lengths.max(axis=0)):
        earlier = (
            common_prefix_length(symbols[start:], symbols[other:])
            for other in range(start)
        )
        assert longest == max(earlier, default=0)


@no_deadline
@given(SYMBOLS, st.integers(0, 4))
def test_wavelet_ranks(symbols, symbol):
    places = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols), 5).rank(np.full(len(places), symbol), places)
    assert list(ranks) == [symbols[:place].count(symbol) for place in places]


@no_deadline
@given(st.lists(st.tuples(SYMBOLS, st.integers(0, 3)), min_size=1, max_size=5))
def test_matching_statistics_count_only_older_texts(texts):
    symbols = np.concatenate([own for own, _ in texts])
    ages = np.array([age for _, age in texts])
    offsets = counts_to_offsets([len(own) for own, _ in texts])
    index = FmIndex(symbols, offsets, ages, 3)

    def longest(suffix: list, age: int) -> int:
        older = [
            own[start:]
            for own, other in texts
            if other < age
            for start in range(len(own))
        ]
        return max((common_prefix_length(suffix, other) for other in older), default=0)

    expected = [
        longest(own[start:], age) for own, age in texts for start in range(len(own))
    ]
    assert (
        list(index.matching_statistics(symbols, offsets[:-1], offsets[1:], ages))
        == expected
    )


@no_deadline
@given(st.lists(st.tuples(INTEGERS, INTEGERS), min_size=1))
def test_blocks_give_back_any_integers(entries):
    table = np.array(entries).T
    assert (next(unpack_blocks(pa.array([pack_block(*table)]))) == table).all()
