"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import base64
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sliding_windows
from tests.llm.corpus import TextGenerator, index_by_doc_id, make_documents_df
from valuescreen.llm.secret_scan import (
    SecretRules,
    find_secrets,
    mask_secrets,
    iter_window_entropies,
)

SAMPLE_KEY = "q7Zp2LxV9mTb4KcW8nRd3JhY6sFg"
SAMPLE_HEX = "9f86d081884c7d659a2feaa0c55ad015"
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "paſſwd",
    "=",
    " : ",
    '"',
    "AKIA",
    "AB12",
    "beef" * 4,
    "é",
    "𝔘",
    " ",
]
ALPHABETS = {
    "base64": f"{ascii_letters}{digits}+/",
    "lower case and digits": ascii_lowercase + digits,
    "upper case and digits": ascii_uppercase + digits,
    "base32": f"{ascii_uppercase}234567",
    "hexadecimal": f"{digits}ABCDEF",
}


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window_size):
    expected = [
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )
        for window in sliding_windows(text, window_size)
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_pattern_rules_return_leftmost_matches_meeting_min_length(text):
    assign_pattern = (
        r"(?ia)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
    )
    expected = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 8
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ]:
        expected += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    findings = SecretRules(classes=()).scan_all(pa.array([text])).get(0, [])
    assert findings == sorted(expected, key=lambda finding: finding[1])


def test_detects_random_keys_and_ignores_prose():
    rng, rules = random.Random(1), SecretRules()
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(500)]
    assert len(rules.scan_all(pa.array(keys))) >= 495
    assert not rules.scan_all(
        pa.array(["".join(TextGenerator(seed).words(9)) for seed in range(500)])
    )


@pytest.mark.parametrize(("length", "least"), [(20, 970), (24, 980), (32, 990)])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_detects_full_span_of_random_keys_for_each_alphabet(alphabet, length, least):
    rng = random.Random(2)
    keys = ["".join(rng.choices(ALPHABETS[alphabet], k=length)) for _ in range(1000)]
    findings_per_key = SecretRules().scan_all(pa.array(keys)).values()
    assert (
        sum(
            (findings[0].start, findings[0].end) == (0, length)
            for findings in findings_per_key
        )
        >= least
    )


def test_digit_strings_do_not_trigger_entropy_rule():
    rng = random.Random(3)
    numbers = ["".join(rng.choices(digits, k=length)) for length in range(20, 200)]
    assert not SecretRules().scan_all(pa.array(numbers[:12]))
    assert all(kind == "hex" for kind, _, _ in SecretRules().scan(" ".join(numbers)))


@pytest.mark.parametrize(
    "harmless",
    [
        f"sha256-{SAMPLE_KEY}",
        f"{SAMPLE_KEY}EXAMPLE",
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/v2/quick-brown_fox/JUMPS/x86",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretRules(allow_list=()).scan(harmless) and not SecretRules().scan(
        harmless
    )


def test_finds_and_masks_secrets(spark):
    texts = [
        None,
        f"𝔘 {SAMPLE_KEY}.",
        f"a token={SAMPLE_HEX}, b",
        "secret=example123",
        f"{'a' * 10**5}{SAMPLE_KEY}",
    ]
    docs_df = make_documents_df(spark, texts)
    assert index_by_doc_id(find_secrets(docs_df), "secrets") == {
        0: ([],),
        1: ([("entropy", 2, 30)],),
        2: ([("assign", 2, 40), ("hex", 8, 40)],),
        3: ([("assign", 0, 17)],),
        4: ([("hex", 0, 10**5), ("entropy", 0, 10**5 + 28)],),
    }
    masked_texts = [
        text
        for _, (text,) in sorted(
            index_by_doc_id(mask_secrets(docs_df, mask="#"), "text").items()
        )
    ]
    assert masked_texts == [None, "𝔘 #.", "a #, b", "#", "#"]
