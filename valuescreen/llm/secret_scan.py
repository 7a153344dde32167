"""Detect and mask credentials using regex patterns and sliding-window Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.frames import (
    text_as_valid_utf8,
    unique_column_name,
    with_computed_columns,
)

# Regex and minimum value length for each known secret format. Shorter matches are dropped.
SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*SECRET_PATTERNS, "entropy")

# High-entropy false positives: UUIDs, integrity digests, placeholders, sequential letters or
# digits, and identifiers or paths made of words and numbers.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"sha(1|256|384|512)-.*",
    r"(?i).*(example|placeholder|abcdefghij|0123456789).*",
    r"(?:[A-Z]?[a-z]{2,}+|(?:[A-Za-z]?[0-9]++|[A-Z]++|[a-z])(?![A-Za-z0-9])|[-_/+])++",
)


class CharacterClass(NamedTuple):
    """A character set used in keys, with its window size and entropy threshold in bits."""

    characters: str
    window: int
    min_entropy: float


# Each threshold is the entropy that 99.5% of random windows over that alphabet reach. Words and
# plain numbers can reach it too; the allow list filters those out.
CHARACTER_CLASSES = (
    CharacterClass("[A-Za-z0-9+/_-]", window=20, min_entropy=3.58),
    CharacterClass("[a-z0-9]", window=20, min_entropy=3.34),
    CharacterClass("[A-Z0-9]", window=20, min_entropy=3.34),
    CharacterClass("[A-Z2-7]", window=20, min_entropy=3.28),
    CharacterClass("[0-9a-fA-F]", window=20, min_entropy=2.82),
)


class Finding(NamedTuple):
    """A detected secret's kind and span in code points, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretRules:
    """Rules for the entropy scan. The ``allow_list`` never suppresses a ``SECRET_PATTERNS`` match.

    A candidate is a maximal run of one character class, at least one window long. The whole
    candidate is reported if any window in it reaches the entropy threshold, unless it fully matches
    an allow-list pattern or lies within an earlier finding or an allowed candidate. Broader classes
    must therefore come first.
    """

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan_all(self, texts: pa.Array) -> dict[int, list[Finding]]:
        """Return findings by row index. A vectorized prefilter skips texts with no candidates."""
        run_patterns = [
            f"{char_class.characters}{{{char_class.window}}}"
            for char_class in self.classes
        ]
        prefilter_pattern = "|".join(
            [*(pattern for pattern, _ in SECRET_PATTERNS.values()), *run_patterns]
        )
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        )
        return {
            row: findings
            for row in candidate_rows.tolist()
            if (findings := self.scan(texts[row].as_py()))
        }

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in one text, sorted by start and then by ``SECRET_KINDS`` order."""
        findings = [
            Finding(kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        findings += list(self._random_strings(text, findings))
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def _random_strings(
        self, text: str, pattern_findings: Sequence[Finding]
    ) -> Iterator[Finding]:
        is_covered = np.zeros(len(text), bool)
        for _, start, end in pattern_findings:
            is_covered[start:end] = True
        for characters, window, min_entropy in self.classes:
            for candidate in re.finditer(f"{characters}{{{window},}}", text):
                span = slice(*candidate.span())
                if is_covered[span].all():
                    continue
                if any(
                    re.fullmatch(pattern, candidate[0]) for pattern in self.allow_list
                ):
                    is_covered[span] = True
                elif any(
                    entropy >= min_entropy
                    for entropy in iter_window_entropies(candidate[0], window)
                ):
                    is_covered[span] = True
                    yield Finding("entropy", *candidate.span())


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updated incrementally."""
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts: Counter[str] = Counter()
    total = 0.0
    for end, incoming_char in enumerate(text, 1):
        counts[incoming_char] += 1
        total += n_log_n[counts[incoming_char]] - n_log_n[counts[incoming_char] - 1]
        if end >= window:
            yield math.log2(window) - total / window
            outgoing_char = text[end - window]
            counts[outgoing_char] -= 1
            total += n_log_n[counts[outgoing_char]] - n_log_n[counts[outgoing_char] + 1]


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a ``secrets`` column, an array of (kind, start, end) structs, without a shuffle.

    Each row is scanned in full and independently, so duplicate rows get identical results. Null or
    empty text gets an empty array. The span of an assignment includes its keyword.
    """

    def scan_for_secrets(texts: pa.Array):
        findings_by_row = rules.scan_all(texts)
        return {"secrets": [findings_by_row.get(row, []) for row in range(len(texts))]}

    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_computed_columns(docs, [text_as_valid_utf8()], scan_for_secrets, schema)


def mask_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of ``text`` covered by findings with ``mask``.

    Texts with no findings, including nulls, are left unchanged.
    """
    masked_col = unique_column_name(docs, "masked")

    def mask_findings(texts: pa.Array):
        masked_texts = [None] * len(texts)
        for row, findings in rules.scan_all(texts).items():
            masked_texts[row] = mask.join(
                _split_around_findings(texts[row].as_py(), findings)
            )
        return {masked_col: masked_texts}

    scanned_df = with_computed_columns(
        docs, [text_as_valid_utf8()], mask_findings, f"{masked_col} string"
    )
    return scanned_df.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )


def _split_around_findings(text: str, findings: Sequence[Finding]) -> Iterator[str]:
    """Yield the substrings before, between and after the findings, which may overlap."""
    cursor = 0
    for _, start, end in findings:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
