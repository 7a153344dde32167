"""Shingling, MinHash signatures, and a Chosen Path similarity join within a single task.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018).
Each tree node samples a few MinHash functions and sends every set to one child per function, keyed
by the set's MinHash value. Two sets collide in a child with probability equal to their Jaccard
similarity. Sampling depends only on the node ID, so any task can reproduce any path.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from valuescreen.llm.arrays import (
    hash_ngrams,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_run_offsets,
)
from valuescreen.llm.words import split_words

NUM_MINHASHES = 128

# Expected number of children shared by a pair at the threshold. Above one, the pair has a constant
# probability of surviving to any depth, so recall does not depend on tree depth.
_BRANCHING_FACTOR = 1.25
_SKETCH_MISS_RATE = 1e-6
_MAX_LEAF_PAIRS = 1 << 15
_BITS_PER_SHINGLE = 6
_HASH_MULTIPLIERS = splitmix64(np.arange(NUM_MINHASHES, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)

Node = tuple[np.ndarray, np.uint64]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and target recall for near-duplicate detection.

    ``recall`` is the minimum probability, at any tree depth, of finding a pair with exactly
    ``percent`` Jaccard similarity. It is much higher for more similar pairs and in small nodes.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def min_agreement(self) -> int:
        """MinHash match count below which a pair is almost certainly under the threshold."""
        return int(np.searchsorted(np.cumsum(self._agreement_odds), _SKETCH_MISS_RATE))

    @cached_property
    def branching(self) -> float:
        """Mean number of MinHashes sampled per node, sized for pairs with unusually few matches."""
        lower_quantile = np.searchsorted(
            np.cumsum(self._agreement_odds), (1 - self.recall) / 4
        )
        return max(
            _BRANCHING_FACTOR * 100 / self.percent,
            NUM_MINHASHES / max(lower_quantile, 1),
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of independent trees needed to reach the target recall."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        frac_part, int_part = math.modf(self.branching)
        miss_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(1000):
            child_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = child_miss_prob**int_part * (
                1 - frac_part + frac_part * child_miss_prob
            )
        for num_trees in range(1, 1000):
            if self._agreement_odds @ miss_prob**num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(f"{NUM_MINHASHES} minwise tokens are too few for {self}")

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the MinHash match count for a pair at the threshold."""
        p = self.percent / 100
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )

    def branch(
        self,
        signatures: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray,
        levels: int,
    ):
        """Route each row ``levels`` below its node. Return the rows and node IDs in input order."""
        for _ in range(levels):
            fanout = (self.branching + splitmix64(node_ids) / 2.0**64).astype(np.int64)
            rows = np.repeat(rows, fanout)
            seeds = splitmix64(
                np.repeat(node_ids, fanout) + concat_ranges(1, fanout).view(np.uint64)
            )
            node_ids = splitmix64(
                seeds + signatures[rows, seeds % np.uint64(NUM_MINHASHES)]
            )
        return rows, node_ids


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes and its MinHash signature (``tokens``)."""

    shingles: list[np.ndarray]
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from texts, splitting on whitespace and lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        words = split_words(texts, lower=True)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, shingle_words)
        shingles = []
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start < shingle_words:
                shingles.append(hash_ngrams(word_hashes[start:end], end - start))
            else:
                sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
                shingles.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        offsets = counts_to_offsets([len(shingle_set) for shingle_set in shingles])
        values = np.concatenate(shingles).astype(np.uint32)
        minhashes = [
            reduce_rows(np.minimum, values * factor, offsets)
            for factor in _HASH_MULTIPLIERS
        ]
        return cls(shingles, np.stack(minhashes, axis=1).astype(np.uint16))

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.array([len(shingle_set) for shingle_set in self.shingles], np.int64)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Identical sets have identical checksums."""
        values = np.concatenate(self.shingles)
        offsets = counts_to_offsets(self.sizes())
        return np.stack(
            [
                reduce_rows(np.add, terms, offsets)
                for terms in (values, splitmix64(values))
            ],
            1,
        )


class LocalSimilarityJoin:
    """Builds connected components of similar sets in one task, skipping already connected pairs."""

    def __init__(
        self, sets: ShingleSets, labels: np.ndarray, similarity: SimilarityConfig
    ):
        self.sets, self.similarity = sets, similarity
        self.labels = labels.copy()
        self._refuted: dict[int, set[int]] = {}

    def search(self, rows: np.ndarray, nodes: list[Node]) -> None:
        """Recursively link similar pairs of ``rows`` within the given nodes and their descendants.

        Falls back to an all-pairs comparison if the nodes overlap too much to save any work.
        """
        if sum(
            self._open_pairs(members) for members, _ in nodes
        ) > 0.75 * self._open_pairs(rows):
            self._compare_all(rows)
            return
        for members, node_id in nodes:
            num_pairs = self._open_pairs(members)
            if num_pairs > _MAX_LEAF_PAIRS:
                node_ids = np.full(len(members), node_id)
                children = self.similarity.branch(
                    self.sets.tokens, members, node_ids, levels=1
                )
                self.search(members, find_shared_nodes(*children))
            elif num_pairs:
                self._compare_all(members)

    def _open_pairs(self, rows: np.ndarray) -> int:
        labels = self.labels[rows]
        if (labels == labels[0]).all():
            return 0
        component_sizes = np.diff(find_run_offsets(np.sort(labels)))
        return (len(rows) ** 2 - component_sizes @ component_sizes) // 2

    def _compare_all(self, rows: np.ndarray) -> None:
        """Compare each row outside the largest component with all subsequent rows."""
        labels, counts = np.unique(self.labels[rows], return_counts=True)
        rows = rows[
            np.argsort(self.labels[rows] == labels[counts.argmax()], kind="stable")
        ]
        probe_rows = rows[: len(rows) - counts.max()].tolist()
        for row, candidates in zip(probe_rows, self._possible_partners(rows)):
            candidates = candidates[self.labels[candidates] != self.labels[row]]
            if len(candidates):
                self._compare(row, candidates)

    def _possible_partners(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each row, yield the subsequent rows that pass a bitmap filter (no false negatives).

        Each shingle toggles one bit of its set's bitmap, so the Hamming distance between bitmaps is
        a lower bound on the size of the symmetric difference. Unlike MinHash signatures, this
        distinguishes near-duplicates from pairs just below the threshold.
        """
        sets = [self.sets.shingles[row] for row in rows]
        percent = self.similarity.percent
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        width = int(sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1
        word_indices, bit_indices = np.divmod(
            np.concatenate(sets) % np.uint64(64 * width), np.uint64(64)
        )
        flat_indices = word_indices.view(np.int64) * len(rows) + offsets_to_row_indices(
            counts_to_offsets(sizes)
        )
        bitmaps = np.zeros((width, len(rows)), np.uint64)
        np.bitwise_xor.at(bitmaps.ravel(), flat_indices, np.uint64(1) << bit_indices)
        for i in range(1, len(rows)):
            diff_bits = np.bitwise_count(bitmaps[:, i:] ^ bitmaps[:, i - 1, None])
            bound = (100 - percent) * (sizes[i:] + sizes[i - 1])
            yield rows[i:][
                (100 + percent) * diff_bits.sum(axis=0, dtype=np.uint32) <= bound
            ]

    def _compare(self, row: int, candidates: np.ndarray) -> None:
        """Verify likely candidates by exact Jaccard similarity, best first, and merge matches."""
        match_counts = (self.sets.tokens[candidates] == self.sets.tokens[row]).sum(
            axis=1
        )
        likely = np.flatnonzero(match_counts >= self.similarity.min_agreement)
        row_set = self.sets.shingles[row]
        rejected = self._refuted.setdefault(row, set())
        for candidate in candidates[likely[np.argsort(-match_counts[likely])]].tolist():
            if candidate in rejected or self.labels[candidate] == self.labels[row]:
                continue
            candidate_set = self.sets.shingles[candidate]
            overlap = np.count_nonzero(
                row_set.take(row_set.searchsorted(candidate_set), mode="clip")
                == candidate_set
            )
            if (
                100 * overlap
                >= self.similarity.percent
                * (len(row_set) + len(candidate_set) - overlap)
                > 0
            ):
                min_label, max_label = sorted(
                    (self.labels[row], self.labels[candidate])
                )
                self.labels[self.labels == max_label] = min_label
            elif len(rejected) < NUM_MINHASHES:
                rejected.add(candidate)


def find_shared_nodes(rows: np.ndarray, node_ids: np.ndarray) -> list[Node]:
    """Return ``(rows, node_id)`` for every node that contains more than one row."""
    order = np.argsort(node_ids, kind="stable")
    rows, node_ids = rows[order], node_ids[order]
    offsets = find_run_offsets(node_ids)
    shared_runs = np.flatnonzero(np.diff(offsets) > 1)
    return [
        (rows[offsets[run] : offsets[run + 1]], node_ids[offsets[run]])
        for run in shared_runs
    ]
