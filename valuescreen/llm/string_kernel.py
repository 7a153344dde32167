"""Word-level SVM with a gap-weighted subsequence kernel and Nyström approximation.

The kernel is from Lodhi et al., "Text Classification using String Kernels" (2002), with the gap
limit from Seewald and Kleedorfer, "Lambda Pruning" (2007). The approximation is from Williams and
Seeger, "Using the Nyström Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from valuescreen.llm.arrays import (
    iter_bounded_slices,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    count_remaining_in_row,
    find_run_offsets,
)
from valuescreen.llm.words import to_padded_code_points, hash_strings

# Fixed intercept: a word with no similarity to any landmark lies on the negative (non-toxic) margin.
BIAS = -1.0
# Lower margins are clipped to this value, which avoids computing the norm for most words.
MARGIN_FLOOR = -0.75

_SLICE_CHARACTERS = 1 << 14
_CACHE_SLOTS = 1 << 21


class SparseFeatures(NamedTuple):
    """Sparse word feature vectors in coordinate (COO) format, with the L2 norm of each vector."""

    words: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' subsequences, weighted by ``decay`` per skipped character.

    Subsequences have one of the given ``lengths``, counting the word boundary markers, and skip at
    most ``max_gaps`` characters.
    """

    lengths: tuple[int, ...] = (3, 5)
    max_gaps: int = 2
    decay: float = 0.6

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield (word indices, subsequence hashes, weight) for each gap pattern."""
        code_points, offsets = to_padded_code_points(words)
        rows = offsets_to_row_indices(offsets)
        remaining = count_remaining_in_row(offsets)
        padded = np.append(
            code_points, np.zeros(max(self.lengths) + self.max_gaps, np.uint64)
        )
        hash_terms = [
            splitmix64(padded + np.uint64(pos << 32))
            for pos in range(max(self.lengths))
        ]
        for length in self.lengths:
            for tail_shifts in combinations(
                range(1, length + self.max_gaps), length - 1
            ):
                shifts = (0, *tail_shifts)
                hashes = sum(
                    term[shift : shift + len(rows)]
                    for term, shift in zip(hash_terms, shifts)
                )
                in_bounds = remaining > shifts[-1]
                yield rows[in_bounds], hashes[in_bounds], self.decay ** (
                    shifts[-1] + 1 - length
                )

    def features(self, words: pa.Array) -> SparseFeatures:
        """Return the explicit, L2-normalized feature vector of each word."""
        chunks = [
            (rows, hashes, np.full(len(hashes), w))
            for rows, hashes, w in self.occurrences(words)
        ]
        rows, hashes, weights = map(np.concatenate, zip(*chunks))
        order = np.argsort(hashes + splitmix64(rows.view(np.uint64)))
        starts = find_run_offsets(rows[order], hashes[order])[:-1]
        rows, hashes = rows[order[starts]], hashes[order[starts]]
        values = np.add.reduceat(weights[order], starts)
        norms = np.sqrt(np.bincount(rows, values**2, len(words)))
        return SparseFeatures(rows, hashes, values / norms[rows], norms)

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_features = self.features(landmarks)
        blocks = []
        order = np.argsort(landmark_features.subsequences)
        sorted_hashes = landmark_features.subsequences[order]
        for batch in _iter_word_slices(words):
            batch_features = self.features(batch)
            starts = sorted_hashes.searchsorted(batch_features.subsequences)
            counts = (
                sorted_hashes.searchsorted(batch_features.subsequences, "right")
                - starts
            )
            matches = order[concat_ranges(starts, counts)]
            cells = (
                np.repeat(batch_features.words, counts) * len(landmarks)
                + landmark_features.words[matches]
            )
            products = (
                np.repeat(batch_features.values, counts)
                * landmark_features.values[matches]
            )
            blocks.append(np.bincount(cells, products, len(batch) * len(landmarks)))
        return np.concatenate(blocks).reshape(len(words), len(landmarks))


class KernelSvm:
    """SVM with the decision function ``BIAS + sum(coefficients * kernel(word, landmarks))``.

    The sum is precomputed in feature space, so scoring cost is independent of the landmark count.
    """

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: pa.Array, coefficients: np.ndarray
    ):
        self.kernel = kernel
        self.landmarks = landmarks
        self.coefficients = coefficients
        features = kernel.features(landmarks)
        codes, subsequences = pd.factorize(features.subsequences)
        self._subsequences = pd.Index(subsequences)
        self._weights = np.append(
            np.bincount(codes, features.values * coefficients[features.words]), 0.0
        )

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> Self:
        """Minimize the squared hinge loss on the Nyström features using primal Newton steps."""
        eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
        features = kernel.matrix(words, landmarks) @ whitening

        def slack(weights: np.ndarray) -> np.ndarray:
            return np.maximum(0, 1 - signs * (features @ weights + BIAS))

        def loss(weights: np.ndarray) -> float:
            return weights @ weights + costs @ slack(weights) ** 2

        weights, prev_loss = np.zeros(features.shape[1]), np.inf
        while loss(weights) < prev_loss * (1 - 1e-6):
            prev_loss = loss(weights)
            active = slack(weights) > 0
            weighted = features[active].T * costs[active]
            hessian = weighted @ features[active] + np.eye(len(weights))
            step = np.linalg.solve(hessian, weighted @ (signs[active] - BIAS)) - weights
            weights = min(
                (weights + step / 2**halvings for halvings in range(12)), key=loss
            )
        return cls(kernel, landmarks, whitening @ weights)

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision value of each word, clipped below at ``MARGIN_FLOOR``."""
        hashes = hash_strings(words)
        slots = hashes % np.uint64(_CACHE_SLOTS)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries["word"] != hashes)
        entries["word"] = hashes
        entries["margin"][misses] = np.concatenate(
            [[], *map(self._margins, _iter_word_slices(words.take(misses)))]
        )
        self._memo[slots[misses]] = entries[misses]
        return entries["margin"]

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recent margins, since most words recur across slices."""
        return np.zeros(_CACHE_SLOTS, [("word", np.uint64), ("margin", np.float64)])

    def _margins(self, words: pa.Array) -> np.ndarray:
        dot_products = np.zeros(len(words))
        min_squared_norms = np.zeros(len(words))
        for rows, hashes, weight in self.kernel.occurrences(words):
            feature_weights = self._weights[self._subsequences.get_indexer(hashes)]
            dot_products += weight * np.bincount(rows, feature_weights, len(words))
            min_squared_norms += weight**2 * np.bincount(rows, minlength=len(words))
        # Prune with a lower bound on the norm, which is smallest when no subsequence repeats.
        candidates = np.flatnonzero(
            dot_products > (MARGIN_FLOOR - BIAS) * np.sqrt(min_squared_norms)
        )
        margins = np.full(len(words), MARGIN_FLOOR)
        margins[candidates] = (
            BIAS
            + dot_products[candidates]
            / self.kernel.features(words.take(candidates)).norms
        )
        return np.maximum(margins, MARGIN_FLOOR)


def _iter_word_slices(words: pa.Array) -> Iterator[pa.Array]:
    offsets = counts_to_offsets(pc.binary_length(words).to_numpy() + 2)
    return (words[rows] for rows in iter_bounded_slices(offsets, _SLICE_CHARACTERS))
