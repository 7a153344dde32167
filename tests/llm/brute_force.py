"""Brute-force reference implementations used to verify the exact operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def mask_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))


def sliding_windows(sequence, window_size: int) -> list:
    return [
        sequence[start : start + window_size]
        for start in range(len(sequence) - window_size + 1)
    ]


def near_duplicates(
    texts: dict, shingle_size: int, threshold_percent: int = 80
) -> dict:
    """Return the shingle count and connected component ID of each document."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = (
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: doc_id for doc_id in texts}
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (left, right), overlap in overlap_counts.items():
        min_root, max_root = sorted((components[left], components[right]))
        if min_root != max_root and 100 * overlap >= threshold_percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            components = {
                node: min_root if root == max_root else root
                for node, root in components.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts}


def repeated_bytes(texts: dict, window_size: int, keep_first: bool) -> dict:
    """Return the byte count, removed spans and remaining bytes of each document."""
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())
    }
    counts = Counter(
        window
        for data in encoded_texts.values()
        for window in sliding_windows(data, window_size)
    )
    seen, result = set(), {}
    for doc_id, data in encoded_texts.items():
        removed_positions = set()
        for start, window in enumerate(sliding_windows(data, window_size)):
            if window in seen if keep_first else counts[window] > 1:
                removed_positions.update(range(start, start + window_size))
            if keep_first:
                seen.add(window)
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        result[doc_id] = (len(data), mask_to_spans(removed_positions), remaining_bytes)
    return result


def repeated_passages(texts: dict, window_size: int) -> dict:
    """Return the word count, removed spans and remaining text of each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        removed_positions = set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
        seen.update(sliding_windows(words, window_size))
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (len(words), mask_to_spans(removed_positions), remaining_text)
    return result


def contamination(texts: dict, benchmark_items: list[tuple], ngram_size: int) -> dict:
    """Return the word count, matched spans and matched benchmark item IDs of each document."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                inverted_index[ngram].add("" if item_id is None else str(item_id))
    sizes, result = set(map(len, inverted_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= inverted_index[ngram]
        result[doc_id] = (
            len(words),
            mask_to_spans(matched_positions),
            sorted(matched_item_ids),
        )
    return result


def languages(examples: list[tuple], texts: list) -> dict:
    """Return each text's language probabilities, backing off from words to character n-grams."""

    def tokenize(text):
        return re.findall(r"[^\W\d_]+", (text or "").lower())

    def get_backoff_features(word):
        return enumerate(
            [[word], *(sliding_windows(f" {word} ", size) for size in range(5, 0, -1))]
        )

    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, text in examples:
        for word in tokenize(lang and text):
            for level, features in get_backoff_features(word):
                counts[lang][level].update(features)

    def score_word(word, lang):
        for level, features in get_backoff_features(word):
            if known := [
                f
                for f in features
                if any(f in lang_counts[level] for lang_counts in counts.values())
            ]:
                feature_counts, total = counts[lang][level], counts[lang][level].total()
                return sum(
                    math.log(max(feature_counts[f] / total, 1e-7)) for f in known
                ) / len(known)
        return 0

    def compute_probabilities(words):
        weights = {
            lang: math.exp(
                sum(score_word(word, lang) for word in words) / math.sqrt(len(words))
            )
            for lang in counts
        }
        return {
            lang: weight / sum(weights.values()) for lang, weight in weights.items()
        }

    return {
        text: compute_probabilities(tokenize(text)) if tokenize(text) else {"und": 0}
        for text in texts
    }


def find_nearest_neighbours(vectors: dict, query_ids) -> list[tuple]:
    """Return (query ID, rank, neighbour ID, distance) for each query's ten nearest neighbours."""
    rows = []
    for query_id in query_ids:
        candidate_ids = (other_id for other_id in vectors if other_id != query_id)
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[other_id]), other_id)
            for other_id in candidate_ids
        )
        rows += [
            (query_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(ranked[:10], 1)
        ]
    return rows
