"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_text_groups(
    texts: dict[int, str | None], shingle_words: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and Fraction(
            n_shared, len(left) + len(right) - n_shared
        ) >= Fraction(threshold)

    group_ids = min_reachable_nodes(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    )


def expected_vector_groups(vectors: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = [
        (vec_id, [x / math.hypot(*vector) for x in vector], (label, len(vector)))
        for vec_id, vector, label in vectors
        if label is not None and is_finite(vector) and any(vector)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_vector, left_key), (
            right_id,
            right_vector,
            right_key,
        ) in combinations(unit_vectors, 2)
        if left_key == right_key
        and sum(x * y for x, y in zip(left_vector, right_vector)) >= threshold
    ]
    group_ids = min_reachable_nodes((row[0] for row in vectors), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (vec_id, degrees[vec_id], group_ids[vec_id], group_ids[vec_id] == vec_id)
        for vec_id in group_ids
    )


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def top_k_inner_products(
    vectors: list[tuple], query_ids: Iterable[int], k: int
) -> list[tuple]:
    quantized = {
        row[0]: [math.floor(256 * x) for x in row[1]]
        for row in vectors
        if is_finite(row[1])
    }
    results = []
    for query_id in set(query_ids) & set(quantized):
        scores = [
            (
                -sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return retained_words


def expected_losses(
    docs: list[str | None], target: list[str], order: int, prior: float
) -> list[tuple[float, float]]:
    """Return each document's cross-entropy, in bits per token, under the target and background models."""
    word_counts = Counter(
        word for text in target for word in split_words(text, lower=True)
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_token_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [
            word if word in vocabulary else " unknown"
            for word in split_words(text, lower=True)
        ] + [" end"]
        padded = [" start"] * (order - 1) + tokens
        return [
            [tuple(padded[pos + order - n : pos + order]) for n in range(1, order + 1)]
            for pos in range(len(tokens))
        ]

    def fit_model(texts: list[str | None], leave_one_out: bool):
        corpus_counts = Counter(
            ngram
            for text in texts
            for ngrams in extract_token_ngrams(text)
            for ngram in ngrams
        )
        scale = sum(len(extract_token_ngrams(text)) for text in target) / sum(
            len(extract_token_ngrams(text)) for text in texts
        )

        def compute_loss(text: str | None) -> float:
            ngram_counts = corpus_counts - Counter(
                ngram
                for ngrams in extract_token_ngrams(text)
                for ngram in ngrams
                if leave_one_out
            )
            context_counts, token_losses = Counter(), []
            for ngram, count in ngram_counts.items():
                context_counts[ngram[:-1]] += count
            for ngrams in extract_token_ngrams(text):
                probability = 1 / (len(vocabulary) + 2)
                for ngram in ngrams:
                    probability = (
                        scale * ngram_counts[ngram] + prior * probability
                    ) / (scale * context_counts[ngram[:-1]] + prior)
                token_losses.append(-math.log2(probability))
            return sum(token_losses) / len(token_losses)

        return compute_loss

    return list(
        zip(
            map(fit_model(target, leave_one_out=False), docs),
            map(fit_model(docs, leave_one_out=True), docs),
        )
    )
