"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

END = None


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ngrams(tokens: Sequence, size: int) -> list[tuple]:
    """Return all n-grams of the given size."""
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest id in its component, in input order."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        (degree, min(ids[node] for node in nodes))
        for degree, nodes in zip(degrees, components)
    ]


def jaccard_join(rows: Sequence[tuple], size: int, threshold: str) -> list[tuple]:
    """Return the id, distinct shingle count, degree and component of each ``(id, text)``."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    docs = [words(text, lower=True) for _, text in rows]
    shingles = [set(ngrams(doc, min(size, len(doc)))) if doc else set() for doc in docs]

    def is_similar(i: int, j: int) -> bool:
        overlap = len(shingles[i] & shingles[j])
        return overlap > 0 and denominator * overlap >= numerator * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    return sorted(
        (i, len(s), *stats)
        for i, s, stats in zip(ids, shingles, connected_components(ids, is_similar))
    )


def remove_duplicate_spans(rows: Sequence[tuple], size: int) -> list[list[str]]:
    """Return the words of each ``(id, text)``, minus n-grams found in a row with a smaller id."""
    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for ngram in ngrams(words(text), size):
            min_doc_ids.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(tokens, size))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        deduplicated.append([word for i, word in enumerate(tokens) if i not in removed])
    return deduplicated


class BackoffModel:
    """An n-gram language model with interpolated absolute discounting, computed recursively."""

    def __init__(self, texts: Sequence[str | None], order: int):
        self.order, self.counts = order, Counter()
        for text in texts:
            for context, word in self._steps(text):
                self.counts.update(
                    (context[start:], word) for start in range(len(context) + 1)
                )
        self.totals, self.followers = Counter(), Counter()
        for (context, _), count in self.counts.items():
            self.totals[context] += count
            self.followers[context] += 1

    def probability(self, context: tuple, word: str | None) -> float:
        """Return the probability of a word given its context."""
        count = self.counts[context, word]
        total = self.totals[context]
        if not context:
            return (count + 0.5) / (total + 0.5 * (self.followers[context] + 1))
        backoff = self.probability(context[1:], word)
        return (
            (max(count - 1, 0) + self.followers[context] * backoff) / total
            if total
            else backoff
        )

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, and unigram and n-gram log10 likelihoods."""
        pairs = self._steps(text)
        return (
            len(pairs),
            sum(self.counts[(), word] > 0 for _, word in pairs),
            sum(math.log10(self.probability((), word)) for _, word in pairs),
            sum(math.log10(self.probability(*pair)) for pair in pairs),
        )

    def _steps(self, text: str | None) -> list[tuple]:
        tokens = [END, *words(text, lower=True), END]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in positions
        ]


def is_usable(vector: Sequence | None) -> bool:
    """Return whether a vector is non-zero and contains only finite values."""
    return (
        bool(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )


def nearest_neighbours(
    rows: Sequence[tuple], query_ids: Sequence[int], k: int
) -> list[tuple]:
    """Run exact k-NN over valid ``(id, vector)`` rows, returning query, rank, id and distance."""
    vectors = {vector_id: vector for vector_id, vector in rows if is_usable(vector)}
    neighbours = []
    for query in sorted(set(query_ids) & set(vectors)):
        candidates = [
            (math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query
        ]
        neighbours += [
            (query, rank, i, dist)
            for rank, (dist, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def cosine_links(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    """Return the id, degree and component of each ``(id, vector, label)``."""
    unit_vectors = [
        (
            np.array(vector) / math.hypot(*vector)
            if is_usable(vector) and label is not None
            else None
        )
        for _, vector, label in rows
    ]

    def is_similar(i: int, j: int) -> bool:
        comparable = rows[i][2] == rows[j][2] and unit_vectors[i] is not None
        return (
            comparable
            and unit_vectors[j] is not None
            and unit_vectors[i] @ unit_vectors[j] >= threshold
        )

    ids = [row[0] for row in rows]
    return sorted(
        (vector_id, *stats)
        for vector_id, stats in zip(ids, connected_components(ids, is_similar))
    )
