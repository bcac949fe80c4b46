"""Exact top-k inner product search within one shard, using MaxScore pruning.

A term's upper bound is its maximum contribution to any score. Terms whose bounds sum to less than
the current k-th best score are non-essential, since no document can qualify on them alone. Only the
essential terms' postings are traversed. Non-essential terms are then probed, highest bound first,
for just the documents that could still reach that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# A shard is searched in geometrically growing segments; the first sets a threshold for the rest.
FIRST_SEGMENT = 1024
SEGMENT_GROWTH = 32

Query = Sequence[tuple[int, int]]


class Postings:
    """Posting list for one term, stored as a dense array if the term occurs in most documents."""

    def __init__(self, docs: np.ndarray, weights: np.ndarray, size: int) -> None:
        self._highest = int(weights.max())
        self._lowest = int(weights.min())
        self._docs, self._weights = docs, weights
        if 2 * len(docs) > size:
            self._docs = None
            self._weights = np.zeros(size, np.int64)
            self._weights[docs] = weights

    def bound(self, factor: int) -> int:
        """Return the term's upper bound. Weights may be negative, and an absent term scores 0."""
        return max(factor * self._highest, factor * self._lowest, 0)

    def traverse(self, factor: int, scores: np.ndarray) -> None:
        if self._docs is None:
            scores += factor * self._weights
        else:
            scores[self._docs] += factor * self._weights

    def probe(self, docs: np.ndarray) -> np.ndarray:
        if self._docs is None:
            return self._weights[docs]
        positions = np.minimum(np.searchsorted(self._docs, docs), len(self._docs) - 1)
        return self._weights[positions] * (self._docs[positions] == docs)


class Segment:
    """Inverted index over a slice of rows with ``vec_id``, ``terms`` and ``weights``."""

    def __init__(self, rows: pa.Table, query_terms: np.ndarray) -> None:
        self._ids = rows["vec_id"].to_numpy()
        term_lists = rows["terms"].combine_chunks()
        docs = np.arange(len(rows)).repeat(term_lists.value_lengths())
        terms, weights = (
            term_lists.flatten().to_numpy(),
            rows["weights"].combine_chunks().flatten(),
        )
        order = np.argsort(terms, kind="stable")
        terms, docs, weights = terms[order], docs[order], weights.to_numpy()[order]
        starts, stops = (
            np.searchsorted(terms, query_terms, side) for side in ("left", "right")
        )
        self._postings = {
            term: Postings(docs[start:stop], weights[start:stop], len(rows))
            for term, start, stop in zip(query_terms.tolist(), starts, stops)
            if start < stop
        }

    def reaching(self, query: Query, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all documents that score at least ``threshold``."""
        matched = (
            (self._postings[term], factor)
            for term, factor in query
            if term in self._postings
        )
        terms = [
            (postings.bound(factor), postings, factor) for postings, factor in matched
        ]
        terms.sort(key=lambda term: term[0])
        remaining_bound = sum(bound for bound, _, _ in terms)

        scores = np.zeros(len(self._ids), np.int64)
        while terms and remaining_bound >= threshold:
            bound, essential, factor = terms.pop()
            essential.traverse(factor, scores)
            remaining_bound -= bound

        docs = np.flatnonzero(scores >= threshold - remaining_bound)
        scores = scores[docs]
        while terms and len(docs):
            bound, non_essential, factor = terms.pop()
            scores += factor * non_essential.probe(docs)
            remaining_bound -= bound
            (competitive,) = (scores >= threshold - remaining_bound).nonzero()
            docs = docs[competitive]
            scores = scores[competitive]
        return self._ids[docs], scores


def search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` as ``query_id``, ``vec_id``, ``score``, without self-matches."""
    query_terms = np.unique(queries["terms"].combine_chunks().flatten())
    segments = [
        Segment(rows, query_terms) for rows in _segments(shard.sort_by("vec_id"))
    ]
    results = [np.empty((3, 0), np.int64)]
    for row in queries.to_pylist():
        ids, scores = _search_segments(
            segments, row["vec_id"], [*zip(row["terms"], row["weights"])], k
        )
        results.append(np.array([np.full(len(ids), row["vec_id"]), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _segments(shard: pa.Table) -> Iterator[pa.Table]:
    start, size = 0, FIRST_SEGMENT
    while start < len(shard):
        yield shard.slice(start, size)
        start, size = start + size, size * SEGMENT_GROWTH


def _search_segments(
    segments: Sequence[Segment], query_id: int, query: Query, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k``. Segments are in id order, so later ones must exceed the k-th score."""
    ids = scores = np.empty(0, np.int64)
    for segment in segments:
        threshold = int(scores[-1]) + 1 if len(scores) == k else -math.inf
        hit_ids, hit_scores = segment.reaching(query, threshold)
        ids = np.append(ids, hit_ids[hit_ids != query_id])
        scores = np.append(scores, hit_scores[hit_ids != query_id])
        top_indices = np.argsort(-scores, kind="stable")[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return ids, scores
