"""Weighted Jaccard similarity and LSH band keys for texts represented as bags of word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadtally.llm.bagminhash import compute_signatures
from roadtally.llm.batches import text_chunks
from roadtally.llm.words import (
    NON_WHITESPACE,
    Bags,
    Spans,
    expand_counts,
    lists_by_text,
    lower_case,
    mix64,
    ngrams,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    Texts are lowercased and split on whitespace. A text shorter than ``shingle_words`` is a single
    shingle, and texts without words are considered identical. With the default bands, the false
    negative rate is 1 in 20,000 at the threshold and 1 in five billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def bags(self, texts: Sequence[bytes]) -> Bags:
        words = Spans.of_words(lower_case(texts), NON_WHITESPACE)
        hashes = words.hashes()
        word_counts = words.per_text()[words.rows]
        short_shingles = (
            ngrams(words.rows[word_counts == size], hashes[word_counts == size], size)
            for size in range(1, self.shingle_words)
        )
        return Bags.of(
            len(texts), ngrams(words.rows, hashes, self.shingle_words), *short_shingles
        )

    def shingles(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return each text's distinct shingles with their counts."""
        bags = self.bags(texts)
        shingle_counts = pa.StructArray.from_arrays(
            [bags.keys, bags.counts], ["shingle", "weight"]
        )
        return lists_by_text(bags.size, bags.rows, shingle_counts)

    def sketches(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's shingle count and the hash of each band of its signature."""
        bags = self.bags(texts)
        signatures = compute_signatures(bags, self.bands * self.band_slots).view(
            np.uint64
        )
        band_keys = mix64(np.tile(np.arange(self.bands, dtype=np.uint64), bags.size))
        for slot in signatures.reshape(-1, self.band_slots).T:
            band_keys = mix64(band_keys ^ slot)
        rows = np.arange(bags.size).repeat(self.bands)
        buckets = lists_by_text(bags.size, rows, band_keys.view(np.int64))
        return pa.StructArray.from_arrays(
            [bags.totals(), buckets], ["weight", "buckets"]
        )

    def links(self, docs: pa.Table) -> pa.Table:
        """Find near duplicates among rows of ``class_id``, ``side``, ``buckets`` and ``text``.

        Each document is compared with later ones that have a different ``side``, share a bucket
        and are not yet in its class. The result maps each merged ``class_id`` to ``linked_to``.
        """
        chunks = [self.shingles(texts) for (texts,) in text_chunks([docs["text"]])]
        overlap_index = _OverlapIndex(pa.concat_arrays(chunks))
        buckets = docs["buckets"].combine_chunks()
        doc_indices = np.arange(len(docs)).repeat(buckets.value_lengths())
        unique_buckets, bucket_indices = np.unique(
            buckets.flatten(), return_inverse=True
        )
        initial_classes = docs["class_id"].to_numpy()
        sides = docs["side"].to_numpy()
        classes = initial_classes.copy()
        last_doc_by_bucket = np.full(len(unique_buckets), -1)

        for doc, (start, stop) in enumerate(pairwise(buckets.offsets.to_pylist())):
            last_doc_by_bucket[bucket_indices[start:stop]] = doc
            shares_bucket = np.zeros(len(docs), np.bool_)
            shares_bucket[
                doc_indices[stop:][last_doc_by_bucket[bucket_indices[stop:]] == doc]
            ] = True
            candidates = np.flatnonzero(
                shares_bucket & (classes != classes[doc]) & (sides != sides[doc])
            )
            if len(candidates):
                matches = candidates[
                    overlap_index.similarities(doc, candidates) >= self.threshold
                ]
                classes[np.isin(classes, classes[matches])] = classes[doc]
        relabeled = np.flatnonzero(classes != initial_classes)
        return pa.table(
            {"class_id": initial_classes[relabeled], "linked_to": classes[relabeled]}
        )


class _OverlapIndex:
    """Shingle bags, dictionary-encoded for fast comparison."""

    def __init__(self, bags: pa.ListArray) -> None:
        shingles, weights = bags.flatten().flatten()
        encoded = shingles.dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._weights = weights.to_numpy()
        self._bounds = bags.offsets.to_numpy()
        self._totals = np.diff(np.append(0, self._weights.cumsum())[self._bounds])
        self._own = np.zeros(len(encoded.dictionary), np.int64)

    def similarities(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between ``doc`` and each candidate."""
        doc_slice = slice(self._bounds[doc], self._bounds[doc + 1])
        candidate_indices, offsets = expand_counts(
            self._bounds[candidates + 1] - self._bounds[candidates]
        )
        positions = self._bounds[candidates][candidate_indices] + offsets
        self._own[self._shingles[doc_slice]] = self._weights[doc_slice]
        min_counts = np.minimum(
            self._own[self._shingles[positions]], self._weights[positions]
        )
        self._own[self._shingles[doc_slice]] = 0
        overlap = np.bincount(candidate_indices, min_counts, len(candidates))
        union = self._totals[doc] + self._totals[candidates] - overlap
        return np.divide(overlap, union, out=np.ones(len(candidates)), where=union > 0)
