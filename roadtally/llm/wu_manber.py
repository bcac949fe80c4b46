"""Vectorized, word-level Wu-Manber multi-pattern search over batches of texts.

A cursor reads the last two words (the block) of a candidate match. The shift table gives how far it
can skip before any pattern could end, which on unrelated text is nearly the pattern length. When
the shift is zero, the block selects the bucket of patterns with that suffix, a prefix hash narrows
down the candidates, and those remaining are verified against the text byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO,
    Spans,
    expand_counts,
    lists_by_text,
)

BLOCK_WORDS = 2
MAX_TABLE_BITS = 24
# Text is split into lanes of this many words. One vectorized step advances every lane's cursor.
LANE_WORDS = 96

MATCH_TYPE = (
    "struct<n_words: bigint, hits: array<struct<start: bigint, stop: bigint>>,"
    " item_ids: array<string>>"
)


def _words(texts: Sequence[bytes]) -> Spans:
    return Spans.of_words([text.lower() for text in texts], ALPHANUMERIC)


class PatternTable:
    """The shift table and suffix buckets for the distinct patterns of one length."""

    def __init__(
        self, words: Spans, strings: pa.Array, starts: np.ndarray, length: int
    ) -> None:
        """Index the ``length``-word patterns at ``starts``. ``strings`` is shared by all tables."""
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._bits = min((len(starts) * length).bit_length() + 3, MAX_TABLE_BITS)
        self._strings, hashes = strings, words.hashes()

        self._shifts = np.full(
            1 << self._bits, min(length - self._block + 1, 255), np.uint8
        )
        for shift in reversed(range(self._shifts[0])):
            self._shifts[self._suffix_slots(hashes, starts - shift)] = shift

        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        is_new = np.append(True, keys[1:] != keys[:-1])
        same_key = np.flatnonzero(~is_new)
        is_new[same_key] = ~self._equal(words, starts[same_key], starts[same_key - 1])
        self._keys = keys[is_new]
        self._starts = starts[is_new]
        self._items = lists_by_text(
            is_new.sum(), is_new.cumsum() - 1, words.rows[starts]
        )

    def search(self, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern index of every match."""
        starts = self._unshifted(hashes)
        starts = starts[words.rows[starts] == words.rows[starts + self.length - 1]]
        keys = self._bucket_keys(hashes, starts)
        left, right = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidates, offsets = expand_counts(right - left)
        starts = starts[candidates]
        patterns = left[candidates] + offsets
        is_match = self._equal(words, starts, self._starts[patterns])
        return starts[is_match], patterns[is_match]

    def items(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) pairs to (text, item) pairs for the items containing the pattern."""
        rows, patterns = np.unique([rows, patterns], axis=1)
        items = self._items.take(patterns)
        return np.array([rows.repeat(items.value_lengths()), items.flatten()], np.int64)

    def _unshifted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_positions = max(len(hashes) - self.length + 1, 0)
        cursors = np.arange(0, n_positions, LANE_WORDS)
        stops = np.minimum(cursors + LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidates)

    def _suffix_slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            _combine(hashes, starts + self.length - self._block, self._block)
            >> 64 - self._bits
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket into the high bits and the prefix hash into the low bits."""
        prefixes = _combine(hashes, starts, self.length - self._block)
        return (
            self._suffix_slots(hashes, starts) << 64 - self._bits
            | prefixes >> self._bits
        )

    def _equal(
        self, words: Spans, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        all_equal = np.ones(len(starts), np.bool_)
        for i in range(self.length if len(starts) else 0):
            word_equal = pc.equal(
                words[starts + i].strings(), self._strings.take(pattern_starts + i)
            )
            all_equal &= word_equal.to_numpy(zero_copy_only=False)
        return all_equal


def _combine(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(count):
        combined = (combined + hashes[starts + offset]) * GOLDEN_RATIO
    return combined


class WindowMatcher:
    """Matches any ``window_size`` consecutive words of an item. Shorter items must match in full.

    Each pattern length has its own table, so one short item does not reduce every shift.
    """

    def __init__(
        self, ids: Sequence[str | None], texts: Sequence[bytes], window_size: int
    ) -> None:
        words = _words(texts)
        word_counts = words.per_text()
        strings = words.strings()
        lengths = np.minimum(word_counts, window_size)[words.rows]
        in_bounds = expand_counts(word_counts)[1] + lengths <= word_counts[words.rows]
        self._ids = pa.array(ids, pa.string())
        self._tables = [
            PatternTable(
                words,
                strings,
                np.flatnonzero(in_bounds & (lengths == length)),
                int(length),
            )
            for length in np.unique(lengths)
        ]

    def __call__(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return a ``MATCH_TYPE`` per text: word count, merged hit ranges and matched item ids."""
        words = _words(texts)
        hashes = words.hashes()
        is_hit = np.zeros(len(words), np.bool_)
        pairs = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            starts, patterns = table.search(words, hashes)
            for offset in range(table.length):
                is_hit[starts + offset] = True
            pairs.append(table.items(words.rows[starts], patterns))
        rows, items = np.unique(np.hstack(pairs), axis=1)
        item_ids = lists_by_text(len(texts), rows, self._ids.take(items))
        fields = [
            words.per_text(),
            _hit_ranges(words, np.flatnonzero(is_hit)),
            item_ids,
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "hits", "item_ids"])


def _hit_ranges(words: Spans, hit_indices: np.ndarray) -> pa.ListArray:
    word_counts = words.per_text()
    rows = words.rows[hit_indices]
    run_starts = np.flatnonzero(np.diff(hit_indices + rows, prepend=-2) > 1)
    starts = (
        hit_indices[run_starts] - (word_counts.cumsum() - word_counts)[rows[run_starts]]
    )
    stops = starts + np.diff(run_starts, append=len(hit_indices))
    ranges = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return lists_by_text(len(word_counts), rows[run_starts], ranges)
