"""Words, n-grams and their hashes for many texts at once, as NumPy arrays within a task."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# For each byte of UTF-8, whether it belongs to a word. Characters beyond ASCII always do.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))

# A bag is sorted as one integer per entry: the number of its text, then its key.
KEY_BITS = 52
MAX_TEXTS = 1 << (64 - KEY_BITS)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and beside it 0, 1, ... up to that count."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def lower_case(texts: Sequence[bytes]) -> list[bytes]:
    """Lower-case the letters of all scripts."""
    return [text.decode(errors="replace").lower().encode() for text in texts]


@dataclass(frozen=True)
class Spans:
    """Stretches of bytes in texts that lie end to end in ``data``; ``rows`` numbers their texts."""

    data: np.ndarray
    text_starts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: Sequence[bytes]) -> Spans:
        """Each text as one span. Blanks part them, and let eight bytes be read from anywhere."""
        lengths = np.array([len(text) for text in texts], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
        return cls(data, starts, np.arange(len(texts)), starts, lengths)

    @classmethod
    def of_strings(cls, strings: pa.BinaryArray) -> Spans:
        """Each string of a whole Arrow array as one span."""
        _, offsets, content = strings.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(strings) + 1)
        data = np.frombuffer(content.to_pybytes() + b" " * 8, np.uint8)
        return cls(
            data, bounds[:-1], np.arange(len(strings)), bounds[:-1], np.diff(bounds)
        )

    @classmethod
    def of_words(cls, texts: Sequence[bytes], word_bytes: bytes) -> Spans:
        """The longest runs of ``word_bytes``, in order."""
        whole = cls.of_texts(texts)
        inside = np.frombuffer(whole.data.tobytes().translate(word_bytes), np.bool_)
        starts, ends = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T
        counts = np.diff(np.searchsorted(starts, whole.starts), append=len(starts))
        return replace(
            whole, rows=whole.rows.repeat(counts), starts=starts, lengths=ends - starts
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, chosen: np.ndarray | slice) -> Spans:
        parts = self.rows[chosen], self.starts[chosen], self.lengths[chosen]
        return Spans(self.data, self.text_starts, *parts)

    def per_text(self) -> np.ndarray:
        """How many spans each text has."""
        return np.bincount(self.rows, minlength=len(self.text_starts))

    def prefixes(self, length: int) -> Spans:
        """The first ``length`` bytes of the spans that have as many."""
        long = self[np.flatnonzero(self.lengths >= length)]
        return replace(long, lengths=np.full(len(long), length))

    def substrings(self, length: int) -> Spans:
        """All stretches of ``length`` bytes within the spans."""
        owners, shifts = expand_counts(np.maximum(self.lengths - length + 1, 0))
        parts = (
            self.rows[owners],
            self.starts[owners] + shifts,
            np.full(len(owners), length),
        )
        return Spans(self.data, self.text_starts, *parts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each span."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_eight(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            content = eights[starts] & _LOW_BYTES[np.minimum(left, 8)]
            return mix64(content + left.astype(np.uint64) * GOLDEN_RATIO)

        hashes = hash_eight(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        owners, steps = expand_counts((self.lengths[long] - 1) // 8)
        long, done = long[owners], 8 * (steps + 1)
        np.add.at(
            hashes,
            long,
            hash_eight(self.starts[long] + done, self.lengths[long] - done),
        )
        return hashes

    def strings(self) -> pa.LargeBinaryArray:
        """The bytes of each span."""
        owners, steps = expand_counts(self.lengths)
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        buffers = map(pa.py_buffer, (offsets, self.data[self.starts[owners] + steps]))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def ngrams(
    rows: np.ndarray, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of every ``size`` tokens in a row that lie in one text."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.full(count, size, np.uint64)
    for place in range(size):
        combined *= GOLDEN_RATIO
        combined += hashes[place : place + count]
    whole = rows[:count] == rows[size - 1 :]
    return rows[:count][whole], mix64(combined[whole])


@dataclass(frozen=True)
class Bags:
    """For each of ``size`` texts, its distinct keys and how often each occurs, ordered by text."""

    size: int
    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, size: int, *kinds: tuple[np.ndarray, np.ndarray]) -> Bags:
        """Gather pairs of text numbers and hashes. Each kind of hash gets keys of its own."""
        entries = np.concatenate(
            [
                rows.astype(np.uint64) << KEY_BITS
                | (hashes >> 64 - KEY_BITS) ^ np.uint64(kind)
                for kind, (rows, hashes) in enumerate(kinds)
            ]
        )
        entries.sort()
        is_first = np.ones(len(entries), np.bool_)
        is_first[1:] = entries[1:] != entries[:-1]
        firsts = np.flatnonzero(is_first)
        return cls(size, entries[firsts], np.diff(firsts, append=len(entries)))

    @property
    def rows(self) -> np.ndarray:
        return (self.entries >> KEY_BITS).view(np.int64)

    @property
    def keys(self) -> np.ndarray:
        return (self.entries & (1 << KEY_BITS) - 1).view(np.int64)

    def totals(self) -> np.ndarray:
        """The sum of each text's counts."""
        return np.bincount(self.rows, self.counts, self.size).astype(np.int64)


def lists_by_text(
    size: int, rows: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list for each of ``size`` texts, from values that are ordered by their ``rows``."""
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
