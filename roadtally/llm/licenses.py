"""Detect license texts and notices in documents, even when reflowed, edited or filled in.

A template's coverage is the fraction of its words that patience alignment matches, in order, within
one span of a document. Word counts give an upper bound on coverage, first per document and then per
window, so only the few candidates that could reach the minimum coverage are aligned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_type

from roadtally.llm.batches import text_udf
from roadtally.llm.license_texts import TEMPLATES
from roadtally.llm.patience import align
from roadtally.llm.words import ALPHANUMERIC, Spans

MIN_COVERAGE = 0.8
# Maximum match length relative to its template, to allow for filled-in names and dates.
MAX_SPAN_RATIO = 1.5
# UTF-8 encoded Latin-1 symbols (e.g. no-break space) and typographic quotes, dashes and spaces.
UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]")

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "stop": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``license_matches`` and the best match's ``license`` and ``coverage`` to every row.

    Each match has a ``license``, a ``coverage``, and 0-based code point offsets ``start`` and
    ``stop`` (exclusive). The full text is searched and matches are returned in text order. When
    matches overlap, the one with the highest score (matched words minus missing words) is kept. The
    best match is the first with the highest coverage. Case and punctuation are ignored.

    Null and empty texts have no matches. Without a match, ``license`` and ``coverage`` are null.
    No shuffle is needed, duplicate rows are kept, and existing output columns are replaced.
    """
    scanner = LicenseScanner(templates, min_coverage)
    scan_udf = text_udf(
        docs.sparkSession, scanner, from_arrow_type(MATCHES_TYPE).simpleString()
    )
    max_coverage_sql = "array_max(license_matches.coverage)"
    best_license_sql = f"get(filter(license_matches, it -> it.coverage = {max_coverage_sql}), 0).license"
    scanned = docs.withColumn("license_matches", scan_udf("text"))
    return scanned.withColumns(
        {"license": expr(best_license_sql), "coverage": expr(max_coverage_sql)}
    )


class Match(NamedTuple):
    """A template match spanning a document's word indices ``first`` to ``last``, inclusive."""

    license: str
    coverage: float
    merit: int
    first: int
    last: int


class Template:
    """A license text encoded as word IDs. The words at the ``required`` indices must match."""

    def __init__(
        self,
        license: str,
        word_ids: np.ndarray,
        required: np.ndarray,
        min_coverage: float,
    ) -> None:
        self.license = license
        self.words = word_ids
        self.required = required
        self._needed = max(math.ceil(round(min_coverage * len(word_ids), 9)), 1)
        self._distinct, self._counts = np.unique(word_ids, return_counts=True)

    def possible(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the word-count rows with enough template words, ignoring word order."""
        has_enough_words = (
            np.minimum(counts[:, self._distinct], self._counts).sum(axis=1)
            >= self._needed
        )
        return has_enough_words & counts[:, self.words[self.required]].all(axis=1)

    def matches(self, doc_word_ids: np.ndarray) -> Iterator[Match]:
        """Yield matches from windows that overlap so any span of the allowed length fits in one."""
        max_span = int(MAX_SPAN_RATIO * len(self.words))
        step = max(len(self.words) // 2, 1)
        starts, width = np.arange(0, len(doc_word_ids), step), max_span + step - 1

        def count_per_window(word_ids: np.ndarray) -> np.ndarray:
            positions = np.flatnonzero(np.isin(doc_word_ids, word_ids))
            return positions.searchsorted(starts + width) - positions.searchsorted(
                starts
            )

        starts = starts[count_per_window(self._distinct) >= self._needed]
        starts = starts[
            count_per_window(self.words[self.required]) >= len(self.required)
        ]
        for start in starts.tolist():
            pairs = align(
                doc_word_ids[start : start + width].tolist(), self.words.tolist()
            )
            pairs = _find_densest_window(pairs, max_span)
            if len(pairs) >= self._needed and {
                template_pos for _, template_pos in pairs
            } >= set(self.required):
                coverage = len(pairs) / len(self.words)
                score = 2 * len(pairs) - len(self.words)
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield Match(self.license, coverage, score, first, last)


def _find_densest_window(
    pairs: list[tuple[int, int]], max_span: int
) -> list[tuple[int, int]]:
    """Return the largest run of pairs within ``max_span`` words of text, dropping outliers."""
    positions = np.array([text_pos for text_pos, _ in pairs])
    windows = enumerate(positions.searchsorted(positions + max_span))
    start, stop = max(windows, key=lambda bounds: bounds[1] - bounds[0], default=(0, 0))
    return pairs[start:stop]


class LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float
    ) -> None:
        template_texts = [text.encode() for _, text in templates]
        self._vocabulary = pa.array(np.unique(_words(template_texts).hashes()))
        self._templates = []
        for (license, _), text in zip(templates, template_texts):
            words = _words(re.split(rb"[{}]", text))
            required_indices = np.flatnonzero(words.rows % 2)
            self._templates.append(
                Template(license, self._numbers(words), required_indices, min_coverage)
            )

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        words = _words(texts)
        word_ids = self._numbers(words)
        offsets = np.append(0, words.per_text().cumsum())
        counts = np.zeros((len(texts), len(self._vocabulary) + 1), np.int32)
        np.add.at(
            counts.reshape(-1), words.rows * counts.shape[1] + word_ids, np.int32(1)
        )
        matches_by_row: dict[int, list[Match]] = {}
        for template in self._templates:
            for row in np.flatnonzero(template.possible(counts)):
                matches = template.matches(word_ids[offsets[row] : offsets[row + 1]])
                matches_by_row.setdefault(row, []).extend(matches)

        results: list[list[tuple]] = [[] for _ in texts]
        for row, matches in matches_by_row.items():
            doc_words = words[offsets[row] : offsets[row + 1]]
            starts = doc_words.starts - words.text_starts[row]
            selected = _drop_overlapping_matches(matches, len(doc_words))
            results[row] = list(
                _to_code_point_offsets(
                    selected, texts[row], starts, starts + doc_words.lengths
                )
            )
        return pa.array(results, MATCHES_TYPE)

    def _numbers(self, words: Spans) -> np.ndarray:
        """Map words to vocabulary indices. Out-of-vocabulary words map to the vocabulary size."""
        indices = pc.index_in(words.hashes(), self._vocabulary)
        return indices.fill_null(len(self._vocabulary)).to_numpy()


def _words(texts: Sequence[bytes]) -> Spans:
    normalized = [
        UNICODE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), text)
        for text in texts
    ]
    return Spans.of_words([text.lower() for text in normalized], ALPHANUMERIC)


def _drop_overlapping_matches(matches: Iterable[Match], n_words: int) -> list[Match]:
    covered = np.zeros(n_words, np.bool_)
    selected = []
    for match in sorted(matches, key=lambda m: (-m.merit, m.last - m.first, m)):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _to_code_point_offsets(
    matches: Iterable[Match], text: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[str, float, int, int]]:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    for match in matches:
        byte_offsets = np.array([starts[match.first], stops[match.last]])
        yield match.license, match.coverage, *(
            byte_offsets - continuation_offsets.searchsorted(byte_offsets)
        )
