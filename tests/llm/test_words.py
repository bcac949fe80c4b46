"""Tests for the vectorized tokenizer against a pure-Python reference."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.batches import text_chunks
from roadtally.llm.words import ALPHANUMERIC, NON_WHITESPACE, Bags, Spans, ngrams

TEXTS_STRATEGY = st.lists(st.text("ab \n.é\0", max_size=40).map(str.encode), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex(texts):
    spans = Spans.of_words(texts, ALPHANUMERIC)
    expected = [re.findall(rb"[a-z\x80-\xff]+", text) for text in texts]
    assert spans.strings().to_pylist() == [word for words in expected for word in words]
    assert spans.per_text().tolist() == [len(words) for words in expected]


def test_word_hash_uses_every_byte_and_ignores_context():
    distinct = [b"a" * size for size in range(1, 40)]
    distinct += [b"a" * offset + b"b" + b"a" * (38 - offset) for offset in range(39)]
    hashes = Spans.of_words(
        [b" ".join(distinct), b"\n".join(distinct)], NON_WHITESPACE
    ).hashes()
    assert len(set(hashes)) == len(distinct)
    assert hashes[: len(distinct)].tolist() == hashes[len(distinct) :].tolist()


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_bags_count_ngrams_per_text(texts):
    words = Spans.of_words(texts, NON_WHITESPACE)
    bags = Bags.of(len(texts), ngrams(words.rows, words.hashes(), 2))
    for row, text in enumerate(texts):
        expected = Counter(zip(text.split(), text.split()[1:]))
        assert sorted(bags.counts[bags.rows == row]) == sorted(expected.values())


def test_chunks_respect_size_limits_without_splitting_texts():
    column = pa.array(["ab", None, "cd", "far too long", "e", "f", "g", "h"])
    chunks = [texts for (texts,) in text_chunks([column], chunk_bytes=4, chunk_rows=3)]
    assert chunks == [
        [b"ab", b"", b"cd"],
        [b"far too long"],
        [b"e", b"f", b"g"],
        [b"h"],
    ]
