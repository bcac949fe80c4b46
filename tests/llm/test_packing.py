"""Tests for lossless sequence packing and for parity between cached and uncached tokenization."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadtally.llm import tokens
from roadtally.llm.packing import ID_TYPE, HarmonicPacker, Piece, pack_documents
from roadtally.llm.tokens import WordCachingTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1'., \n\t\r\x1c\x85\xa0\u2003\u3000é字😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer_pair(name="byte_bpe_50k.json"):
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    return WordCachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(caching_tokenizer, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in caching_tokenizer.encode([*map(str.encode, texts)])
    ] == expected


@pytest.fixture(scope="module")
def byte_level():
    return load_tokenizer_pair()


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS_STRATEGY)
def test_caching_tokenizer_matches_reference(byte_level, texts):
    assert_same_ids(*byte_level, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_full_cache_preserves_token_ids_for_each_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    tokenizer_pair = load_tokenizer_pair(name)
    for seed in range(4):
        assert_same_ids(*tokenizer_pair, [generate_text(300, seed, 400), ""])


@pytest.mark.parametrize(("max_padding", "padded_below"), [(1 / 32, 0.01), (0.5, 0.2)])
def test_sequence_of_size_class_k_contains_k_pieces(max_padding, padded_below):
    packer = HarmonicPacker(max_padding=max_padding)
    rng = random.Random(0)
    doc_sizes = [rng.randint(1, 2500) for _ in range(3000)]
    piece_lengths = [
        length for size in doc_sizes for length in packer.piece_lengths(size)
    ]
    packed = packer.pack(
        Piece(None, 0, length, length, b"") for length in piece_lengths
    )
    sequences = [[piece.length for piece in sequence] for sequence in packed]
    assert (
        sum(map(sum, sequences)) == sum(doc_sizes) and max(map(sum, sequences)) <= 1024
    )
    assert 1 - sum(doc_sizes) / (1024 * len(sequences)) < padded_below
    for sequence in sequences[: -packer.classes]:
        size_classes = {min(1024 // length, packer.classes) for length in sequence}
        assert size_classes == {min(len(sequence), packer.classes)}
    if max_padding == 0.5:
        assert len(piece_lengths) == sum(-(-size // 1024) for size in doc_sizes)


def test_packing_round_trip_preserves_all_documents(spark, byte_level):
    rows = [*EDGE_CASE_DOCS, *((n, generate_text(7 * n, n)) for n in range(1, 80))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "pieces", "sequence_id"
    )
    sequences_df = pack_documents(
        docs_df, get_tokenizer_path(), end_id=50_256, pad_id=7
    )
    sequences = sequences_df.collect()
    actual = defaultdict(Counter)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, ID_TYPE).tolist()
        n_tokens = sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (1024 - n_tokens)
        )
        boundaries = [0, *(piece.offset + piece.length for piece in sequence.pieces)]
        assert boundaries == [*(piece.offset for piece in sequence.pieces), n_tokens]
        for piece in sequence.pieces:
            actual[piece.doc_id].update(
                enumerate(ids[piece.offset :][: piece.length], piece.start)
            )

    expected = defaultdict(Counter)
    for doc_id, text in rows:
        ids = byte_level[1].encode(text or "", add_special_tokens=False).ids
        expected[doc_id].update(enumerate([*ids, 50_256]))
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert "Exchange" not in get_physical_plan(sequences_df)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_text(20 * n, n)) for n in range(30)]
    forward_result, reversed_result, empty_result = (
        pack_documents(
            make_documents_df(spark, input_rows).coalesce(1), get_tokenizer_path(), 0
        ).collect()
        for input_rows in (rows, rows[::-1], [])
    )
    assert forward_result == reversed_result and empty_result == []
