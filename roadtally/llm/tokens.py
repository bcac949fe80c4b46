"""Token ids of whole texts, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadtally.llm.words import Spans

CACHE_BYTES = 32 << 20
SLOT_BITS = 22
WORDS_PER_BATCH = 16_384
WORDS_PER_STRING = 64
# In UTF-8, every white space beyond ASCII has one of these as its last byte but one.
UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


class WordCachingTokenizer:
    """Gives the ids that ``tokenizers`` gives for a ``tokenizer.json``, adding no special tokens.

    Byte-level BPE never merges a character with the white space after it. So texts can be cut
    there, and the words looked up among those seen before. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_word_boundaries(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return type(self), (self._definition,)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        texts = [text.decode(errors="replace").encode() for text in texts]
        if not self._by_word:
            return [
                np.array(ids, np.uint32)
                for text in texts
                for ids in self._encode([text])
            ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        is_cut = _word_ends(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        ids = self._look_up(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers))
        text_ends = ids.offsets.to_numpy()[np.searchsorted(cuts, bounds[1:])]
        return np.split(ids.values.to_numpy(), text_ends)[:-1]

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """A word's hash names a slot, which points to the last cached word that fell into it."""
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary
        slots = Spans.of_strings(distinct).hashes() >> 64 - SLOT_BITS
        places = self._slots[slots]
        unseen = np.flatnonzero(pc.not_equal(self._words.take(places), distinct))
        places[unseen] = self._slots[slots[unseen]] = len(self._words) + np.arange(
            len(unseen)
        )
        new = distinct.take(unseen)
        portions = (
            new.slice(first, WORDS_PER_BATCH)
            for first in range(0, len(new), WORDS_PER_BATCH)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, portions)])
        self._words = pa.concat_arrays([self._words, new])
        ids = self._ids.take(places).take(numbered.indices)
        # Frequent words were seen early, so it is the later half that makes room.
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            kept = len(self._words) // 2
            self._words, self._ids = self._words[:kept], self._ids[:kept]
            self._slots[self._slots >= kept] = 0
        return ids

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Words are encoded end to end where that merges nothing, and told apart by their bytes."""
        strings = words.to_pylist()
        data = b"".join(strings)
        bounds = np.cumsum([0, *map(len, strings)])
        is_cut = ~_word_ends(np.frombuffer(data, np.uint8))[bounds]
        is_cut[::WORDS_PER_STRING] = True
        runs = [data[start:stop] for start, stop in pairwise(bounds[is_cut])]
        ids = np.fromiter(chain.from_iterable(self._encode(runs)), np.uint32)
        offsets = np.searchsorted(self._token_bytes[ids].cumsum(), bounds, "right")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode(self, texts: Sequence[bytes]) -> list[list[int]]:
        # A task has one core, and the library would otherwise start a thread for each in the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id stands for, in a vocabulary that spells a byte as one character."""
    sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    for number, added in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(added.content.encode())
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _splits_on_word_boundaries(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    spanning = (
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in definition.get("added_tokens", [])
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(spanning)
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """For each place and the end: a blank or line feed follows what is surely no white space."""
    blanks = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last, before = data[blanks - 1], data[blanks - 2]
    is_end = np.zeros(len(data) + 1, np.bool_)
    is_end[blanks] = (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(before, UNICODE_SPACE_BYTES)
    )
    return is_end
