"""Pack tokenized documents into training sequences using Harmonic bin packing.

A piece longer than ``1 / (k + 1)`` of a sequence and at most ``1 / k`` is in size class ``k``, and
a sequence of that class holds exactly ``k`` pieces. This needs no sort by length and only one open
sequence per class, so each task packs its partition as it tokenizes it, without a shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.llm.batches import prepare_workers, text_chunks
from roadtally.llm.tokens import WordCachingTokenizer

ID_TYPE = np.dtype("<u4")
TOKENIZE_BYTES = 2 << 20
SEQUENCES_PER_BATCH = 512
TASK_ID_SHIFT = 32
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at index ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Harmonic bin packer. Pieces up to ``capacity / classes`` long share a final next-fit class.

    Plain Harmonic packing produces about 20% padding. To reduce it, a piece that would cause more
    than ``max_padding`` is split at the next class boundary and the remainder is packed separately.
    With a ``max_padding`` of 0.5 or more, only documents longer than a sequence are split.
    """

    capacity: int = 1024
    classes: int = 32
    max_padding: float = 1 / 32

    def piece_lengths(self, num_tokens: int) -> Iterator[int]:
        while num_tokens:
            length = min(num_tokens, self.capacity)
            size_class = self.capacity // length
            if (
                size_class < self.classes
                and size_class * length < (1 - self.max_padding) * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            yield length
            num_tokens -= length

    def cut(self, doc_id: int | None, ids: np.ndarray) -> Iterator[Piece]:
        start = 0
        for length in self.piece_lengths(len(ids)):
            yield Piece(
                doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            )
            start += length

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as it fills, then merge the remaining open ones using first fit."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        next_fit_tokens = 0
        for piece in pieces:
            size_class = self.capacity // piece.length
            if size_class < self.classes:
                open_bins[size_class].append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield open_bins.pop(size_class)
            else:
                if next_fit_tokens + piece.length > self.capacity:
                    yield open_bins.pop(self.classes)
                    next_fit_tokens = 0
                open_bins[self.classes].append(piece)
                next_fit_tokens += piece.length
        yield from self._first_fit(
            piece for size_class in sorted(open_bins) for piece in open_bins[size_class]
        )

    def _first_fit(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        sequences, free_capacity = [[]], [self.capacity]
        for piece in pieces:
            index = next(
                index
                for index, free in enumerate(free_capacity)
                if free >= piece.length
            )
            sequences[index].append(piece)
            free_capacity[index] -= piece.length
            if sequences[-1]:
                sequences.append([])
                free_capacity.append(self.capacity)
        return sequences[:-1]

    def padding(self, num_tokens: int) -> int:
        """Return the number of pad tokens. Power-of-two lengths are batched without padding."""
        return 0 if num_tokens.bit_count() == 1 else self.capacity - num_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    pad_id: int = 0,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each text is tokenized in full and followed by ``end_id``; a null or empty text yields only
    ``end_id``. ``token_ids`` holds little-endian uint32 ids, including padding. ``pieces`` maps
    each ``offset`` to a token range of a ``doc_id``. Every row is packed, even with a null or
    duplicate id. Other columns are ignored, and empty input produces no sequences.

    Partitions are sorted by id, so a retried task writes the same sequences.
    ``tokenizer_path`` is read on the driver and the tokenizer is broadcast to the executors.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast(WordCachingTokenizer(definition))
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    end_token = np.array([end_id], ID_TYPE)
    pad_bytes = np.array([pad_id], ID_TYPE).tobytes()

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            chunks = text_chunks([batch["text"]], TOKENIZE_BYTES, len(batch))
            encoded = (
                ids for (texts,) in chunks for ids in tokenizer.value.encode(texts)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield from packer.cut(
                    doc_id, np.concatenate([ids, end_token], dtype=ID_TYPE)
                )

    def build_row(sequence_id: int, sequence: list[Piece]) -> tuple:
        *offsets, num_tokens = itertools.accumulate(
            (piece.length for piece in sequence), initial=0
        )
        ids = b"".join(piece.ids for piece in sequence) + pad_bytes * packer.padding(
            num_tokens
        )
        return (
            sequence_id,
            num_tokens,
            ids,
            [(*piece[:-1], offset) for piece, offset in zip(sequence, offsets)],
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << TASK_ID_SHIFT)
        rows = map(build_row, sequence_ids, packer.pack(tokenize_and_split(batches)))
        while batch_rows := list(itertools.islice(rows, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch_rows, pa.struct(schema))
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )
