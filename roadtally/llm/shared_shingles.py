"""Upper bounds on the number of shingles a document shares with any document of another class.

Tasks pre-aggregate each chunk of texts and emit every distinct shingle once per chunk. A passage
that appears in a third of the corpus therefore costs one entry per chunk, not one per document.
The entries are shuffled as arrays to shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadtally.functions.expressions import alias_columns
from roadtally.llm.batches import prepare_workers, text_chunks
from roadtally.llm.shingles import SimilarityConfig
from roadtally.llm.words import Bags, lists_by_text
from roadtally.sources.folders import ScratchSpace

CHUNK_BYTES = 2 << 20
SHARD_SHINGLES = 500_000


def shared_shingle_bounds(
    docs: DataFrame,
    total_shingles: int,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return, per ``class_id``, an upper bound on the ``shared`` shingles of any of its texts.

    ``docs`` has ``class_id`` and ``text``. ``total_shingles`` is its approximate shingle count.
    """
    prepare_workers(docs.sparkSession)
    num_shards = total_shingles // SHARD_SHINGLES + 1

    def aggregate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            class_ids = batch["class_id"].to_numpy()
            for (texts,) in text_chunks([batch["text"]], CHUNK_BYTES):
                yield from _count_shared_within_chunk(
                    similarity.bags(texts), class_ids[: len(texts)], num_shards
                )
                class_ids = class_ids[len(texts) :]

    entries_type = (
        "array<struct<shingle: bigint, low: bigint, high: bigint, weight: bigint>>"
    )
    schema = f"class_id bigint, nearby bigint, shard bigint, entries {entries_type}"
    chunks = scratch.store(
        docs.select("class_id", "text").mapInArrow(aggregate_chunks, schema)
    )
    by_shard = chunks.filter("shard IS NOT NULL").groupBy("shard")
    cross_chunk_counts = by_shard.applyInArrow(
        _count_shared_across_chunks, "class_id bigint, elsewhere bigint"
    )
    counts = chunks.filter("shard IS NULL").unionByName(
        cross_chunk_counts, allowMissingColumns=True
    )
    return counts.groupBy("class_id").agg(
        *alias_columns(shared="max(nearby) + coalesce(sum(elsewhere), 0)")
    )


def _count_shared_within_chunk(
    bags: Bags, class_ids: np.ndarray, num_shards: int
) -> list[pa.RecordBatch]:
    """Return each text's in-chunk shared count (``nearby``) and each shard's ``entries`` as rows."""
    shingle_classes = class_ids[bags.rows]
    occurrences = pa.table(
        {
            "shingle": bags.keys,
            "low": shingle_classes,
            "high": shingle_classes,
            "weight": bags.counts,
        }
    )
    entries = _aggregate_by_shingle(occurrences)
    is_shared = _is_shared(occurrences, entries).to_numpy()
    shared_counts = np.bincount(bags.rows, bags.counts * is_shared, bags.size).astype(
        np.int64
    )

    shard_ids, shard_indices = np.unique(
        entries["shingle"].to_numpy() % num_shards, return_inverse=True
    )
    order = np.argsort(shard_indices)
    sorted_entries = entries.take(order).to_struct_array().combine_chunks()
    per_shard = {
        "shard": shard_ids,
        "entries": lists_by_text(len(shard_ids), shard_indices[order], sorted_entries),
    }
    tables = [
        pa.table({"class_id": class_ids, "nearby": shared_counts}),
        pa.table(per_shard),
    ]
    return pa.concat_tables(tables, promote_options="default").to_batches()


def _count_shared_across_chunks(shard: pa.Table) -> pa.Table:
    """Count, per class, shingles exclusive to it within a chunk but shared across chunks."""
    occurrences = pa.Table.from_struct_array(pc.list_flatten(shard["entries"]))
    shared = occurrences.filter(
        _is_shared(occurrences, _aggregate_by_shingle(occurrences))
    )
    cross_chunk_only = shared.filter(pc.equal(shared["low"], shared["high"]))
    deduplicated = _aggregate_by_keys(
        cross_chunk_only, ["low", "shingle"], weight="max"
    )
    return _aggregate_by_keys(deduplicated, ["low"], weight="sum").rename_columns(
        ["class_id", "elsewhere"]
    )


def _aggregate_by_shingle(occurrences: pa.Table) -> pa.Table:
    """Return each shingle's minimum and maximum class id and its maximum count in any one text."""
    return _aggregate_by_keys(
        occurrences, ["shingle"], low="min", high="max", weight="max"
    )


def _is_shared(occurrences: pa.Table, by_shingle: pa.Table) -> pa.ChunkedArray:
    in_multiple_classes = pc.not_equal(by_shingle["low"], by_shingle["high"])
    return pc.is_in(
        occurrences["shingle"], by_shingle["shingle"].filter(in_multiple_classes)
    )


def _aggregate_by_keys(
    table: pa.Table, keys: list[str], **aggregations: str
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    return grouped.rename_columns(
        {f"{name}_{func}": name for name, func in aggregations.items()}
    )
