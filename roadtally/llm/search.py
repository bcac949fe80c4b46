"""Exact top-k search by integer inner product, over sparse or quantized dense vectors.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
runs MaxScore for one block on one shard, and only each query's top ``k`` per shard are merged.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    forall,
    map_from_entries,
    struct,
    transform,
    when,
)

from roadtally.functions.expressions import alias_columns, over
from roadtally.llm.maxscore import search_shard
from roadtally.workers import distribute_package

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
# For vectors below this squared norm, every partial inner product fits in 64 bits.
MAX_SQUARED_NORM = 9e18


def quantized_terms(embedding: Column, scale: int) -> Column:
    """Quantize a dense vector into a map from dimension to ``floor(scale * x)``, omitting zeros.

    Return null if the vector is null or contains a null, an infinity or a NaN.
    """
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    entries = transform(
        embedding,
        lambda x, index: struct(
            *alias_columns(term=index, weight=floor(x.cast("double") * scale))
        ),
    )
    return when(
        is_finite, map_from_entries(F.filter(entries, lambda entry: entry.weight != 0))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``terms``, a map from integer terms to signed integer weights.
    A missing term or null weight counts as zero, so an empty vector always scores zero.
    Self-matches are excluded, and ties are broken by the smaller id. With fewer than ``k``
    candidates, all are returned; with none, the result is empty.

    Rows with a null id or map are dropped, as are vectors whose norm could overflow a score. Rows
    are deduplicated by id, keeping the one whose entries sort last. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package(queries.sparkSession)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k)

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = f"row_number() {over(['query_id'], 'score DESC, vec_id')} AS rank"
    return results.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash valid, deduplicated vectors into ``partition_col`` and replicate over ``replica_col``."""
    squared_norm = (
        "reduce(map_values(terms), 0D, (sum, weight) -> sum + pow(weight, 2))"
    )
    vector = "max(struct(map_keys(terms) AS terms, map_values(terms) AS weights))"
    valid_vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "map_filter(CAST(terms AS map<bigint, bigint>), (term, weight) -> weight != 0) AS terms",
    ).filter(f"vec_id IS NOT NULL AND {squared_norm} < {MAX_SQUARED_NORM}")
    return (
        valid_vectors.groupBy("vec_id")
        .agg(*alias_columns(vector=vector))
        .selectExpr(
            f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            "vec_id",
            "vector.*",
        )
    )
