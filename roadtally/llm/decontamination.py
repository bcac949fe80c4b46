"""Detect benchmark text in a corpus so that a model is not evaluated on its training data.

The benchmark's lookup tables are broadcast to avoid shuffling the documents. Benchmarks of any size
are searched in full by splitting them into bounded-size shards, each requiring one corpus scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
)

from roadtally.functions.expressions import alias_columns
from roadtally.llm.batches import text_udf
from roadtally.llm.strings import unique_column_name
from roadtally.llm.wu_manber import MATCH_TYPE, WindowMatcher
from roadtally.sources.folders import ScratchSpace

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
SHARD_BYTES = 8 << 20
# Per-item overhead in the lookup tables, excluding the item's text.
ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
    column: str = "contamination",
) -> DataFrame:
    """Add a struct describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Text is split into words on ASCII punctuation, whitespace and control characters, with A-Z
    lowercased. A word is a hit if it is part of a sequence that matches ``window`` consecutive
    words of an item, or all of a shorter item. The struct has ``n_words``, ``n_hit``, ``hits``
    (word index ranges), ``item_ids`` (sorted as strings) and ``contaminated``, which is true when
    there is at least one hit and at least one in ``words_per_hit`` words is a hit.

    Null and empty texts have no words in either input. Item IDs are deduplicated, and items with a
    null ID produce hits but are omitted from ``item_ids``. Each row of ``docs`` is evaluated
    independently on its full text, so duplicate rows are kept. An existing ``column`` is replaced.
    """
    spark = docs.sparkSession
    match_exprs = (
        text_udf(spark, matcher, MATCH_TYPE)("text")
        for matcher in _build_matchers(benchmark, window, shard_bytes)
    )
    scanned = docs.withColumn(column, next(match_exprs))
    if extra_hits := [_store_hits(docs, match_expr) for match_expr in match_exprs]:
        scanned = _merge_hits(scanned, column, reduce(DataFrame.union, extra_hits))

    matches = col(column)
    n_hit = F.reduce(
        matches.hits, lit(0).cast("bigint"), lambda acc, hit: acc + hit.stop - hit.start
    )
    summary = alias_columns(
        n_words=matches.n_words,
        n_hit=n_hit,
        hits=matches.hits,
        item_ids=sort_array(array_distinct(array_compact(matches.item_ids))),
        contaminated=(n_hit > 0) & (words_per_hit * n_hit >= matches.n_words),
    )
    return scanned.withColumn(column, struct(*summary))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping all columns."""
    column = unique_column_name(docs, "contamination")
    scanned = find_contamination(docs, benchmark, column=column, **options)
    return scanned.filter(f"NOT {column}.contaminated").drop(column)


def _build_matchers(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[WindowMatcher]:
    """Yield one or more matchers, each with up to ``shard_bytes`` of items or one larger item."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id)", "binary(text)"
    )
    ids, texts, shard_size = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_size = ITEM_BYTES + len(item_id or "") + len(text)
        if texts and shard_size + item_size > shard_bytes:
            yield WindowMatcher(ids, texts, window)
            ids, texts, shard_size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        shard_size += item_size
    yield WindowMatcher(ids, texts, window)


def _store_hits(docs: DataFrame, match_expr: Column) -> DataFrame:
    """Materialize one shard's hits, keyed by text digest, for the few texts that match."""
    scanned = docs.select(sha2("text", 256).alias("digest"), match_expr.alias("found"))
    matched = scanned.filter("size(found.hits) > 0").dropDuplicates(["digest"])
    return ScratchSpace(docs.sparkSession).store(
        matched.select("digest", "found.hits", "found.item_ids")
    )


def _merge_hits(scanned: DataFrame, column: str, hits: DataFrame) -> DataFrame:
    extra_col = unique_column_name(scanned, "further")
    agg_exprs = alias_columns(
        hits="flatten(collect_list(hits))", item_ids="flatten(collect_list(item_ids))"
    )
    hits_by_digest = (
        hits.groupBy("digest").agg(*agg_exprs).selectExpr(f"struct(*) AS {extra_col}")
    )
    ranges_sql = f"""reduce(
        sort_array({column}.hits || {extra_col}.hits),
        slice({extra_col}.hits, 1, 0),
        (done, hit) -> if(
            hit.start <= try_element_at(done, -1).stop,
            array_append(slice(done, 1, size(done) - 1), struct(
                element_at(done, -1).start AS start,
                greatest(element_at(done, -1).stop, hit.stop) AS stop)),
            array_append(done, hit)))"""
    merged_sql = f"""struct({column}.n_words AS n_words, {ranges_sql} AS hits,
        {column}.item_ids || {extra_col}.item_ids AS item_ids)"""
    joined = scanned.join(
        hits_by_digest, expr(f"sha2(text, 256) = {extra_col}.digest"), "left"
    )
    return joined.withColumn(
        column, expr(f"if({extra_col} IS NULL, {column}, {merged_sql})")
    ).drop(extra_col)
