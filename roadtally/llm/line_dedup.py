"""Deduplicate boilerplate lines, keeping each frequently repeated line in only one document.

Uses only DataFrame expressions. The index stores hashes rather than text, and the texts are
shuffled once, by document, to join them with the line numbers to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, btrim, expr, length, lit, md5, unhex

from roadtally.functions.expressions import alias_columns
from roadtally.llm.line_index import LineIndex
from roadtally.llm.strings import ascii_lower, unique_column_name
from roadtally.operators.joins import broadcast_if_small
from roadtally.sources.folders import ScratchSpace

MIN_LENGTH = 20
MIN_DOCS = 3
NUM_BATCHES = 4
WHITESPACE_CHARS = " \t\n\v\f\r"
SPLIT_LINES_SQL = r"split(coalesce(text, ''), '\n')"


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_docs: int = MIN_DOCS,
    batches: int = NUM_BATCHES,
    with_counts: bool = True,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. A key of at
    least ``min_length`` code points that appears in at least ``min_docs`` documents is kept only in
    the one with the largest ``doc_id``, which retains all its occurrences. The corpus is loaded
    into a new index in ``batches`` descending ID ranges; the batch count does not affect results.

    Null or empty text counts as one empty line and is returned as an empty string. Rows that share
    an ID count as one document, as do all rows with a null ID, which rank lowest. All rows and
    columns are kept, but existing count columns are replaced when ``with_counts`` is true.
    """
    spark = docs.sparkSession
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches + 1)], 0.01
    )
    boundaries = sorted({int(boundary) for boundary in boundaries[:-1]})
    batch_sql = " + ".join(
        ["0", *(f"if(doc_id > {boundary}, 0, 1)" for boundary in boundaries)]
    )
    with ScratchSpace(spark) as scratch:
        lines = hash_lines(docs, min_length).withColumn("batch", expr(batch_sql))
        lines = scratch.store(lines, partition_by=["batch"])
        index = LineIndex(scratch.folder / "index", expected_lines=lines.count())
        for batch_id in range(len(boundaries) + 1):
            index.add(lines.filter(f"batch = {batch_id}").drop("batch"))
        lines_to_drop = ScratchSpace(spark).store(
            find_lines_to_drop(index, min_docs, scratch)
        )
    return remove_lines(docs, lines_to_drop, with_counts)


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Build a ``LineIndex.add`` batch with each line's 128-bit key hash and line number.

    Lines whose key is shorter than ``min_length`` are skipped.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    lines = texts.selectExpr(
        "doc_id", "text_hash", f"posexplode({SPLIT_LINES_SQL}) AS (line, content)"
    )
    stripped = btrim("content", lit(WHITESPACE_CHARS))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line_hash")
    eligible_lines = lines.filter(length(stripped) >= min_length)
    return eligible_lines.select(line_hash, "doc_id", "text_hash", "line")


def find_lines_to_drop(
    index: LineIndex, min_docs: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the line numbers to drop from each text as ``lines``.

    A line is dropped if another document owns it and it appears in at least ``min_docs`` documents.
    """
    duplicates = index.repeats()
    doc_counts = (
        duplicates.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    frequent_hashes = scratch.store(
        doc_counts.filter(f"count + 1 >= {min_docs}").select("line_hash")
    )
    lines_to_drop = duplicates.join(
        broadcast_if_small(frequent_hashes), "line_hash", "semi"
    )
    return lines_to_drop.groupBy("doc_id", "text_hash").agg(
        *alias_columns(lines="collect_set(line)")
    )


def remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Remove the lines returned by ``find_lines_to_drop`` from any of the indexed documents."""
    drop_col = unique_column_name(docs, "lost")
    lines_col = unique_column_name(docs, "lines")
    join_condition = expr(
        f"doc_id <=> {drop_col}.doc_id AND xxhash64(text) = {drop_col}.text_hash"
    )
    drop_lookup = lines_to_drop.selectExpr(f"struct(*) AS {drop_col}").hint(
        "shuffle_hash"
    )
    joined = docs.join(drop_lookup, join_condition, "left").withColumn(
        lines_col, expr(SPLIT_LINES_SQL)
    )
    drop_indices_sql = f"coalesce({drop_col}.lines, array())"
    retained_sql = f"transform(array_except(sequence(0, size({lines_col}) - 1), {drop_indices_sql}), n -> {lines_col}[n])"
    output_cols = {"text": array_join(expr(retained_sql), "\n")}
    if with_counts:
        output_cols["n_lines"] = expr(f"bigint(size({lines_col}))")
        output_cols["n_dropped"] = expr(f"bigint(size({drop_indices_sql}))")
    return joined.withColumns(output_cols).drop(drop_col, lines_col)
