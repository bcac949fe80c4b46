"""Jobs that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
When an operator's output is as large as the corpus, the job returns counts and digests instead.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length

from roadtally.functions.expressions import alias_columns
from roadtally.llm.chat_format import format_conversations, loss_texts, parse_turns
from roadtally.llm.chat_layouts import normalize_turns
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.licenses import scan_licenses
from roadtally.llm.line_dedup import drop_repeated_lines
from roadtally.llm.near_duplicates import near_duplicate_classes
from roadtally.llm.packing import ID_TYPE, pack_documents
from roadtally.llm.quality import fit_quality
from roadtally.llm.search import quantized_terms, top_k
from roadtally.llm.toxicity import fit_toxicity
from roadtally.llm.training import TextClassifier
from roadtally.sources.archive import Archive

# Holdout predicates: these documents' labels are excluded from training and used for evaluation.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = train_toxicity_model(spark, data_dir).classify(
        _load_documents(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(_load_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = _load_documents(spark, data_dir)
    scored = fit_quality(
        docs, _load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    ).classify(docs)
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th embedding."""
    embeddings = Archive(spark, data_dir).table("embeddings")
    vectors = embeddings.select(
        "vec_id", quantized_terms(col("embedding"), 64).alias("terms")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with their offsets."""
    scanned = scan_licenses(_load_documents(spark, data_dir))
    return scanned.select("doc_id", "license", "coverage", "license_matches")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(_load_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with benchmark items."""
    benchmark = Archive(spark, data_dir).table("benchmark")
    scanned = find_contamination(_load_documents(spark, data_dir), benchmark)
    return scanned.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = drop_repeated_lines(_load_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the location of each piece."""
    return list_packed_pieces(_load_documents(spark, data_dir)).drop("ids")


def list_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per packed piece, with its token ``ids`` from the sequence and their checksum.

    Concatenating the pieces' ``ids`` in ``offset`` order reconstructs a sequence. Token IDs are
    encoded as little-endian 32-bit integers.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences = pack_documents(docs, tokenizer_path, end_id=0)
    ids_sql = f"substring(token_ids, {ID_TYPE.itemsize} * offset + 1, {ID_TYPE.itemsize} * length)"
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_sql}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{ids_sql} AS ids",
    )


def formatted_chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, then hash the turns and loss-span text parsed back from the output."""
    chats = format_conversations(normalize_turns(records))
    formatted = col("formatted")
    parsed_cols = alias_columns(
        turns=parse_turns(formatted),
        loss=array_join(loss_texts(formatted, col("loss_spans")), ""),
        formatted_chars=length(formatted).cast("bigint"),
    )
    transcript_sql = (
        r"array_join(transform(turns, it -> it.role || '\n' || it.text || '\n'), '')"
    )
    return chats.select("conv_id", *parsed_cols).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("documents").select("doc_id", "text")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_sql: str
) -> DataFrame:
    labels = Archive(spark, data_dir).table("labels")
    return labels.filter(f"NOT ({holdout_sql})").selectExpr(
        "doc_id", f"{label_col} AS label"
    )
