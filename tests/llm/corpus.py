"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.sources.literals import create_local_df

Doc = tuple[int | None, str | None]


def words(num_words: int, seed: int, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int, vocab_size: int = 50_000) -> str:
    return " ".join(words(num_words, seed, vocab_size))


# Exceeds the chunk size that tasks use to process text.
VERY_LONG_TEXT = generate_text(120_000, seed=-1)

EDGE_CASE_DOCS: list[Doc] = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (None, "a row without an id"),
    (905, VERY_LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
