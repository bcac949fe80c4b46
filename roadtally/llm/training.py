"""Shared text classifier utilities: bounded sampling, feature selection and scoring.

Sampling, feature counting and vocabulary selection run in Spark. Only the sample's vocabulary
indices are collected for the solver. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, octet_length

from roadtally.functions.expressions import alias_columns
from roadtally.llm.batches import text_udf
from roadtally.llm.words import Bags, lists_by_text
from roadtally.sources.folders import ScratchSpace

Featurizer = Callable[[Sequence[bytes]], Bags]


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training set size. A class that exceeds them is downsampled uniformly.

    Sampled texts are never truncated. Features that occur in at least ``min_texts`` texts are
    ranked by chi-squared, and the top ``features`` form the vocabulary.
    """

    rows_per_class: int = 10_000
    bytes_per_class: int = 32 << 20
    features: int = 20_000
    min_texts: int = 2


@dataclass(frozen=True)
class Vocabulary:
    """A model's feature keys and the featurizer that extracts them from texts."""

    featurize: Featurizer
    keys: pa.Array

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and feature indices of all vocabulary matches, ordered by text."""
        bags = self.featurize(texts)
        feature_indices = pc.index_in(bags.keys, self.keys).fill_null(-1).to_numpy()
        return bags.rows[feature_indices >= 0], feature_indices[feature_indices >= 0]

    def indices(self, texts: Sequence[bytes]) -> pa.ListArray:
        return lists_by_text(len(texts), *self.find(texts))


@dataclass(frozen=True)
class Examples:
    """Solver input. ``holders[label]`` is each feature's document frequency in that class."""

    vocabulary: Vocabulary
    features: pa.ListArray
    labels: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over binary feature presence, ignoring position in the text."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> pa.DoubleArray:
        rows, features = self.vocabulary.find(texts)
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[features], len(texts)))
        )

    def score(self, spark: SparkSession, text_col: Column | str) -> Column:
        return text_udf(spark, self.scores, "double")(text_col)

    def classify(self, df: DataFrame, text_col: Column | str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Each row is scored independently on its full text. Null is treated as empty, and empty text
        is scored on the bias alone. Existing columns with these names are overwritten.
        """
        scored = df.withColumn("score", self.score(df.sparkSession, text_col))
        return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def draw_sample(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits, scratch: ScratchSpace
) -> DataFrame:
    """Sample labelled documents within ``limits``, returning ``draw``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, or with no matching document,
    are ignored. Duplicate ids resolve to the maximum label and text, and identical texts are
    deduplicated per class. Ids are sampled first and broadcast to avoid shuffling the corpus.
    """
    valid = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid.groupBy("doc_id").agg(
        *alias_columns(label="int(max(label))", draw="xxhash64(doc_id)")
    )
    negatives, positives = (
        doc_labels.where(f"label = {label}")
        .orderBy("draw")
        .limit(limits.rows_per_class)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    texts = sampled_docs.groupBy("draw", "label").agg(
        *alias_columns(text="coalesce(max(text), '')")
    )
    deduplicated = texts.groupBy("label", "text").agg(*alias_columns(draw="min(draw)"))
    with_sizes = deduplicated.withColumn("bytes", octet_length("text").cast("bigint"))
    sample = scratch.store(with_sizes.where(f"bytes <= {limits.bytes_per_class}"))

    sizes = sample.drop("text").toArrow().to_pandas().sort_values("draw")
    over_limit = sizes[
        sizes.groupby("label")["bytes"].cumsum() > limits.bytes_per_class
    ]
    for label, cutoff in over_limit.groupby("label")["draw"].min().items():
        sample = sample.where(f"label != {label} OR draw < {cutoff}")
    return sample.drop("bytes")


def collect_examples(
    sample: DataFrame, featurize: Featurizer, limits: TrainingLimits
) -> Examples:
    """Select the vocabulary by descending chi-squared and collect the sample as feature indices."""
    spark = sample.sparkSession
    n_negative, n_positive = sample.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    keys_udf = text_udf(spark, partial(_feature_keys, featurize), "array<bigint>")
    doc_freqs = (
        sample.select("label", keys_udf("text").alias("keys"))
        .selectExpr("label", "explode(keys) AS key")
        .groupBy("key")
        .agg(
            *alias_columns(
                negative="count_if(label = 0)", positive="count_if(label = 1)"
            )
        )
        .where(f"negative + positive >= {limits.min_texts}")
    )
    chi_squared = expr(
        f"pow(positive * {n_negative} - negative * {n_positive}, 2)"
        f" / (negative + positive) / ({n_negative + n_positive + 1} - negative - positive)"
    )
    top_features = (
        doc_freqs.orderBy(chi_squared.desc(), "key").limit(limits.features).toArrow()
    )
    vocabulary = Vocabulary(featurize, top_features["key"].combine_chunks())

    index_udf = text_udf(spark, vocabulary.indices, "array<int>")
    rows = sample.select("draw", "label", index_udf("text").alias("features")).toArrow()
    rows = rows.sort_by("draw")
    class_freqs = np.array(
        [top_features["negative"].to_numpy(), top_features["positive"].to_numpy()]
    )
    features = rows["features"].combine_chunks()
    labels = rows["label"].to_numpy()
    return Examples(vocabulary, features, labels, class_freqs)


def _feature_keys(featurize: Featurizer, texts: Sequence[bytes]) -> pa.ListArray:
    bags = featurize(texts)
    return lists_by_text(bags.size, bags.rows, bags.keys)
