"""Text quality classifier: a support vector machine with Naive Bayes n-gram features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts. A hinge-loss
model on these values favors discriminative n-grams unless the training data contradicts them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from roadtally.llm.training import (
    Examples,
    TextClassifier,
    TrainingLimits,
    draw_sample,
    collect_examples,
)
from roadtally.llm.words import NON_WHITESPACE, Bags, Spans, mix64, ngrams
from roadtally.sources.folders import ScratchSpace

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4, 5)
MAX_EPOCHS = 50
TOLERANCE = 0.05
# A text on the margin, at a decision value of 1, gets a score of 0.95.
SCORE_SLOPE = 3.0


def _character_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_CHARACTER_CLASSES = np.array(
    [_character_class(byte) for byte in range(256)], np.uint64
)


def quality_features(texts: Sequence[bytes]) -> Bags:
    """Extract word and word-shape n-grams. Shapes help detect low-quality text in any language.

    A word's shape is the class of its first and last character (lowercase, uppercase, digit, or
    the symbol itself). A word that repeats the previous word gets a special shape instead.
    """
    words = Spans.of_words(texts, NON_WHITESPACE)
    hashes = words.hashes()
    first = words.data[words.starts]
    last = words.data[words.starts + words.lengths - 1]
    shapes = _CHARACTER_CLASSES[first] << 8 | _CHARACTER_CLASSES[last]
    shapes[1:][(hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])] = (
        1 << 16
    )
    shapes = mix64(shapes)
    return Bags.of(
        len(texts),
        *(ngrams(words.rows, hashes, size) for size in WORD_NGRAMS),
        *(ngrams(words.rows, shapes, size) for size in SHAPE_NGRAMS),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.1,
    smoothing: float = 1.0,
    limits: TrainingLimits = TrainingLimits(
        rows_per_class=5_000, bytes_per_class=16 << 20
    ),
) -> TextClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

    ``cost`` trades off hinge loss against regularization, and ``limits`` bounds the labeled sample.
    Null and duplicate rows are handled as in ``draw_sample``. With only one class, every text is
    assigned that class; with empty tables, every text scores 0.5 and passes.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = draw_sample(docs, labels, limits, scratch)
        examples = collect_examples(sample, quality_features, limits)
    ratios = log_count_ratios(examples, smoothing)
    weights, bias = dual_coordinate_descent(examples, ratios, cost)
    return TextClassifier(
        examples.vocabulary, SCORE_SLOPE * weights * ratios, SCORE_SLOPE * bias
    )


def log_count_ratios(examples: Examples, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts."""
    if len(set(examples.labels)) < 2:
        return np.zeros(len(examples.vocabulary.keys))
    counts = examples.holders + smoothing
    bad_freqs, good_freqs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good_freqs / bad_freqs)


def dual_coordinate_descent(
    examples: Examples, feature_values: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on indicators scaled by ``feature_values`` and return its weights and bias.

    Each step solves for one example's dual variable, between 0 and ``cost``, and updates the primal
    weights to match. The bias is the weight of a constant feature.
    """
    row_features = np.split(
        examples.features.values.to_numpy(), examples.features.offsets.to_numpy()[1:]
    )
    signs = 2.0 * examples.labels - 1
    weights = np.zeros(len(feature_values))
    bias = 0.0
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(signs)):
            features = row_features[row]
            example = feature_values[row_features[row]]
            gradient = signs[row] * (weights[features] @ example + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / (example @ example + 1), 0), cost
            )
            if step := (new_alpha - alphas[row]) * signs[row]:
                alphas[row] = new_alpha
                weights[features] += step * example
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return weights, float(bias)
