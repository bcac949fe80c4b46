"""Logistic regression on binary features, fitted by coordinate descent with Newton steps.

Weights are constrained to be non-negative. A text with no known features therefore gets the low
score of the bias, and padding a text with benign content cannot lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadtally.llm.training import Examples, TextClassifier, sigmoid

NO_PAIRS = pa.array([], pa.list_(pa.int32()))
MAX_ROUNDS = 10
SWEEPS_PER_ROUND = 8
TOLERANCE = 0.01


@dataclass(frozen=True)
class PairPenalty:
    """Consistency penalty for text pairs, given as the features each pair loses and gains.

    The squared difference between a pair's logits, times its ``strength``, is added to the loss.
    """

    lost: pa.ListArray
    gained: pa.ListArray
    strength: np.ndarray


def fit_logistic(
    examples: Examples,
    l1: float | np.ndarray,
    l2: float,
    pairing: PairPenalty | None = None,
) -> TextClassifier:
    """Minimize the summed log loss plus ``l1 * w + l2 * w ** 2 / 2`` plus the pairing penalty.

    ``l1`` is a scalar or a per-feature array. The bias is fitted with one extra negative example
    that has no features, so an empty training set yields no positive predictions.
    """
    pairing = pairing or PairPenalty(NO_PAIRS, NO_PAIRS, np.zeros(0))
    labels, num_features, pair_coefs = (
        examples.labels,
        len(examples.vocabulary.keys),
        2 * pairing.strength,
    )
    l1 = np.broadcast_to(l1, num_features)
    example_rows, lost_rows, gained_rows = (
        _rows_by_feature(lists, num_features)
        for lists in (examples.features, pairing.lost, pairing.gained)
    )
    weights, bias = np.zeros(num_features), np.log(
        (labels.sum() + 0.5) / ((1 - labels).sum() + 1.5)
    )
    logits, logit_diffs = np.full(len(labels), bias), np.zeros(len(pairing.lost))

    def update_weight(feature: int) -> float:
        rows = example_rows[feature]
        lost = lost_rows[feature]
        gained = gained_rows[feature]
        weight = weights[feature]
        scores = sigmoid(logits[rows])
        gradient = (scores - labels[rows]).sum() + l1[feature] + l2 * weight
        gradient += (
            pair_coefs[gained] @ logit_diffs[gained]
            - pair_coefs[lost] @ logit_diffs[lost]
        )
        hessian = (
            scores @ (1 - scores)
            + l2
            + pair_coefs[gained].sum()
            + pair_coefs[lost].sum()
        )
        weights[feature] = max(
            min(weight - gradient / hessian, weight + 1), weight - 1, 0
        )
        if step := weights[feature] - weight:
            logits[rows] += step
            logit_diffs[gained] += step
            logit_diffs[lost] -= step
        return abs(step)

    def update_bias() -> float:
        nonlocal bias, logits
        scores = sigmoid(np.append(logits, bias))
        gradient = scores.sum() - labels.sum() + l2 * bias
        step = np.clip(-gradient / (scores @ (1 - scores) + l2), -1, 1)
        bias, logits = bias + step, logits + step
        return abs(step)

    def has_negative_gradient() -> np.ndarray:
        gradients = _sum_by_feature(
            examples.features, sigmoid(logits) - labels, num_features
        )
        gradients += _sum_by_feature(
            pairing.gained, pair_coefs * logit_diffs, num_features
        )
        gradients -= _sum_by_feature(
            pairing.lost, pair_coefs * logit_diffs, num_features
        )
        return gradients < -l1

    # Most weights stay at zero, so compute the full gradient once per round to pick the active set.
    for _ in range(MAX_ROUNDS):
        active_features = np.flatnonzero((weights != 0) | has_negative_gradient())
        if max([*map(update_weight, active_features), update_bias()]) < TOLERANCE:
            break
        for _ in range(SWEEPS_PER_ROUND):
            for feature in np.flatnonzero(weights):
                update_weight(feature)
            update_bias()
    return TextClassifier(examples.vocabulary, weights, float(bias))


def _rows_by_feature(lists: pa.ListArray, num_features: int) -> list[np.ndarray]:
    features = lists.flatten().to_numpy()
    rows = np.arange(len(lists), dtype=np.int32).repeat(
        lists.value_lengths().to_numpy()
    )
    return np.split(
        rows[np.argsort(features)],
        np.cumsum(np.bincount(features, minlength=num_features)),
    )


def _sum_by_feature(
    lists: pa.ListArray, row_values: np.ndarray, num_features: int
) -> np.ndarray:
    sums = np.zeros(num_features)
    np.add.at(
        sums,
        lists.flatten().to_numpy(),
        row_values.repeat(lists.value_lengths().to_numpy()),
    )
    return sums
