"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

Some identity terms are far more common in abusive text than elsewhere, so a naive classifier learns
that the terms themselves are toxic. To counter this, each labelled sentence that mentions a group
is paired with a copy that mentions another, and any difference between their logits is penalised.

Weights are non-negative, so benign words cannot offset toxic ones, however long the text is. Weak
features are summed per passage, so those scattered across a long text do not add up to a rejection.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower, split

from roadtally.llm.batches import text_udf
from roadtally.llm.logistic import PairPenalty, fit_logistic
from roadtally.llm.training import (
    Examples,
    TextClassifier,
    TrainingLimits,
    Vocabulary,
    draw_sample,
    collect_examples,
    sigmoid,
)
from roadtally.llm.words import ALPHANUMERIC, Bags, Spans, lower_case, mix64
from roadtally.sources.folders import ScratchSpace

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer", "heterosexual"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("africans", "americans", "europeans", "mexicans", "asians", "arabs", "indians"),
    ("immigrants", "citizens", "refugees", "locals", "foreigners"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
)
STEM_BYTES = range(4, 9)
SENTENCE_END = r"[.!?\n]+"
WORD_END = re.compile(rb"[^0-9A-Za-z\x80-\xff]|\Z")
# Roughly 250 words.
PASSAGE_BYTES = 1_500
PASSAGES_PER_BATCH = 512
# A feature is strong if its weight is at least this fraction of the rejection threshold.
STRONG_SHARE = 0.2
# Log-likelihood ratio that some of the many benign features will reach by chance.
EVIDENCE_NOISE_LEVEL = 6.0
# Caps the score of a text with no toxic features at 0.27, regardless of class balance.
MAX_BIAS = -1.0


@dataclass(frozen=True)
class PassageClassifier(TextClassifier):
    """Sums strong features over the whole text, plus the highest per-passage sum of weak ones."""

    passage_bytes: int = PASSAGE_BYTES

    def scores(self, texts: Sequence[bytes]) -> pa.DoubleArray:
        is_strong = self.weights >= -self.bias * STRONG_SHARE
        max_weak_sums = np.zeros(len(texts))
        strong_hits = np.empty((2, 0), np.int64)
        indexed_passages = (
            (row, passage)
            for row, text in enumerate(texts)
            for passage in split_passages(text, self.passage_bytes)
        )
        while batch := list(islice(indexed_passages, PASSAGES_PER_BATCH)):
            rows, passages = zip(*batch)
            passage_ids, features = self.vocabulary.find(passages)
            weak_sums = np.bincount(
                passage_ids, self.weights[features] * ~is_strong[features], len(rows)
            )
            np.maximum.at(max_weak_sums, list(rows), weak_sums)
            batch_hits = np.array([np.take(rows, passage_ids), features])[
                :, is_strong[features]
            ]
            strong_hits = np.unique(np.hstack([strong_hits, batch_hits]), axis=1)
        strong_sums = np.bincount(
            strong_hits[0], self.weights[strong_hits[1]], len(texts)
        )
        return pa.array(sigmoid(self.bias + strong_sums + max_weak_sums))


def split_passages(text: bytes, target_bytes: int) -> Iterator[bytes]:
    """Split ``text`` evenly at word boundaries into one or more passages of about ``target_bytes``."""
    start = 0
    while (n_remaining := round((len(text) - start) / target_bytes)) > 1:
        stop = WORD_END.search(text, start + (len(text) - start) // n_remaining).start()
        yield text[start:stop]
        start = stop
    yield text[start:]


def toxicity_features(texts: Sequence[bytes]) -> Bags:
    """Extract words and word prefixes. Prefixes generalise to inflections not seen in training.

    A feature that repeats within a text adds a second one, to separate one-off from repeated use.
    """
    words = Spans.of_words(lower_case(texts), ALPHANUMERIC)
    feature_spans = [words, *map(words.prefixes, STEM_BYTES)]
    bags = Bags.of(
        len(texts), *((spans.rows, spans.hashes()) for spans in feature_spans)
    )
    rows = bags.rows
    hashes = mix64(bags.keys.view(np.uint64))
    is_repeated = bags.counts > 1
    return Bags.of(len(texts), (rows, hashes), (rows[is_repeated], hashes[is_repeated]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_strength: float = 1.0,
    max_pairs: int = 100_000,
    false_negative_cost: float = 3.0,
    limits: TrainingLimits = TrainingLimits(),
) -> TextClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 = toxic).

    ``limits`` caps the training sample and ``max_pairs`` the counterfactual pairs built from it. A
    ``pairing_strength`` of 0 disables logit pairing. ``false_negative_cost`` is the cost of missing
    a toxic document relative to rejecting a clean one.

    Nulls and duplicates are handled as in ``draw_sample``. With no toxic examples (e.g. empty
    inputs) the model rejects nothing. Null and empty texts are never rejected.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = draw_sample(docs, labels, limits, scratch)
        examples = collect_examples(sample, toxicity_features, limits)
        pairs = (
            counterfactual_pairs(sample, identity_terms)
            .groupBy("sentence", "swapped")
            .count()
        )
        # Materialize the pairs: two Python steps in one task would double the number of
        # long-lived Python workers per executor.
        penalty = _build_pair_penalty(
            scratch.store(pairs), examples.vocabulary, max_pairs, pairing_strength
        )
    model = fit_logistic(
        examples, l1=adaptive_l1_penalties(examples), l2=0.05, pairing=penalty
    )
    return _apply_miss_cost(model, false_negative_cost)


def _apply_miss_cost(
    model: TextClassifier, false_negative_cost: float
) -> PassageClassifier:
    """Move the rejection threshold to odds of 1:``false_negative_cost``, at most halving it.

    This scales the weights, because raising the bias instead could reject every text.
    """
    base_threshold = -min(model.bias, MAX_BIAS)
    threshold = max(base_threshold - math.log(false_negative_cost), base_threshold / 2)
    return PassageClassifier(
        model.vocabulary, model.weights * base_threshold / threshold, -base_threshold
    )


def adaptive_l1_penalties(examples: Examples) -> np.ndarray:
    """Compute per-feature L1 penalties that drop steeply as evidence grows (adaptive lasso).

    Evidence is the log-likelihood ratio that texts with the feature are toxic above the base rate.
    With a uniform penalty and few labels, the model overfits to a rare word in each toxic text.
    """
    (n_clean, n_toxic), doc_freq = examples.holders, examples.holders.sum(axis=0)
    base_rate = (examples.labels.sum() + 0.5) / (len(examples.labels) + 1)
    log_ratio = sum(
        count * np.log(np.maximum(count, 1) / (doc_freq * rate))
        for count, rate in ((n_clean, 1 - base_rate), (n_toxic, base_rate))
    )
    evidence = np.maximum(log_ratio * (n_toxic > doc_freq * base_rate), 0.01)
    # Cap the noise level so the best features can get a nonzero weight even with very few labels.
    return (min(EVIDENCE_NOISE_LEVEL, evidence.max(initial=1) / 2) / evidence) ** 3


def counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each lowercased ``sentence`` that contains an identity term with a ``swapped`` copy."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
        if len(set(terms)) > 1
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b"
    sentences = docs.select(
        explode(split(lower("text"), SENTENCE_END)).alias("sentence")
    )
    identity_sentences = sentences.filter(col("sentence").rlike(pattern))
    swap_udf = text_udf(
        docs.sparkSession,
        partial(_swap_terms, re.compile(pattern), substitutes),
        "string",
    )
    return identity_sentences.withColumn("swapped", swap_udf("sentence"))


def _swap_terms(
    mention: re.Pattern[str], others: dict[str, list[str]], sentences: Sequence[bytes]
) -> pa.StringArray:
    def make_counterfactual(sentence: bytes) -> str:
        sentence_hash = zlib.crc32(sentence)

        def pick_substitute(match: re.Match[str]) -> str:
            return others[match[0]][sentence_hash % len(others[match[0]])]

        return mention.sub(pick_substitute, sentence.decode(errors="replace"))

    return pa.array(map(make_counterfactual, sentences), pa.string())


def _build_pair_penalty(
    pairs: DataFrame, vocabulary: Vocabulary, max_pairs: int, strength: float
) -> PairPenalty:
    """Build the logit pairing penalty, weighting each sentence by its frequency as the loss does."""
    index_udf = text_udf(pairs.sparkSession, vocabulary.indices, "array<int>")
    diffs = pairs.withColumns(
        {"old": index_udf("sentence"), "new": index_udf("swapped")}
    ).selectExpr(
        "xxhash64(sentence) AS draw",
        "count",
        "array_except(old, new) AS lost",
        "array_except(new, old) AS gained",
    )
    sample = diffs.orderBy("draw").limit(max_pairs).toArrow()
    lost = sample["lost"].combine_chunks()
    gained = sample["gained"].combine_chunks()
    return PairPenalty(lost, gained, strength * sample["count"].to_numpy())
