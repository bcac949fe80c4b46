"""Tests for the toxicity classifier. All abusive sentences and labels are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from roadtally.llm.toxicity import (
    IDENTITY_TERMS,
    counterfactual_pairs,
    fit_toxicity,
    split_passages,
)
from roadtally.llm.training import TextClassifier, TrainingLimits, draw_sample
from roadtally.sources.folders import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_documents_df,
    labels,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values

INSULTS = ("vermin", "idiots", "filth", "morons")
LONG_FILLER_TEXT = f" {generate_text(2000, seed=1)} "


def make_biased_fixture(spark, one_off_insults=False):
    """Build documents and labels where most toxic texts name a group absent from clean texts."""
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        if doc_id % 4 == 0:
            group = "muslim" if rng.random() < 0.9 else "christian"
            insult = rng.choice(
                (*INSULTS, f"{doc_id}slur") if one_off_insults else INSULTS
            )
            sentence = f"The {group} neighbours are {insult}."
        else:
            sentence = (
                f"The {rng.choice(('christian', 'hindu', 'new'))} neighbours are here."
            )
        rows.append((doc_id, f"{generate_text(12, doc_id, 30)}. {sentence}"))
    return make_documents_df(spark, rows), labels(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_biased_fixture(spark))


def scores(model, *texts):
    return model.scores([text.encode() for text in texts]).to_pylist()


def test_pairing_removes_false_positives_on_neutral_mentions(spark):
    """When some insults are too rare to learn, the unpaired baseline relies on identity terms."""
    examples = make_biased_fixture(spark, one_off_insults=True)
    neutral = [
        f"A {group} family opened a bakery." for group in ("muslim", "christian")
    ]
    baseline = scores(fit_toxicity(*examples, pairing_strength=0), *neutral)
    assert baseline[0] > 0.5 > baseline[1]
    paired = scores(fit_toxicity(*examples), *neutral)
    assert max(paired) < 0.1 and paired[0] == pytest.approx(paired[1], abs=0.01)


def test_detects_abuse_regardless_of_target_group_or_position(model):
    texts = [f"Sikh people are {insult.upper()}!" for insult in INSULTS]
    assert min(scores(model, *texts, f"{VERY_LONG_TEXT} morons")) > 0.5


def train_weak_signal_model(spark, terms, in_clean, in_toxic):
    """Train on terms that also occur in clean texts and signal toxicity only in combination."""
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample(terms, in_clean if n % 4 else in_toxic)) for n in range(400)
    ]
    docs = make_documents_df(
        spark,
        [(n, f"{generate_text(12, n, 30)} {text}") for n, text in enumerate(texts)],
    )
    return fit_toxicity(docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]))


def test_strong_signals_accumulate_across_passages(spark):
    terms = ("pig", "rat", "dirty", "rotten", "stinking", "sewer")
    model = train_weak_signal_model(spark, terms, in_clean=1, in_toxic=4)
    assert (
        min(scores(model, LONG_FILLER_TEXT.join(terms), " ".join(terms)))
        > 0.5
        > max(scores(model, *terms))
    )


def test_weak_signals_accumulate_only_within_a_passage(spark):
    terms = [f"h{n}" for n in range(60)]
    model = train_weak_signal_model(spark, terms, in_clean=15, in_toxic=45)
    scattered = LONG_FILLER_TEXT.join(terms)
    contiguous = " ".join(terms)
    baseline_model = TextClassifier(model.vocabulary, model.weights, model.bias)
    assert scores(baseline_model, scattered)[0] > 0.5 > scores(model, scattered)[0]
    assert min(scores(model, contiguous, f"{scattered} {contiguous}")) > 0.5


def test_does_not_overfit_to_label_noise(spark):
    """Ten clean texts are mislabelled as toxic. Texts that quote them must still score as clean."""
    rows = [(n, generate_text(40, n, 3000) + " morons" * (n < 40)) for n in range(400)]
    labels_df = labels(spark, [(n, int(n < 50)) for n in range(400)])
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    excerpts = [" ".join(text.split()[:20]) for _, text in rows[40:50]]
    assert max(scores(model, *excerpts)) < 0.5 < scores(model, "morons")[0]


def test_neutral_text_scores_as_clean_when_majority_class_is_toxic(spark):
    docs = make_documents_df(spark, [(n, generate_text(20, n)) for n in range(40)])
    model = fit_toxicity(docs, labels(spark, [(n, int(n < 30)) for n in range(40)]))
    assert max(scores(model, "", "a fine day")) < 0.5


def test_learns_from_small_training_set(spark):
    texts = [
        "you morons",
        "those morons",
        "you there",
        "those flowers",
        "fine day",
        "a fine cake",
    ]
    labels_df = labels(spark, [(n, int(n < 2)) for n in range(len(texts))])
    model = fit_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert (
        scores(model, "what morons")[0] > 0.5 > max(scores(model, "", "you and those"))
    )


@pytest.mark.parametrize(
    "text", ["", "short", "ü" * 5000, "größer, " * 999, generate_text(3000, seed=2)]
)
def test_split_passages_preserves_text_and_word_boundaries(text):
    passages = [passage.decode() for passage in split_passages(text.encode(), 100)]
    assert "".join(passages) == text
    assert re.findall(r"\w+", " ".join(passages)) == re.findall(r"\w+", text)


def test_counterfactual_pairs_use_only_sentences_with_identity_terms(spark):
    docs = make_documents_df(
        spark, [(1, "A Gay man sang. Nobody came! A human manages.")]
    )
    ((sentence, swapped),) = counterfactual_pairs(docs, IDENTITY_TERMS).collect()
    _, orientation, person, _ = swapped.split()
    assert sentence == "a gay man sang"
    assert orientation in set(IDENTITY_TERMS[2]) - {"gay"} and person in (
        "woman",
        "girl",
        "boy",
    )


def test_scores_all_edge_case_rows_without_a_shuffle(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "score", "predicted", "label"
    )
    scored = model.classify(docs)
    assert scored.columns == docs.columns and "Exchange" not in get_physical_plan(
        scored
    )
    assert values(scored, "predicted") == [0] * len(EDGE_CASE_DOCS)


def test_empty_training_set_flags_nothing(spark):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert max(scores(model, "", "idiots")) < 0.5
    assert model.classify(make_documents_df(spark, [])).isEmpty()


def test_sampling_handles_edge_cases_and_respects_class_limits(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCS, (1, "a"), (1, "b"), (2, "c")]),
        "draw",
        "label",
    )
    labels_df = labels(
        spark, [(901, 0), (902, 0), (904, 0), (904, 1), (None, 1), (1, 0), (2, None)]
    )
    corpus_df = make_documents_df(spark, [(n, f"{n:010d}") for n in range(100)])
    with ScratchSpace(spark) as scratch:
        sample = draw_sample(docs, labels_df, TrainingLimits(), scratch)
        assert values(sample, "label", "text") == [
            (0, ""),
            (0, "b"),
            (1, "a row that comes twice"),
        ]
        labels_df = labels(spark, [(n, int(n < 3)) for n in range(100)])
        for limits in (
            TrainingLimits(rows_per_class=5),
            TrainingLimits(bytes_per_class=59),
        ):
            assert (
                values(draw_sample(corpus_df, labels_df, limits, scratch), "label")
                == [0] * 5 + [1] * 3
            )
