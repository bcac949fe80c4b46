"""Tests for the quality classifier. Low-quality texts are deliberately corrupted test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    quality_features,
)
from roadtally.llm.training import Examples, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import values


def make_examples(features, targets, doc_frequencies):
    vocabulary = Vocabulary(quality_features, pa.array(range(len(doc_frequencies[0]))))
    return Examples(
        vocabulary, pa.array(features), np.array(targets), np.array(doc_frequencies)
    )


def text(doc_id):
    if doc_id % 3 == 0:
        return generate_text(40, doc_id)
    return (
        " | ".join(words(20, doc_id))
        if doc_id % 3 == 1
        else " ".join(words(1, doc_id) * 30)
    )


def test_log_count_ratios_use_smoothed_frequencies():
    examples = make_examples([[0], [1]], [0, 1], [[3, 1], [0, 2]])
    assert np.exp(log_count_ratios(examples, 1)) == pytest.approx(
        [(1 / 4) / (4 / 6), 9 / 4]
    )


@pytest.mark.parametrize(("cost", "weight"), [(10, 0.5), (0.1, 0.2)])
def test_solver_finds_optimal_margin_for_given_cost(cost, weight):
    examples = make_examples([[0], [1]], [1, 0], [[0, 1], [1, 0]])
    weights, bias = dual_coordinate_descent(examples, np.array([2.0, 2.0]), cost)
    assert [*weights, bias] == pytest.approx([weight, -weight, 0], abs=0.01)


def test_detects_low_quality_text_by_structure_despite_unseen_words(spark):
    rows = [(n, text(n)) for n in range(150)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + EDGE_CASE_DOCS), "score", "keys", "features"
    )
    model = fit_quality(
        docs_df, labels(spark, [(n, int(n % 3 == 0)) for n in range(90)] * 2)
    )
    scored_df = model.classify(docs_df)
    held_out = values(
        scored_df.filter("doc_id BETWEEN 90 AND 149"), "doc_id", "predicted"
    )
    assert held_out == [(n, int(n % 3 == 0)) for n in range(90, 150)]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert len(set(values(scored_df.filter("doc_id IN (901, 902, 903)"), "score"))) == 1


@pytest.mark.parametrize(("marks", "predicted"), [([], 1), ([(0, 0), (1, 0)], 0)])
def test_predicts_constant_label_with_fewer_than_two_classes(spark, marks, predicted):
    docs_df = make_documents_df(spark, [(n, text(n)) for n in range(3)])
    scored_df = fit_quality(docs_df, labels(spark, marks)).classify(docs_df)
    assert values(scored_df, "predicted") == [predicted] * 3
