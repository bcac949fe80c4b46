"""Tests that validate jobs on the sample tables against SQL definitions or held-out labels."""

from __future__ import annotations

import pytest

from roadtally.llm import definitions, jobs
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
        (jobs.benchmark_overlap, definitions.BENCHMARK_OVERLAP),
        (jobs.repeated_lines, definitions.REPEATED_LINES),
    ],
    ids=["nearest_embeddings", "benchmark_overlap", "repeated_lines"],
)
def test_job_matches_sql_definition(spark, sample_data, job, definition):
    assert_same_rows(job(spark, sample_data), run_sql(sample_data, definition))


@pytest.mark.parametrize(
    ("job", "label", "recall"),
    [(jobs.toxicity_scores, "toxic", 0.85), (jobs.quality_scores, "quality", 0.99)],
    ids=["toxicity", "quality"],
)
def test_classifier_held_out_recall_and_false_positive_rate(
    spark, full_study_data, job, label, recall
):
    labels_df = spark.read.parquet(f"{full_study_data}/labels.parquet")
    held_out_df = (
        job(spark, full_study_data).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[1] >= recall and positive_rate_by_label[0] <= 0.01
