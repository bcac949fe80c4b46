"""Tests for MaxScore top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from roadtally.llm import maxscore
from roadtally.llm.search import quantized_terms, top_k
from roadtally.sources.literals import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.rows import values


def random_vectors(count, vocab_size, terms_per_vector, weights):
    rng = random.Random(count)
    return {
        n: {
            term: rng.choice(weights)
            for term in rng.sample(range(vocab_size), terms_per_vector)
        }
        for n in rng.sample(range(-count, count), count)
    }


def brute_force_top_k(queries, vectors, k):
    for query_id, query in sorted(queries.items()):
        scores = {
            n: sum(w * vec.get(t, 0) for t, w in query.items())
            for n, vec in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def search_single_shard(queries, vectors, k):
    def to_arrow(vectors_by_id):
        rows = [
            (n, list(vec), list(vec.values()))
            for n, vec in sorted(vectors_by_id.items())
        ]
        return pa.table(
            [list(column) for column in zip(*rows)], ["vec_id", "terms", "weights"]
        )

    results = maxscore.search_shard(to_arrow(queries), to_arrow(vectors), k).to_pylist()
    return [tuple(row.values()) for row in results]


def make_vectors_df(spark, rows):
    return create_local_df(spark, list(rows), "vec_id bigint, terms map<int, bigint>")


@pytest.mark.parametrize(
    ("terms", "held", "weights"),
    [
        (12, 11, range(-9, 10)),
        (300, 6, range(1, 50)),
        (4, 2, (-1, 1)),
        (5000, 2, (-3, 2)),
    ],
    ids=["dense", "sparse", "mostly ties", "mostly nothing in common"],
)
def test_pruned_search_matches_brute_force(monkeypatch, terms, held, weights):
    monkeypatch.setattr(maxscore, "FIRST_SEGMENT", 8)
    vectors = random_vectors(700, terms, held, weights)
    queries = dict(list(vectors.items())[:30])
    expected = [
        (qid, n, score) for qid, _, n, score in brute_force_top_k(queries, vectors, 5)
    ]
    assert search_single_shard(queries, vectors, 5) == expected


def test_low_impact_term_is_probed_only_for_competitive_documents(monkeypatch):
    vectors = {n: {0: 1} | ({1: n} if n % 100 == 0 else {}) for n in range(1, 3000)}
    probe, probed = maxscore.Postings.probe, []
    monkeypatch.setattr(
        maxscore.Postings,
        "probe",
        lambda self, docs: probed.append(docs) or probe(self, docs),
    )
    assert search_single_shard({0: {0: 1, 1: 1}}, vectors, 2) == [
        (0, 2900, 2901),
        (0, 2800, 2801),
    ]
    assert len(np.concatenate(probed)) == len(range(1100, 3000, 100))


def test_merged_shard_and_block_results_match_brute_force(spark):
    vectors = random_vectors(200, 6, 4, range(-2, 3)) | {999: {}}
    queries = {n: vec for n, vec in vectors.items() if n % 9 == 0}
    result_df = top_k(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, vectors.items()),
        7,
        30,
        10,
    )
    assert values(result_df, *result_df.columns) == list(
        brute_force_top_k(queries, vectors, 7)
    )


def test_skips_invalid_vectors_and_removes_duplicates(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (None, [1.0]),
        (4, None),
    ]
    rows += [(5, [None, 1.0]), (6, [math.nan]), (7, [-math.inf]), (8, [1e30])]
    rows += [(9, [0.0, 0.5] * 9000)]
    input_df = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors = input_df.withColumn("terms", quantized_terms(col("embedding"), 64))
    vectors = with_conflicting_columns(vectors, "score", "shard", "weight", "sum")
    result_df = top_k(vectors.filter("vec_id NOT IN (2, 3, 9)"), vectors, 20)
    assert values(result_df, *result_df.columns) == [
        (1, 1, 2, 2048),
        (1, 2, 3, 0),
        (1, 3, 9, -32),
    ]


def test_empty_queries_or_corpus_return_no_results(spark):
    vectors_df = make_vectors_df(spark, [(1, {0: 1})])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 3).isEmpty()
        and top_k(empty_df, vectors_df, 3).isEmpty()
    )
