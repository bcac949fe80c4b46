"""Tests for Wu-Manber search against a brute-force reference. Benchmark items are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm import wu_manber
from roadtally.llm.decontamination import drop_contaminated, find_contamination
from roadtally.llm.wu_manber import WindowMatcher
from roadtally.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import values

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "B, ", "b\n", "é ", "É "]), max_size=150
).map("".join)
BENCHMARK_WORDS = words(30, seed=7)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def brute_force_matches(text, items, window_size):
    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(tokenize, items)):
        size = min(len(item_words), window_size)
        patterns = [
            item_words[n : n + size] for n in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in patterns:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(doc_words), sorted(hit_positions), sorted(matched_ids)


def run_matcher(texts, items, window_size):
    matcher = WindowMatcher(
        [*map(str, range(len(items)))], [*map(str.encode, items)], window_size
    )
    for result in matcher([*map(str.encode, texts)]).to_pylist():
        hit_positions = [
            n for span in result["hits"] for n in range(span["start"], span["stop"])
        ]
        yield result["n_words"], hit_positions, sorted(result["item_ids"])


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=5),
    st.lists(TEXT_STRATEGY, max_size=4),
    st.integers(1, 7),
)
def test_matcher_finds_all_occurrences(texts, items, window_size):
    assert list(run_matcher(texts, items, window_size)) == [
        brute_force_matches(t, items, window_size) for t in texts
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_combine = wu_manber._combine
    monkeypatch.setattr(
        wu_manber, "_combine", lambda *args: original_combine(*args) * 0
    )
    texts = ["a b c d e f", "x y z"]
    items = ["b c d", "c d x", "b c d e"]
    assert list(run_matcher(texts, items, 3)) == [
        brute_force_matches(text, items, 3) for text in texts
    ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 200], ids=["one shard", "several shards"]
)
def test_handles_edge_cases_in_documents_and_benchmark(spark, shard_bytes):
    first = " ".join(BENCHMARK_WORDS[:20])
    second = " ".join(BENCHMARK_WORDS[10:])
    items = [
        (9, first),
        (10, second),
        (9, first),
        (None, "Comes, TWICE"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        *EDGE_CASE_DOCS,
        (1, " ".join(BENCHMARK_WORDS)),
        (2, " ".join(BENCHMARK_WORDS[:12])),
        (3, f"{VERY_LONG_TEXT} {first}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "contamination", "further", "digest"
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )
    assert result_df.columns == docs_df.columns
    stats_df = result_df.select("doc_id", "contamination.*").drop("hits")
    assert values(stats_df, *stats_df.columns) == [
        (None, 5, 0, [], False),
        (1, 30, 30, ["10", "9"], True),
        (2, 12, 0, [], False),
        (3, 120_020, 20, ["9"], False),
        *[(doc_id, 0, 0, [], False) for doc_id in (901, 902, 903)],
        *[(904, 5, 2, [], True)] * 2,
        (905, 120_000, 0, [], False),
    ]


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    docs_df = make_documents_df(
        spark, [(size, f"needle {generate_text(size - 1, size)}") for size in (20, 21)]
    )
    cleaned_df = drop_contaminated(
        with_conflicting_columns(docs_df, "contamination"),
        make_benchmark_df(spark, [(1, "needle")]),
    )
    assert values(cleaned_df, "doc_id", "contamination") == [(21, "extra")]
    assert (
        "Exchange" not in get_physical_plan(cleaned_df)
        and get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_benchmark_or_documents_table(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
        ).count()
        == 7
    )
    assert drop_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
