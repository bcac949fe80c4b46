"""Tests for line deduplication and the levelled runs of the line index."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from roadtally.llm.line_dedup import drop_repeated_lines, hash_lines
from roadtally.llm.line_index import BUCKET_LINES, LineIndex
from roadtally.sources.folders import HadoopPath
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import values

FOOTER = "Subscribe to our newsletter"


def brute_force_deduplicate(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_lines = [(n, (text or "").split("\n")) for n, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 4])
def test_line_deduplication_matches_brute_force(spark, batches):
    rng = random.Random(0)
    line_pool = [f"a line that some share, number {n}" for n in range(60)]
    line_pool += [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        f"\xa0{FOOTER}",
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7)))) for n in range(50)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, FOOTER),
        (7, f"same id\n{FOOTER}"),
        (60, f"x\n{FOOTER}\n" * 30_000),
    ]
    rows += [(61, f"{FOOTER}\n{FOOTER}")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "line", "lines", "lost", "batch", "n_lines"
    )
    cleaned_df = drop_repeated_lines(docs_df, batches=batches)
    actual = values(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")
    assert sorted(actual, key=repr) == sorted(brute_force_deduplicate(rows), key=repr)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and not spark.catalog.listTables(pattern="line_run_*")


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_runs_are_compacted_by_level_and_merged_without_shuffle(
    spark, root, monkeypatch
):
    original_write = LineIndex._write
    plans = []
    run_snapshots = []

    def spy_write(index, owners_df, *args, **kwargs):
        plans.append(get_physical_plan(owners_df))
        return original_write(index, owners_df, *args, **kwargs)

    monkeypatch.setattr(LineIndex, "_write", spy_write)
    for doc_id in range(4):
        index = LineIndex(root, buckets=2, fanout=2)
        index.add(
            hash_lines(
                make_documents_df(spark, [(doc_id, f"{FOOTER}\n{FOOTER} {doc_id}")])
            )
        )
        run_snapshots.append([(run.level, run.batches) for run in index.runs])
    assert run_snapshots == [[(0, 1)], [(1, 2)], [(1, 2), (0, 1)], [(2, 4)]]
    assert values(index.repeats(), "doc_id", "line") == [(1, 0), (2, 0), (3, 0)]
    batch_plan, runs_plan = plans[-2].split("LocalTableScan")
    assert batch_plan.count("SortMergeJoin") == 2
    assert "Exchange" not in runs_plan and "Sort " not in runs_plan


def test_bucket_count_scales_with_expected_lines_and_persists_on_reopen(spark, root):
    batch_df = hash_lines(
        make_documents_df(spark, [(n, f"{FOOTER} {n}") for n in range(200)])
    )
    LineIndex(root, expected_lines=7 * BUCKET_LINES).add(
        batch_df.filter("doc_id < 100")
    )
    reopened = LineIndex(root)
    reopened.add(batch_df)
    assert [len((root / run.name).names("part-*")) for run in reopened.runs] == [7, 7]


def test_failed_batch_can_be_retried(spark, root, monkeypatch):
    batch_df = hash_lines(make_documents_df(spark, [(1, FOOTER), (2, FOOTER)]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "create_json", lambda *_: 1 / 0)
        LineIndex(root).add(batch_df)
    LineIndex(root).add(batch_df)
    assert values(LineIndex(root).repeats(), "doc_id") == [1]
