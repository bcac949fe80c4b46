"""Tests that merging readings in batches returns the same rows when any size limit is exceeded."""

from __future__ import annotations

import pyarrow as pa
import pytest

from roadtally.current import CurrentReadings
from roadtally.operators.portions import batch_dates, split_duplicate_candidates
from roadtally.operators.records import with_slots
from roadtally.sources.folders import ScratchSpace
from tests.compare import assert_same_rows
from tests.rows import READING_FIELDS, at, make_df, make_full_day, on, reading, values

DAY, NEXT_DAY = "2025-09-04", "2025-09-05"


def make_correction(row, flow, delivered_at="2025-11-15"):
    return row | {"total_flow": float(flow), "delivered_at": at(delivered_at)}


def test_only_slot_ranges_with_duplicates_are_candidates(spark):
    day_rows = make_full_day(DAY, station_length=0.0)
    off_grid_row = reading(f"{DAY} 12:01")
    rows = [
        *day_rows,
        day_rows[70] | {"station_length": -0.0},
        off_grid_row,
        off_grid_row,
        reading(f"{DAY} 12:02"),
    ]
    with ScratchSpace(spark) as scratch:
        candidates_df, unique_df = split_duplicate_candidates(
            with_slots(make_df(spark, rows)), scratch
        )
        assert (candidates_df.count(), unique_df.count()) == (64 + 1 + 2, 288 - 64 + 1)


def test_candidates_are_partitioned_when_broadcast_limit_is_exceeded(spark):
    rows = [
        *make_full_day(DAY) * 2,
        *make_full_day(DAY, station=2) * 2,
        reading(f"{NEXT_DAY} 12:00"),
    ]
    records_df = with_slots(make_df(spark, rows))
    with ScratchSpace(spark) as scratch:
        candidates_df, unique_df = split_duplicate_candidates(
            records_df, scratch, most_stretches=1, rows_per_portion=288
        )
        assert unique_df.isEmpty()
        assert_same_rows(candidates_df.drop("portion"), records_df)
        key_partitions = candidates_df.selectExpr(
            "station", "timestamp", "spark_partition_id() AS task"
        ).collect()
    assert {row.task for row in key_partitions} == set(range(5))
    assert len(set(key_partitions)) == 2 * 288 + 1


def test_duplicates_exceeding_partition_size_are_deduplicated_first(spark):
    records_df = with_slots(make_df(spark, [reading(f"{DAY} 12:00")] * 20))
    with ScratchSpace(spark) as scratch:
        candidates_df, _ = split_duplicate_candidates(
            records_df, scratch, rows_per_portion=10
        )
        assert candidates_df.count() == 1


def test_date_batches_cover_all_dates_and_split_at_row_limit():
    row_counts = {
        on(f"2025-09-0{day}"): count
        for day, count in enumerate([4, 6, 1, 30, 2], start=1)
    }
    assert [[day.day for day in batch] for batch in batch_dates(row_counts, 10)] == [
        [1, 2],
        [3],
        [4],
        [5],
    ]


def test_interrupted_compaction_of_corrections_completes_on_retry(
    spark, root, monkeypatch
):
    monkeypatch.setattr("roadtally.current.BROADCAST_ROWS", 2)
    current = CurrentReadings(root, most_corrections=2)
    rows = [*make_full_day(DAY), *make_full_day(NEXT_DAY)]
    current.merge(make_df(spark, rows))
    current.merge(
        make_df(spark, [make_correction(rows[0], 11), make_correction(rows[-1], 12)])
    )
    assert values(current.corrections.read(), "total_flow") == [11, 12]
    newer = make_correction(rows[0], 13, "2025-11-16")
    older = make_correction(rows[1], 99, "2025-09-01")
    late_df = make_df(spark, [newer, older, reading(f"{DAY} 12:01", total_flow=14.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(current.corrections, "replace", lambda *_: 1 / 0)
        current.merge(late_df)
    current.merge(late_df)
    assert current.corrections.read().isEmpty()
    assert values(current.read(), "total_flow") == [10] * 574 + [12, 13, 14]


def test_correction_matches_key_with_different_numeric_type(spark, root):
    current = CurrentReadings(root, most_corrections=0)
    row = reading(f"{DAY} 12:00")
    current.merge(make_df(spark, [row]))
    current.merge(
        make_df(
            spark, [make_correction(row, 11)], READING_FIELDS | {"station": pa.int32()}
        )
    )
    assert values(current.read(), "total_flow") == [11]
