"""Tests for streaming tables: late records, restarts and replayed batches."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadtally import datasets
from roadtally.current import CurrentReadings
from roadtally.silver import SilverLayer
from roadtally.sources.tables import RevisionLog, StoredTable
from roadtally.streaming.counts import follow_rolling_flow, follow_silver
from roadtally.streaming.resends import follow_distinct_readings
from roadtally.streaming.runner import read_file_stream, await_query
from roadtally.streaming.stations import (
    follow_sessions,
    follow_station_status,
    build_partial_sessions,
    find_mergeable_sessions,
)
from tests.compare import assert_same_rows
from tests.rows import (
    Row,
    at,
    deliver,
    make_df,
    make_full_day,
    holidays,
    reading,
    make_series,
    values,
)

DAY = "2025-09-04"


@pytest.fixture(params=[False, True], ids=["clean stop", "stop before the commit"])
def arrive(request, spark, tmp_path: Path, monkeypatch):
    """Write an input file and run the query from its checkpoint until all input is processed.

    The second variant first fails every batch right after a table commit, forcing a replay.
    """
    schema = make_df(spark, []).schema
    original_add = RevisionLog.add

    def commit_then_fail(*args, **kwargs):
        original_add(*args, **kwargs)
        raise InterruptedError

    def run(
        start_query: Callable[[DataFrame], StreamingQuery], rows: list[Row]
    ) -> None:
        stream = read_file_stream(
            spark, str(deliver(tmp_path / "raw", rows).parent), schema
        )
        if request.param:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(RevisionLog, "add", commit_then_fail)
                await_query(start_query(stream))
        await_query(start_query(stream))

    return run


def test_stream_inserts_updates_and_deletes_silver_site_day(spark, root, arrive):
    silver, (first_row, *other_rows) = SilverLayer(root), make_full_day(DAY)
    steps = [
        (other_rows, []),
        ([first_row], [2880]),
        ([first_row], [2890]),
        ([reading(f"{DAY} 09:01")], []),
    ]
    for rows, expected_counts in steps:
        arrive(lambda stream: follow_silver(stream, silver, holidays(spark)), rows)
        assert values(silver.table.read(), "count_day") == expected_counts


def test_drops_duplicates_and_keeps_corrections(root, arrive):
    table = StoredTable(root, datasets.DISTINCT_READINGS)
    original = reading(f"{DAY} 12:00", freeway=None)
    duplicate = original | {"source_file": "again", "avg_speed": 1.0}
    batches = [
        [
            original,
            original,
            reading(None),
            reading("2025-10-30 12:00", total_flow=12.0),
        ],
        [duplicate, original | {"total_flow": 11.0}],
        [duplicate],
    ]
    for rows in batches:
        arrive(lambda stream: follow_distinct_readings(stream, table), rows)
    assert values(table.read(), "total_flow") == [10, 11, 12]


def test_late_record_updates_its_four_sliding_windows(root, arrive):
    table = StoredTable(root, datasets.ROLLING_FLOW)
    first_batch = [
        reading(f"{DAY} 00:10", freeway=None),
        reading("2025-10-30 12:00", lane_type="OR"),
    ]
    for rows in (first_batch, [reading(f"{DAY} 00:15", freeway=None, total_flow=20.0)]):
        arrive(lambda stream: follow_rolling_flow(stream, table), rows)
    assert values(table.read(), "window_start", "records", "hourly_rate") == [
        (at("2025-09-03 23:15"), 1, 120),
        (at("2025-09-03 23:30"), 2, 180),
        (at("2025-09-03 23:45"), 2, 180),
        (at(f"{DAY} 00:00"), 2, 180),
        (at(f"{DAY} 00:15"), 1, 240),
    ]


def test_late_record_merges_two_sessions(root, arrive):
    table = StoredTable(root, datasets.REPORTING_SESSIONS)
    multi_day_rows = make_series(f"{DAY} 00:40", [1] * 1000)
    rows_with_gaps = [
        reading("2025-09-03 23:09:59"),
        reading("2025-09-03 23:40"),
        *multi_day_rows,
    ]
    arrive(lambda stream: follow_sessions(stream, table), rows_with_gaps)
    assert values(table.read(), "records") == [1, 1, 1000]
    arrive(lambda stream: follow_sessions(stream, table), [reading(f"{DAY} 00:10")])
    assert values(table.read(), "session_start", "session_end", "records") == [
        (at("2025-09-03 23:09:59"), at("2025-09-03 23:09:59"), 1),
        (at("2025-09-03 23:40"), multi_day_rows[-1]["timestamp"], 1002),
    ]


def test_late_record_matches_only_same_station_sessions_within_gap(spark):
    times = ("10:59", "11:30", "12:30", "13:01")
    existing_rows = [
        reading(f"{DAY} {time}", station=station)
        for station in (1, 2)
        for time in times
    ]
    late_df = build_partial_sessions(make_df(spark, [reading(f"{DAY} 12:00")]))
    mergeable_df = find_mergeable_sessions(
        build_partial_sessions(make_df(spark, existing_rows)), late_df, 30
    )
    actual = values(mergeable_df, "station", "session_start")
    assert actual == [(1, at(f"{DAY} 11:30")), (1, at(f"{DAY} 12:30"))]


def test_inactive_station_is_marked_silent_as_event_time_advances(root, arrive):
    table = StoredTable(root, datasets.STATION_STATUS)
    first_batch = [reading(f"{DAY} 12:00", station=station) for station in (1, 2, 3)]
    arrive(lambda stream: follow_station_status(stream, table), first_batch)
    assert values(table.read(), "status") == ["ok"] * 3
    second_batch = [
        reading(f"{DAY} 13:05", station=2, samples=0),
        reading(f"{DAY} 12:05", station=3),
    ]
    arrive(lambda stream: follow_station_status(stream, table), second_batch)
    assert values(table.read(), "station", "records", "status") == [
        (1, 1, "silent"),
        (2, 2, "unusable"),
        (3, 2, "ok"),
    ]


def test_upsert_is_order_independent_and_idempotent(spark, root):
    noon = f"{DAY} 12:00"
    late_delivery = {"delivered_at": at("2025-11-15")}
    batches = {
        "first": [reading(noon), reading(f"{DAY} 12:01"), reading(None)],
        "late": [
            reading(noon, samples=None, total_flow=99.0, **late_delivery),
            reading(
                noon, samples=0, total_flow=None, percent_observed=5.0, **late_delivery
            ),
            reading(
                noon, samples=0, total_flow=None, percent_observed=None, **late_delivery
            ),
        ],
    }
    result_dfs = []
    for order in (["first", "late"], ["late", "first", "late", "first"]):
        current = CurrentReadings(root / "-".join(order))
        for name in order:
            current.merge(make_df(spark, batches[name]))
        assert current.quarantine.read().count() == 1
        result_dfs.append(current.read())
    assert_same_rows(*result_dfs)
    columns = ("samples", "total_flow", "percent_observed")
    assert values(result_dfs[0], *columns) == [(0, None, 5), (20, 10, 100)]
