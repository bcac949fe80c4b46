"""Tests for per-site time series jobs, using synthetic series that cover edge cases."""

from __future__ import annotations

import random
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from roadtally.operators.records import usable_records
from roadtally.plans.definitions import load_sql_definition
from roadtally.plans.registry import JOBS
from roadtally.quality.clocks import find_clock_faults
from roadtally.quality.gaps import complete_days_with_fills
from roadtally.quality.stuck import find_stuck_runs
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    SLOT_DURATION,
    Row,
    at,
    make_df,
    make_full_day,
    reading,
    make_series,
    table,
    values,
)

DAY = "2025-09-04"


def generate_irregular_series(rng: random.Random, station: int) -> list[Row]:
    """Generate two days of roughly hour-long constant runs with gaps, extra rows and timestamp jitter."""
    flows: list[int | None] = []
    while len(flows) < 576:
        flows += [rng.randrange(4)] * rng.choice([1, 5, 6, 11, 12, 13, 30])
        if station % 2 and rng.random() < 0.3:
            flows += [None] * rng.choice([1, 2, 3, 4, 12, 25])
    start = at(f"{DAY} 03:00") + timedelta(seconds=rng.choice([0, 0, 0, 150]))
    rows = make_series(start, flows[:576], station=station)
    for row in rng.sample(rows, station % 5):
        if station % 3 == 0:
            rows.append(row.copy())
        row["timestamp"] += timedelta(seconds=rng.choice([-1, 0, 1, 140]))
    return rows


@pytest.fixture(scope="module")
def ragged_data(awkward_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("ragged")
    rng = random.Random(11)
    shutil.copytree(awkward_data, data_dir, dirs_exist_ok=True)
    rows = [
        row for station in range(90) for row in generate_irregular_series(rng, station)
    ]
    pq.write_table(table(rows), data_dir / "station_readings.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "stuck_detector_runs",
        "outage_gaps",
        "fill_short_gaps",
        "peak_hour",
        "clock_fault_audit",
    ],
)
def test_job_matches_sql_definition_on_irregular_series(spark, ragged_data, job):
    expected = run_sql(ragged_data, load_sql_definition(job))
    assert expected.num_rows > 50
    assert_same_rows(JOBS[job](spark, ragged_data), expected)


def test_detects_one_hour_stuck_run_at_any_offset(spark):
    """Offset each station's run by one slot, starting two hours before the service date boundary."""
    rows, start = [], at(f"{DAY} 00:00")
    for station in range(12, 60):
        flows = [*range(100, 100 + station), *[7] * 12, 8, *[9] * 11, *range(24)]
        rows += make_series(start, flows, station=station)
    runs_df = find_stuck_runs(usable_records(make_df(spark, rows)))
    expected = [
        (station, start + station * SLOT_DURATION, 12) for station in range(12, 60)
    ]
    assert values(runs_df, "station", "run_start", "slots") == expected


def test_fills_short_gaps_and_preserves_complete_days(spark):
    day_rows = make_full_day(DAY)
    off_grid_row = day_rows[40] | {"timestamp": at(f"{DAY} 07:02")}
    cases = {
        "a: three missing": [
            *day_rows[:9],
            day_rows[9] | {"total_flow": 50.0},
            *day_rows[13:],
        ],
        "b: stray stands in": [*day_rows[:40], off_grid_row, *day_rows[41:]],
        "c: gap at the opening": [reading(f"{DAY} 02:50"), *day_rows[1:]],
        "four missing": day_rows[:10] + day_rows[14:],
        "nothing before the gap": day_rows[1:],
    }
    rows = [
        row | {"lane_type": case}
        for case, case_rows in cases.items()
        for row in case_rows
    ]
    days_df = complete_days_with_fills(usable_records(make_df(spark, rows)))
    assert values(days_df, "lane_type", "filled_slots", "count_day", "samples_day") == [
        ("a: three missing", 3, 2880 + 40 + 30 + 20 + 10, 285 * 20),
        ("b: stray stands in", 0, 2880, 288 * 20),
        ("c: gap at the opening", 1, 2880, 287 * 20),
    ]


def test_distinguishes_clock_offset_from_off_grid_readings(spark):
    rows = [
        *make_full_day(DAY, station=1),
        *make_series(f"{DAY} 03:00:09.5", [10] * 288, station=2),
        *make_full_day(DAY, station=3),
        reading(f"{DAY} 07:02", station=3),
    ]
    faults_df = find_clock_faults(usable_records(make_df(spark, rows)))
    columns = (
        "station",
        "offset_seconds",
        "strays",
        "is_complete",
        "is_complete_without_strays",
    )
    assert values(faults_df, *columns) == [
        (2, 9.5, 0, True, True),
        (3, 0, 1, False, True),
    ]
