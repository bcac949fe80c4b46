"""Tests for the physical plan properties that determine job cost on a cluster."""

from __future__ import annotations

import re

import pytest

from roadtally.operators.records import usable_records
from roadtally.operators.site_days import site_day_aggregator
from roadtally.plans.registry import JOBS
from tests.rows import make_df, make_full_day

# Jobs that build a single lazy plan from the readings scan to the result.
SINGLE_PASS_JOBS = [
    "site_day_counts",
    "record_attrition",
    "daily_completeness",
    "outage_gaps",
    "fill_short_gaps",
    "gold_with_filled_gaps",
    "gold_without_repeats",
    "repeated_slot_audit",
    "stuck_detector_runs",
    "clock_fault_audit",
    "counts_by_study_window",
    "counts_by_period_band",
    "holiday_traffic_effect",
    "hourly_weekday_profile",
    "peak_hour",
    "lane_distribution",
    "clipped_site_averages",
    "busiest_sites",
    "approx_flow_percentiles",
    "approx_slot_coverage",
]


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(job: str) -> str:
        JOBS[job](spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS)
def test_readings_are_scanned_once_and_partially_aggregated_before_shuffle(
    plan_of, job
):
    plan = plan_of(job)
    plan_above_scan, _ = plan.split("station_readings.parquet")
    assert "partial_" in plan_above_scan.rpartition("Exchange ")[2]
    assert not re.search("Expand|Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_holidays_are_dropped_without_shuffling_records(plan_of):
    records_plan, holidays_plan = plan_of("study_weekday_records").split(
        "BroadcastExchange"
    )
    assert re.search("BroadcastHashJoin .* LeftAnti", records_plan)
    assert "Exchange" not in records_plan
    assert "HashAggregate(keys=[holiday_date" in holidays_plan


def test_scan_pushes_down_filters_and_prunes_columns(plan_of):
    (scan,) = re.findall("FileScan .*station_readings.*", plan_of("busiest_sites"))
    assert "GreaterThan(samples,0)" in scan and "GreaterThanOrEqual(timestamp," in scan
    assert not re.search("percent_observed|avg_speed|lane_1_flow|source_file", scan)


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("busiest_sites"))


def test_duplicates_aggregate_into_one_site_day_row(spark):
    day_df = make_df(spark, make_full_day("2025-09-04"))
    duplicated_df = day_df.selectExpr("*", "explode(sequence(1, 1000))").repartition(4)
    (row,) = site_day_aggregator().partial(usable_records(duplicated_df)).collect()
    assert row.count_am == 1000 * 360
