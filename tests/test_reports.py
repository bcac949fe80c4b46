"""Tests for reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pytest

from roadtally.operators.averages import site_averages
from roadtally.operators.records import usable_records
from roadtally.quality.shifts import find_level_shifts
from roadtally.reports.composition import compute_lane_shares, with_truck_counts
from roadtally.reports.spread import compute_short_count_errors
from roadtally.reports.variants import average_of_weekday_averages
from tests.rows import (
    READING_FIELDS,
    make_df,
    holidays,
    make_kept_day,
    make_kept_days_df,
    on,
    reading,
    values,
)

MONDAY = on("2025-09-08")
NOON = "2025-09-08 12:00"


def make_daily_counts(counts, **site):
    return [
        make_kept_day(MONDAY + timedelta(i), count, **site)
        for i, count in enumerate(counts)
    ]


def test_level_shift_is_not_real_for_single_day_outlier_or_district_wide_change(spark):
    rows = [
        *make_daily_counts(
            [900, 910, 300, 890, 900, 600, 610, 590, 600], station=1, district=1
        ),
        *make_daily_counts(
            [39_610, 42_103, 17_612, 40_707, 40_608, 41_000, 40_100],
            station=2,
            district=2,
        ),
        *make_daily_counts([90, 90, 90, 60, 60], station=3, district=3),
    ]
    for station in (4, 5, 6):
        rows += make_daily_counts(
            [90 * station] * 3 + [60 * station] * 3, station=station
        )
    shifts_df = find_level_shifts(make_kept_days_df(spark, rows))
    assert values(shifts_df.filter("NOT is_real"), "station") == [2, 4, 5, 6]
    (real_shift,) = values(
        shifts_df.filter("is_real"), "days_before", "level_before", "level_after"
    )
    assert real_shift == pytest.approx((5, 900, 600), rel=1e-3)


def test_balanced_mean_weights_each_weekday_equally(spark):
    rows = [make_kept_day(MONDAY + timedelta(weeks=week), 100) for week in range(3)]
    days_df = make_kept_days_df(spark, [*rows, make_kept_day("2025-09-12", 200)])
    columns = ("days_of_week", "weighted_mean", "balanced_mean")
    assert values(average_of_weekday_averages(days_df), *columns) == [(2, 125, 150)]


def test_short_count_error_is_relative_to_remaining_days(spark):
    rows = [
        *make_daily_counts([100, 100, 100, 300]),
        *make_daily_counts([0] * 4, station=2),
    ]
    (row,) = compute_short_count_errors(
        make_kept_days_df(spark, rows), lengths=[2, 3]
    ).collect()
    assert (row.days_counted, row.trials, row.share_tolerated) == (2, 3, 0)
    assert row.mean_error == pytest.approx((0.5 + 0.5 + 1) / 3)


def test_zero_flow_lane_is_reflected_in_share_and_empty_records(spark):
    flows = [(10.0, 10, 0), (10.0, 5, 5), (0.0, 0, 0)]
    rows = [
        reading(NOON, total_flow=total, lane_1_flow=lane_1, lane_2_flow=lane_2)
        for total, lane_1, lane_2 in flows
    ]
    shares_df = compute_lane_shares(usable_records(make_df(spark, rows)))
    assert values(shares_df, "lane", "empty_records", "share") == [
        (1, 0, 0.75),
        (2, 1, 0.25),
    ]


def test_truck_counts_prefer_most_specific_weekday_share(spark):
    sites = [{}, {}, {"freeway": 5}, {"district": None}, {"district": 7}]
    days = [
        make_kept_day(MONDAY, 1000, station=i, **site) for i, site in enumerate(sites)
    ]
    weekend = "2025-09-08 02:55"
    holiday = "2025-11-11 12:00"
    truck_readings = [
        reading(NOON, station=0, truck_flow=1.0),
        *(
            reading(timestamp, station=i, truck_flow=0.2)
            for timestamp in (weekend, holiday)
            for i in (0, 1)
        ),
        reading(weekend, station=4, district=7, truck_flow=0.2),
        reading(NOON, station=1, truck_flow=None),
        reading(NOON, station=1, truck_flow=0.0, total_flow=0.0),
        reading(NOON, station=8, truck_flow=3.0),
        reading(NOON, station=9, truck_flow=5.0, freeway=99),
    ]
    truck_counts_df = with_truck_counts(
        site_averages(make_kept_days_df(spark, days)),
        usable_records(
            make_df(
                spark, truck_readings, READING_FIELDS | {"truck_flow": pa.float64()}
            )
        ),
        holidays(spark, "2025-11-11"),
    )
    assert values(truck_counts_df, "station", "share_source", "truck_count") == [
        (0, "site", 100),
        (1, "road", 200),
        (2, "district", 300),
        (3, None, None),
        (4, "site_other_days", 20),
    ]
