"""Tests for the trickiest rule in each report and audit, using hand-calculated expected rows."""

from __future__ import annotations

from datetime import timedelta

import pytest

from roadtally.operators.records import usable_records
from roadtally.operators.site_days import aggregate_site_days
from roadtally.quality import attributes, completeness, deliveries, gaps
from roadtally.reports import factors, network, spread, time_of_day, variants
from roadtally.reports.congestion import find_congestion_events
from roadtally.sources.literals import create_local_df
from tests.rows import (
    INVENTORY_FIELDS,
    SLOT_DURATION,
    DEFAULT_SITE,
    at,
    make_df,
    make_full_day,
    holidays,
    make_kept_day,
    make_kept_days_df,
    on,
    reading,
    make_series,
    values,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    f"2025-09-{day:02d}" for day in range(8, 13)
)


@pytest.fixture
def records(spark):
    return lambda rows: usable_records(make_df(spark, rows))


@pytest.fixture
def days(spark):
    """Return a builder of complete site-days from per-station daily counts starting on MONDAY."""

    def build(*station_counts):
        rows = [
            make_kept_day(on(MONDAY) + timedelta(day), count, station=station)
            for station, counts in enumerate(station_counts)
            for day, count in enumerate(counts)
        ]
        return make_kept_days_df(spark, rows)

    return build


def register(spark, *entries):
    defaults = {**DEFAULT_SITE, "valid_from": on("2025-01-01")}
    rows = [
        defaults | {"entry_id": entry_id} | entry
        for entry_id, entry in enumerate(entries)
    ]
    return make_df(spark, rows, INVENTORY_FIELDS)


def test_peak_hour_tie_resolves_to_earliest(records):
    flows = [0] * 50 + [10] * 11 + [40] + [0] * 100 + [40] + [10] * 11 + [0] * 114
    peaks = time_of_day.find_peak_hours(records(make_series(f"{MONDAY} 03:00", flows)))
    actual = values(peaks, "peak_start", "peak_flow", "k_factor", "peak_hour_factor")
    assert actual == [(at(f"{MONDAY} 07:10"), 150, 0.5, 12.5 / 40)]


def test_equal_remainders_favour_the_earlier_period(days):
    count_exprs = (f"1L AS count_{period}" for period in ("ea", "am", "md", "pm", "ev"))
    averages = days([0]).selectExpr(*DEFAULT_SITE, "7L AS count_day", *count_exprs)
    adjusted = values(
        factors.apportion_periods(averages), "time_period", "adjusted_count"
    )
    assert dict(adjusted) == {"EA": 2, "AM": 2, "MD": 1, "PM": 1, "EV": 1}


def test_second_sigma_clipping_round_removes_masked_outlier(days):
    clipped = spread.compute_sigma_clipped_averages(
        days([100] * 10 + [150, 1000], [70])
    )
    actual = values(
        clipped, "station", "rounds", "days_removed", "days_left", "count_day"
    )
    assert actual == [(0, 2, 2, 10, 100), (1, 0, 0, 1, 70)]


def test_outliers_exceed_five_mads_from_median_of_even_sized_sample(days):
    outliers = spread.find_outlier_days(
        days([90, 98, 99, 101, 102, 112, 98, 102], [5, 5, 6])
    )
    actual = values(outliers, "count_day", "median_count", "median_deviation", "score")
    assert actual == [(6, 5, 0, None), (112, 100, 2, 6)]


def test_band_spanning_3am_includes_both_ends_of_same_service_date(spark, records):
    schema = "band_id bigint, scheme string, band_name string, start_minute int, end_minute int"
    bands = create_local_df(
        spark, [(1, "s", "dawn", 170, 190), (2, "s", "late", 1435, 5)], schema
    )
    rows = [
        *make_series(f"{MONDAY} 03:00", [1, 2]),
        *make_series(f"{TUESDAY} 02:50", [4, 8, 16, 32]),
    ]
    rows += make_series(f"{WEDNESDAY} 23:50", [100, 200, 400, 800])
    averages = variants.averages_by_band(records(rows), bands)
    actual = values(averages, "band_name", "number_of_days", "average_count")
    assert actual == [("dawn", 1, 15), ("late", 1, 600)]


def test_dropped_record_is_attributed_to_first_failed_rule(spark):
    removed = {
        "no_timestamp": reading(None, station=None),
        "no_station": reading(f"{MONDAY} 12:00", station=None, samples=0),
        "no_samples": reading(f"{MONDAY} 12:01", samples=None, total_flow=None),
        "no_flow": reading("2025-11-08 12:00", total_flow=None),
        "outside_window": reading("2025-09-01 02:55"),
        "weekend": reading(f"{MONDAY} 02:55"),
        "holiday": reading(f"{WEDNESDAY} 02:55"),
        "incomplete_day": reading("2025-09-13 02:55"),
    }
    readings = make_df(spark, [*removed.values(), *make_full_day(MONDAY)])
    outcomes = completeness.attrition_by_district(
        readings, holidays(spark, "2025-09-07", TUESDAY)
    )
    assert dict(values(outcomes, "outcome", "records")) == dict.fromkeys(removed, 1) | {
        "kept": 288
    }


def test_attribute_history_splits_on_changes_but_not_on_missing_dates(spark):
    lengths = {MONDAY: 0.5, WEDNESDAY: 0.5, THURSDAY: 0.7, FRIDAY: 0.5}
    rows = [
        reading(f"{day} 12:00", station_length=length)
        for day, length in lengths.items()
    ]
    history = attributes.build_attribute_history(
        attributes.get_site_reporting_dates(make_df(spark, rows))
    )
    actual = values(history, "station_length", "days", "is_current")
    assert actual == [(0.5, 1, True), (0.5, 2, False), (0.7, 1, False)]


def test_inventory_is_compared_as_of_service_date(spark):
    same_day = {"valid_from": on(TUESDAY)}
    inventory = register(
        spark, same_day | {"freeway": 5}, same_day | {"lane_type": "ml"}
    )
    rows = [reading(f"{TUESDAY} 02:55"), *[reading(f"{TUESDAY} 03:00")] * 2]
    mismatches = attributes.find_inventory_mismatches(
        attributes.get_site_reporting_dates(make_df(spark, rows)), inventory
    )
    assert values(mismatches, "finding", "records", "first_service_date") == [
        ("lane_type", 2, on(TUESDAY)),
        ("unlisted", 1, on(MONDAY)),
    ]


def test_extra_reading_in_one_period_does_not_offset_gap_in_another(records):
    incomplete_day = [*make_full_day(MONDAY)[1:], reading(f"{MONDAY} 12:01")]
    site_days = aggregate_site_days(
        records([*incomplete_day, *make_full_day(TUESDAY, 20)])
    )
    dropped = completeness.explain_incomplete_days(site_days)
    actual = values(dropped, "missing_slots", "extra_slots", "failed_rules")
    assert actual == [(1, 1, "complete_ea,complete_md")]
    averages = variants.averages_of_complete_periods(site_days)
    assert values(averages, "days_ea", "count_ea", "days_am", "count_am") == [
        (1, 720, 2, 540)
    ]


def test_coverage_includes_stations_and_dates_without_data(spark, records):
    rows = [*make_full_day(MONDAY), reading(f"{TUESDAY} 12:00")]
    no_holidays = holidays(spark)
    inventory = register(spark, {"station": 2})
    coverage = completeness.coverage_by_station(
        make_df(spark, rows), no_holidays, inventory
    )
    actual = values(coverage, "station", "in_inventory", "days_with_data", "coverage")
    assert actual == [(1, False, 2, 1 / 45), (2, True, 0, 0)]
    dates = completeness.completeness_by_date(
        aggregate_site_days(records(rows)), no_holidays
    )
    assert values(dates, "complete_share") == [None] * 43 + [0, 1]


def test_duplicate_slot_excess_flow_is_sum_minus_max(records):
    rows = [
        *make_series(f"{MONDAY} 12:00", [5, 7, 9]),
        *make_series(f"{MONDAY} 12:00", [5, 8]) * 2,
    ]
    audit = deliveries.find_duplicate_slots(records(rows))
    actual = values(
        audit, "repeated_slots", "conflicting_slots", "extra_records", "excess_flow"
    )
    assert actual == [(2, 1, 4, 25)]


def test_lateness_counts_calendar_days(spark):
    midnight = {"delivered_at": at(f"{TUESDAY} 00:00")}
    rows = make_series(f"{MONDAY} 23:45", [1, 1, 1, 1], **midnight)
    lags = deliveries.lateness_by_district(make_df(spark, rows))
    assert values(lags, "lag_days", "records", "cumulative_share") == [
        (0, 1, 0.25),
        (1, 3, 1),
    ]


def test_interpolates_gaps_up_to_three_slots_and_reports_all_outages(records):
    records_df = records(
        make_series(f"{MONDAY} 02:45", [0, None, None, None, 8, *[None] * 4, 1])
    )
    assert values(gaps.interpolate_gaps(records_df), "filled_flow") == [2, 4, 6]
    assert values(gaps.find_outages(records_df), "gap_minutes", "missing_slots") == [
        (20, 3),
        (25, 4),
    ]


def test_day_contributes_to_every_matching_window(spark, days):
    schema = "analysis_period string, first_date date, last_date date, days_of_week array<string>"
    window_days = {
        "both": ["Monday", "Tuesday", "Wednesday"],
        "one": ["Tuesday"],
        "none": ["Sunday"],
    }
    windows = [
        (name, on(MONDAY), on(FRIDAY), day_names)
        for name, day_names in window_days.items()
    ]
    averages = variants.averages_by_window(
        days([10, 21, 999]),
        create_local_df(spark, windows, schema),
        holidays(spark, WEDNESDAY),
    )
    assert values(averages, "analysis_period", "count_day") == [
        ("both", 16),
        ("one", 21),
    ]


def test_percent_observed_threshold_is_inclusive(days):
    observed = days([75, 50]).selectExpr("*", "count_day AS average_percent_observed")
    actual = values(variants.averages_by_threshold(observed), "threshold", "count_day")
    assert actual == [(50, 63), (75, 75), (90, None), (100, None)]


def test_variability_uses_sample_stddev_and_sample_weighted_mean(spark):
    rows = [
        make_kept_day(MONDAY, 10, samples_day=3),
        make_kept_day(TUESDAY, 30, samples_day=1),
    ]
    daily_stats = spread.variability_by_period(make_kept_days_df(spark, rows)).filter(
        "time_period = 'DAY'"
    )
    (actual,) = values(daily_stats, "mean_count", "weighted_mean", "standard_error")
    assert actual == pytest.approx((20, 15, 10))


def test_factors_use_per_site_baselines(spark, days):
    site_days = days([100, 300], [1000])
    actual = values(
        factors.compute_expansion_factors(site_days), "day_of_week", "factor"
    )
    assert actual == [("Monday", 1200 / 1100), ("Tuesday", 200 / 300)]
    ratios = factors.compute_holiday_ratios(site_days, holidays(spark, MONDAY, MONDAY))
    assert values(ratios, "sites", "ratio") == [(1, 100 / 300)]


def test_computes_time_of_day_and_direction_shares(spark):
    rows = [
        make_kept_day(MONDAY, [30, 30, 0, 0, 0]),
        make_kept_day(MONDAY, [30, 10, 0, 0, 0], station=2),
    ]
    rows[1]["direction_of_travel"] = "S"
    site_days = make_kept_days_df(spark, rows)
    early_period = factors.compute_time_of_day_factors(site_days).filter(
        "time_period = 'EA'"
    )
    assert values(early_period, "share", "hourly_rate") == [(0.6, 10)]
    southbound = factors.compute_direction_factors(site_days).filter(
        "direction_of_travel = 'S' AND mean_count > 0"
    )
    actual = values(southbound, "time_period", "share", "is_peak")
    assert actual == [("AM", 0.25, False), ("EA", 0.5, True)]


def test_hourly_averages_are_weighted_by_hourly_samples(records):
    rows = [
        *make_full_day(MONDAY, 10, samples=30),
        *make_full_day(TUESDAY, 20, samples=10),
    ]
    hours = time_of_day.compute_hourly_averages(
        records([*rows, reading(f"{WEDNESDAY} 12:00")])
    )
    assert values(hours, "hour_of_day", "days", "average_count") == [
        (n, 2, 150) for n in range(24)
    ]


def test_duplicate_reading_does_not_complete_a_quarter_hour(records):
    rows = [
        *make_series(f"{MONDAY} 02:50", [1, 2, 4, 8, 16]),
        reading(f"{MONDAY} 02:50"),
    ]
    quarters = time_of_day.count_quarter_hours(records(rows))
    actual = values(quarters, "time_period", "flow", "is_complete")
    assert actual == [("EA", 28, True), ("EV", 13, False)]


def test_space_mean_speed_is_vehicle_miles_over_vehicle_hours(records):
    rows = [reading(f"{MONDAY} 12:00", avg_speed=speed) for speed in (20.0, 60.0, 0.0)]
    assert values(
        time_of_day.compute_space_mean_speeds(records(rows)), "speed"
    ) == pytest.approx([30])


def test_rollup_distinguishes_null_district_from_grand_total(spark):
    rows = [
        make_kept_day(MONDAY, 100),
        make_kept_day(TUESDAY, 300),
        make_kept_day(MONDAY, 40, district=None),
    ]
    totals = network.roll_up_vehicle_miles(make_kept_days_df(spark, rows)).filter(
        "depth < 2"
    )
    actual = values(totals, "depth", "district", "weekday_miles")
    assert actual == [(0, None, 120), (1, None, 20), (1, 4, 100)]


def test_top_sites_include_ties_at_cutoff_rank(days):
    averages = days([9], [7], [7], [5]).selectExpr("*", "1 AS number_of_weekdays")
    assert values(network.rank_busiest(averages, top=2), "count_rank") == [1, 2, 2]


def test_congestion_links_neighbours_in_same_slot_and_skips_non_reporting_stations(
    spark,
):
    postmiles = {7: 1.0, 5: 1.5, 3: 2.0, 9: 3.0}
    entries = [
        {"station": station, "postmile": mile} for station, mile in postmiles.items()
    ]
    speeds = {7: [30, 60, 60, 60, 60], 3: [34, 20, 25, 35, 60], 9: [60, 60, 30, 60, 10]}
    start = at(f"{MONDAY} 23:55")
    rows = [
        reading(
            start + n * SLOT_DURATION + timedelta(seconds=n),
            station=station,
            avg_speed=float(speed),
        )
        for station, station_speeds in speeds.items()
        for n, speed in enumerate(station_speeds)
    ]
    events = find_congestion_events(
        make_df(spark, rows * 2), register(spark, *entries), on(FRIDAY)
    )
    assert values(events, *events.columns[2:]) == [
        (3, start, at(f"{TUESDAY} 00:10"), 5, 3, 1, 3, 20),
        (9, at(f"{TUESDAY} 00:15"), at(f"{TUESDAY} 00:20"), 1, 1, 3, 3, 10),
    ]
