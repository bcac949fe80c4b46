"""Tests for site-day aggregation, completeness checks and weighted averages."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import time, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import rand

from roadtally.functions.weighting import weighted_count
from roadtally.operators.averages import build_gold
from roadtally.operators.expectations import Expectations
from roadtally.operators.records import usable_records
from roadtally.operators.site_days import (
    aggregate_site_days,
    get_valid_site_days,
    build_silver,
)
from roadtally.operators.tally import SlotAggregator
from roadtally.study import STANDARD_DAY, ServiceDay, SlotSpan, Study
from tests.compare import assert_same_rows
from tests.rows import (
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

THURSDAY, FRIDAY = "2025-09-04", "2025-09-05"


def update_rows_at(rows, indices, **overrides):
    return [row | overrides if i in indices else row for i, row in enumerate(rows)]


def build_silver_df(spark, rows):
    return build_silver(get_valid_site_days(make_df(spark, rows), holidays(spark)))


def test_silver_keeps_only_days_with_expected_timestamp_counts(spark):
    full_day = make_full_day(THURSDAY)
    valid_cases = {
        "whole": full_day,
        "repeat": [*full_day, full_day[5]],
        "null attribute": update_rows_at(full_day, range(288), freeway=None),
        "clock off all day": make_series(f"{THURSDAY} 03:00:09", [10] * 288),
        "stray in the same period": update_rows_at(
            full_day, [40], timestamp=at(f"{THURSDAY} 07:02")
        ),
        "unusable stray": [*full_day, reading(f"{THURSDAY} 07:02", samples=0)],
    }
    invalid_cases = {
        "slot missing": full_day[1:],
        "no samples once": update_rows_at(full_day, [7], samples=0),
        "no flow once": update_rows_at(full_day, [7], total_flow=None),
        "stray": [*full_day, reading(f"{THURSDAY} 07:00:00.000001")],
        "stray in another period": update_rows_at(
            full_day, [0], timestamp=at(f"{THURSDAY} 07:02")
        ),
        "length changes at noon": update_rows_at(
            full_day, range(108, 288), station_length=0.6
        ),
    }
    rows = [
        row | {"lane_type": case}
        for case, case_rows in (valid_cases | invalid_cases).items()
        for row in case_rows
    ]
    assert values(build_silver_df(spark, rows), "lane_type") == sorted(valid_cases)


def test_duplicate_increases_sums_but_not_distinct_timestamp_count(spark):
    full_day = update_rows_at(
        make_full_day(THURSDAY), range(100), percent_observed=None
    )
    (row,) = build_silver_df(
        spark, [*full_day, full_day[0] | {"percent_observed": 10.0}]
    ).collect()
    assert (row.count_day, row.count_ea, row.count_am) == (2890, 370, 360)
    assert (row.samples_day, row.samples_ea) == (5780, 740)
    assert (row.periods_day, row.periods_ea) == (288, 36)
    assert row.average_percent_observed == pytest.approx((188 * 100 + 10) / 189)
    assert row.minimum_percent_observed == 10
    assert row.first_timestamp == at(f"{THURSDAY} 03:00")
    assert row.last_timestamp == at(f"{FRIDAY} 02:55")


def test_station_attribute_change_between_days_produces_separate_averages(spark):
    rows = [*make_full_day(THURSDAY), *make_full_day(FRIDAY, 20, station_length=0.6)]
    gold_df = build_gold(build_silver_df(spark, rows))
    assert values(gold_df, "station_length", "count_day") == [(0.5, 2880), (0.6, 5760)]


def test_each_period_is_weighted_by_its_own_samples(spark):
    high_sample_morning = update_rows_at(
        make_full_day(FRIDAY, 20), range(36), samples=60
    )
    (row,) = build_gold(
        build_silver_df(spark, [*make_full_day(THURSDAY), *high_sample_morning])
    ).collect()
    assert (row.count_ea, row.count_am) == (630, 540)
    assert row.count_day == 4480
    assert (
        row.count_ea + row.count_am + row.count_md + row.count_pm + row.count_ev == 4410
    )
    assert (row.year, row.analysis_period) == (2025, "September-October 2025")
    assert (row.number_of_weekdays, row.first_service_date) == (2, on(THURSDAY))


def test_weighted_count_rounds_halves_away_from_zero_and_skips_invalid_days(spark):
    cases = {
        "half": ([(2, 1, 288), (3, 1, 288)], 3),
        "negative half": ([(-2, 1, 288), (-3, 1, 288)], -3),
        "weights": ([(10, 1, 288), (20, 3, 288)], 18),
        "skips": (
            [(10, 1, 288), (99, 5, 287), (99, 0, 288), (99, None, 288), (None, 5, 288)],
            10,
        ),
        "nothing valid": ([(99, 0, 288)], None),
    }
    site_days = [
        make_kept_day(
            THURSDAY,
            0,
            lane_type=case,
            count_day=count,
            samples_day=samples,
            periods_day=periods,
        )
        for case, (inputs, _) in cases.items()
        for count, samples, periods in inputs
    ]
    weighted_avg = weighted_count(STANDARD_DAY.whole)
    result_df = (
        make_kept_days_df(spark, site_days).groupBy("lane_type").agg(weighted_avg)
    )
    assert dict(result_df.collect()) == {
        case: expected for case, (_, expected) in cases.items()
    }


def test_supports_custom_study_and_service_day_periods(spark):
    service_day = ServiceDay(
        (("LIGHT", time(6)), ("DARK", time(20, 30))), slot_minutes=30
    )
    study = Study(
        "Sundays", on("2024-01-01"), on("2024-01-31"), ("Sunday",), service_day
    )
    rows = [
        reading(at("2024-01-06 06:00") + timedelta(minutes=30 * i))
        for i in range(3 * 48)
    ]
    valid_df = get_valid_site_days(make_df(spark, rows), holidays(spark), study)
    gold_df = build_gold(build_silver(valid_df, service_day), study)
    columns = (
        "analysis_period",
        "count_day",
        "count_light",
        "count_dark",
        "last_service_date",
    )
    assert values(gold_df, *columns) == [("Sundays", 480, 290, 190, on("2024-01-07"))]


def test_slot_aggregator_matches_python_reference_and_merges_partial_aggregates(spark):
    rng = random.Random(3)
    spans = [
        SlotSpan("low", range(63, 65)),
        SlotSpan("wide", range(10, 200)),
        SlotSpan("end", range(255, 288)),
    ]
    rows, expected = [], defaultdict(list)
    for _ in range(4000):
        station, slot, flow = (
            rng.randrange(3),
            rng.randrange(288),
            float(rng.randint(-5, 50)),
        )
        offset = timedelta(microseconds=rng.choice([0, 0, 0, 1, 299_999_999]))
        timestamp = at(f"{THURSDAY} 03:00") + slot * timedelta(minutes=5) + offset
        rows.append(reading(timestamp, station=station, total_flow=flow))
        for span in spans:
            if slot in span.slots:
                expected[station, span].append((timestamp, flow))
    aggregator = SlotAggregator(["station"], spans)
    records_df = usable_records(make_df(spark, rows))
    for row in aggregator.of(records_df).collect():
        for span in spans:
            span_records = expected[row.station, span]
            assert row[span.periods] == len(
                {timestamp for timestamp, _ in span_records}
            )
            assert row[span.count] == sum(flow for _, flow in span_records)
            assert row[span.samples] == 20 * len(span_records)
    partials = [
        aggregator.partial(records_df.filter(predicate))
        for predicate in ("total_flow < 9", "total_flow >= 9")
    ]
    assert_same_rows(
        aggregator.total(aggregator.merge(partials[0].union(partials[1]))),
        aggregator.of(records_df),
    )


def test_aggregation_is_independent_of_row_order_and_partitioning(spark):
    readings_df = make_df(
        spark, [*make_full_day(THURSDAY), *make_full_day(FRIDAY)[:100] * 2]
    )
    shuffled_df = readings_df.orderBy(rand(1)).repartition(7)
    assert_same_rows(
        *(aggregate_site_days(usable_records(df)) for df in (readings_df, shuffled_df))
    )


def test_expectations_drop_and_count_failing_rows_and_treat_null_as_failure(spark):
    expectations = Expectations(
        {"has_samples": "samples > 0", "has_flow": "total_flow > 0"}
    )
    overrides = [{}, {"samples": 0}, {"samples": None, "total_flow": 0.0}]
    df = make_df(spark, [reading(None, **fields) for fields in overrides])
    observation = Observation()
    assert expectations.enforce(df, observation).count() == 1
    report_df = expectations.report(spark, observation.get)
    assert values(report_df, *report_df.columns) == [
        ("has_flow", 2, 1, 2),
        ("has_samples", 1, 2, 2),
    ]
    failed_rules_df = df.select(expectations.failed_rules().alias("failed"))
    assert values(failed_rules_df, "failed") == [
        "",
        "has_samples",
        "has_samples,has_flow",
    ]
