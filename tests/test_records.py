"""Tests for record validation, time period labels and the study calendar."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from roadtally.operators.calendar import distinct_dates, study_dates, parse_holidays
from roadtally.operators.records import with_labels, with_reject_reason
from roadtally.operators.site_days import study_records
from roadtally.sources.holidays import built_in_holiday_list, read_holiday_list
from roadtally.study import AUTUMN_2025
from tests.rows import HOLIDAY_FIELDS, at, make_df, holidays, on, reading, values


def test_reports_first_matching_reject_reason(spark):
    noon = "2025-09-04 12:00"
    cases = [
        (reading(None, station=None, samples=0), "no_timestamp"),
        (reading(noon, station=None, samples=0), "no_station"),
        (reading(noon, samples=None, total_flow=None), "no_samples"),
        (reading(noon, samples=0), "no_samples"),
        (reading(noon, samples=-1), "no_samples"),
        (reading(noon, total_flow=None), "no_flow"),
        (reading(noon, total_flow=-4.0, district=None, percent_observed=None), None),
        (reading("2025-09-04 12:01:07", total_flow=0.0), None),
    ]
    validated_rows = with_reject_reason(
        make_df(spark, [row for row, _ in cases])
    ).collect()
    assert [row.reject_reason for row in validated_rows] == [
        reason for _, reason in cases
    ]


def test_rejects_missing_required_columns(spark):
    with pytest.raises(ValueError, match="samples, total_flow"):
        with_reject_reason(make_df(spark, []).drop("total_flow", "samples"))


def test_rejects_timezone_aware_timestamps(spark):
    tz_aware_df = make_df(spark, []).withColumn(
        "timestamp", col("timestamp").cast("timestamp")
    )
    with pytest.raises(ValueError, match="timestamp_ntz"):
        with_reject_reason(tz_aware_df)


def test_time_periods_change_at_boundaries(spark):
    period_by_time = {
        "02:59:59.999999": "EV",
        "03:00": "EA",
        "05:59": "EA",
        "06:00": "AM",
        "08:59": "AM",
        "09:00": "MD",
        "15:29:59": "MD",
        "15:30": "PM",
        "18:59": "PM",
        "19:00": "EV",
    }
    labelled_df = with_labels(
        make_df(spark, [reading(f"2025-09-04 {time}") for time in period_by_time])
    )
    assert [row.time_period for row in labelled_df.collect()] == list(
        period_by_time.values()
    )


@pytest.mark.parametrize(
    ("timestamp", "labels"),
    [
        ("2025-09-06 01:00", (on("2025-09-05"), 2025, "September", "Friday", 60)),
        ("2025-10-01 02:55", (on("2025-09-30"), 2025, "September", "Tuesday", 175)),
        ("2026-01-01 00:00", (on("2025-12-31"), 2025, "December", "Wednesday", 0)),
        ("2025-03-09 02:30", (on("2025-03-08"), 2025, "March", "Saturday", 150)),
        ("2025-11-02 03:00", (on("2025-11-02"), 2025, "November", "Sunday", 180)),
        ("1969-12-31 02:59:59", (on("1969-12-30"), 1969, "December", "Tuesday", 179)),
    ],
)
def test_labels_use_service_date_from_wall_clock_time(spark, timestamp, labels):
    labelled_df = with_labels(make_df(spark, [reading(timestamp), reading(None)]))
    columns = ("service_date", "year", "month", "day_of_week", "minute_of_day")
    assert values(labelled_df, *columns) == [labels]


def test_study_records_are_filtered_by_service_date(spark):
    included = [
        "2025-09-02 02:55",
        "2025-09-03 03:00",
        "2025-09-06 01:00",
        "2025-11-01 02:55",
    ]
    excluded = {
        "2025-09-01 01:00": "31 August",
        "2025-09-03 02:55": "the night after a holiday",
        "2025-09-06 03:00": "Saturday",
        "2025-09-08 01:00": "Sunday night",
        "2025-11-03 12:00": "November",
    }
    readings_df = make_df(spark, map(reading, [*included, *excluded]))
    records_df = study_records(readings_df, holidays(spark, "2025-09-02", "2025-09-02"))
    assert values(records_df, "timestamp") == list(map(at, included))


def test_built_in_holidays_leave_41_study_dates(spark):
    holidays_df = parse_holidays(built_in_holiday_list(spark))
    assert holidays_df.count() == 42
    assert len(distinct_dates(holidays_df, "holiday_date")) == 41
    assert len(distinct_dates(study_dates(holidays_df, AUTUMN_2025))) == 41


@pytest.mark.parametrize(
    "entry",
    [
        ("2025-02-30", "Made-up Day", "Actual"),
        ("1 May 2025", "Made-up Day", "Actual"),
        (None, "Made-up Day", "Actual"),
        ("2025-05-01", None, "Actual"),
        ("2025-05-01", "Made-up Day", None),
    ],
)
def test_invalid_holiday_entries_raise_error(spark, entry):
    holidays_df = make_df(spark, [dict(zip(HOLIDAY_FIELDS, entry))], HOLIDAY_FIELDS)
    with pytest.raises(SparkRuntimeException, match="no valid holiday_"):
        parse_holidays(holidays_df).collect()


def test_reads_holiday_list_from_csv(spark, tmp_path):
    path = tmp_path / "holidays.csv"
    lines = (",".join(HOLIDAY_FIELDS), '2025-09-01,"Día, ""inventado""",Actual')
    path.write_text("\n".join(lines), "utf-8")
    holidays_df = parse_holidays(read_holiday_list(spark, str(path)))
    assert values(holidays_df, *holidays_df.columns) == [
        (on("2025-09-01"), 'Día, "inventado"', "Actual")
    ]
