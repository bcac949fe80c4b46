"""Reports on data excluded from silver, by site-day, district, station and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, when

from roadtally.columns import SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.validity import reject_reason
from roadtally.operators import calendar
from roadtally.operators.records import with_slots
from roadtally.operators.site_days import (
    aggregate_site_days,
    is_complete,
    silver_expectations,
    study_records,
)
from roadtally.operators.tally import RECORD_COUNT, Measure, SlotAggregator
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study


def explain_incomplete_days(
    site_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Return incomplete site-days with their failed rules and missing and extra slot counts."""
    shortfalls = [f"{len(period.slots)} - {period.periods}" for period in day.periods]
    return site_days.filter(f"NOT ({is_complete(day)})").select(
        *SITE_DAY_COLUMNS,
        *(span.periods for span in day.spans),
        "count_day",
        *alias_columns(
            missing_slots=" + ".join(
                f"greatest({shortfall}, 0)" for shortfall in shortfalls
            ),
            extra_slots=" + ".join(
                f"greatest(-({shortfall}), 0)" for shortfall in shortfalls
            ),
            failed_rules=silver_expectations(day).failed_rules(),
        ),
    )


def attrition_by_district(
    readings: DataFrame, holidays: DataFrame, study: Study = AUTUMN_2025
) -> DataFrame:
    """Count all raw rows in one pass, by district and the first rule that excludes them, if any.

    Rows excluded by an earlier rule have their site and time keys set to null, so they aggregate
    to one row per district and rule. Only the remaining rows are aggregated by site-day for the
    final completeness check.
    """
    placeholder = f"TIMESTAMP_NTZ '{study.opens_at}'"
    validated = readings.withColumn("rejected", reject_reason())
    slotted = with_slots(
        validated.withColumn("timestamp", expr(f"coalesce(timestamp, {placeholder})")),
        study.day,
    )
    with_holidays = slotted.join(
        calendar.holiday_dates(holidays, study),
        expr("service_date = holiday_date"),
        "left",
    )
    calendar_exclusion = (
        when(~calendar.in_study_window(study), "outside_window")
        .when(~calendar.on_study_weekday(study), "weekend")
        .when(expr("holiday_date IS NOT NULL"), "holiday")
    )
    detail_columns = [
        name for name in (*SITE_DAY_COLUMNS, "slot_offset") if name != "district"
    ]
    classified = with_holidays.withColumn(
        "removed", coalesce("rejected", calendar_exclusion)
    ).selectExpr(
        "removed",
        "district",
        "slot",
        "samples",
        "total_flow",
        *(f"if(removed IS NULL, {name}, NULL) AS {name}" for name in detail_columns),
    )
    extra_measures = (RECORD_COUNT, Measure("flow", "sum", "total_flow"))
    aggregated = SlotAggregator(
        ("removed", *SITE_DAY_COLUMNS), study.day.periods, extra_measures
    ).of(classified)
    outcome = (
        f"coalesce(removed, if({is_complete(study.day)}, 'kept', 'incomplete_day'))"
    )
    outcome_totals = aggregated.groupBy(
        "district", *alias_columns(outcome=outcome)
    ).agg(*alias_columns(records="sum(records)", flow="coalesce(sum(flow), 0)"))
    return outcome_totals.selectExpr(
        "*", f"records / sum(records) {over(['district'])} AS share"
    )


def coverage_by_station(
    readings: DataFrame,
    holidays: DataFrame,
    inventory: DataFrame,
    study: Study = AUTUMN_2025,
) -> DataFrame:
    """Compute the share of complete study days for each station in the readings or inventory."""
    site_days = aggregate_site_days(study_records(readings, holidays, study), study.day)
    station_days = site_days.groupBy("station", "service_date").agg(
        *alias_columns(complete=f"bool_or({is_complete(study.day)})")
    )
    combined = station_days.unionByName(
        readings.selectExpr("station", "true AS reported"), allowMissingColumns=True
    ).unionByName(
        inventory.selectExpr("station", "true AS listed"), allowMissingColumns=True
    )
    stations = (
        combined.filter("station IS NOT NULL")
        .groupBy("station")
        .agg(
            *alias_columns(
                in_readings="count(reported) > 0",
                in_inventory="count(listed) > 0",
                days_with_data="count(service_date)",
                complete_days="count_if(complete)",
            )
        )
    )
    study_day_count = calendar.study_dates(holidays, study).agg(count("*")).scalar()
    return stations.withColumn("study_days", study_day_count).selectExpr(
        "station",
        "in_readings",
        "in_inventory",
        "study_days",
        "days_with_data",
        "complete_days",
        "try_divide(complete_days, study_days) AS coverage",
    )


def completeness_by_date(
    site_days: DataFrame, holidays: DataFrame, study: Study = AUTUMN_2025
) -> DataFrame:
    """Count reporting and complete sites per study date and district, zero-filling missing dates.

    ``site_days`` covers all dates, so districts with no data during the study are still included.
    Counts are looked up in a per-district map with one entry per date.
    """
    site_counts = (
        f"struct(count(*) AS reporting, count_if({is_complete(study.day)}) AS complete)"
    )
    districts = (
        site_days.groupBy("district", "service_date")
        .agg(*alias_columns(sites=site_counts))
        .groupBy("district")
        .agg(
            *alias_columns(
                by_date="map_from_entries(collect_list(struct(service_date, sites)))"
            )
        )
    )
    return calendar.cross_join_study_dates(districts, holidays, study).selectExpr(
        "service_date",
        "district",
        "coalesce(by_date[service_date].reporting, 0) AS sites_reporting",
        "coalesce(by_date[service_date].complete, 0) AS sites_complete",
        "try_divide(sites_complete, sites_reporting) AS complete_share",
    )
