"""Aggregate counts per site and service date, and filter out incomplete days."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS, site_day_measures
from roadtally.functions.clock import calendar_labels
from roadtally.operators.calendar import filter_records_to_study_dates
from roadtally.operators.expectations import Expectations
from roadtally.operators.records import usable_records
from roadtally.operators.tally import Measure, SlotAggregator
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study

OBSERVATION_MEASURES = (
    Measure("observed_sum", "sum", "percent_observed"),
    Measure("observed_records", "sum", "1L", "percent_observed IS NOT NULL"),
    Measure("minimum_percent_observed", "min", "percent_observed"),
    Measure("first_timestamp", "min", "timestamp"),
    Measure("last_timestamp", "max", "timestamp"),
)

# When building silver, records without a station are left for the expectations to drop and count.
DEFERRED_REJECT_REASONS = ("no_station",)


def site_day_aggregator(day: ServiceDay = STANDARD_DAY) -> SlotAggregator:
    """Return the aggregator used for all site-day measures."""
    return SlotAggregator(SITE_DAY_COLUMNS, day.periods, OBSERVATION_MEASURES)


def finalize_site_days(
    partial_df: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Finalize partial aggregates from ``site_day_aggregator`` into one row per site-day."""
    derived_exprs = {
        "count_day": " + ".join(period.count for period in day.periods),
        "samples_day": " + ".join(period.samples for period in day.periods),
        "periods_day": " + ".join(period.periods for period in day.periods),
        "average_percent_observed": "observed_sum / observed_records",
    }
    for period in day.periods:
        derived_exprs[period.count] = f"double({period.count})"
        derived_exprs[period.samples] = f"double({period.samples})"
    measures = (
        f"{derived_exprs.get(name, name)} AS {name}" for name in site_day_measures(day)
    )
    return (
        site_day_aggregator(day)
        .total(partial_df)
        .selectExpr(*SITE_DAY_COLUMNS, *measures)
    )


def aggregate_site_days(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Aggregate usable records into one row per site-day.

    Duplicate records inflate the counts and samples, but not the distinct timestamp counts.
    """
    return finalize_site_days(site_day_aggregator(day).partial(records), day)


def is_complete(day: ServiceDay = STANDARD_DAY) -> str:
    """Return a SQL predicate that every period has exactly the expected number of timestamps."""
    return " AND ".join(period.is_complete for period in day.periods)


def silver_expectations(day: ServiceDay = STANDARD_DAY) -> Expectations:
    """Return the data quality expectations a site-day must meet to be published."""
    completeness_rules = {
        f"complete_{span.suffix}": span.is_complete for span in day.spans
    }
    return Expectations(
        {"station_is_present": "station IS NOT NULL", **completeness_rules}
    )


def study_records(
    readings: DataFrame,
    holidays: DataFrame,
    study: Study = AUTUMN_2025,
    ignored_reasons: Collection[str] = (),
) -> DataFrame:
    """Return the usable records on study dates."""
    return filter_records_to_study_dates(
        usable_records(readings, study.day, ignored_reasons), holidays, study
    )


def get_valid_site_days(
    readings: DataFrame, holidays: DataFrame, study: Study = AUTUMN_2025
) -> DataFrame:
    """Return the complete site-days on study dates, the input to all weekday averages."""
    site_days = aggregate_site_days(study_records(readings, holidays, study), study.day)
    return site_days.filter(is_complete(study.day))


def build_silver(
    site_days: DataFrame,
    day: ServiceDay = STANDARD_DAY,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the site-days that pass the expectations, in the silver table's schema."""
    valid_df = silver_expectations(day).enforce(site_days, observation)
    return valid_df.select(
        "service_date", *calendar_labels(), *SITE_COLUMNS, *site_day_measures(day)
    )


def unpivot_periods(
    site_days: DataFrame, day: ServiceDay = STANDARD_DAY, whole_day: bool = False
) -> DataFrame:
    """Unpivot each site-day into one row per ``time_period``, with its ``flow`` and ``samples``."""
    period_structs = ", ".join(
        f"struct('{span.name}' AS time_period, double({span.count}) AS flow, "
        f"double({span.samples}) AS samples)"
        for span in (day.spans if whole_day else day.periods)
    )
    return site_days.selectExpr("*", f"inline(array({period_structs}))")
