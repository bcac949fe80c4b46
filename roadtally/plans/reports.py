"""Reporting jobs for planners: alternative averages, variability, traffic factors and totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadtally import datasets
from roadtally.operators.averages import site_averages
from roadtally.operators.calendar import (
    filter_site_days_to_study_dates,
    in_study_window,
)
from roadtally.operators.records import usable_records
from roadtally.operators.site_days import study_records
from roadtally.operators.versions import get_deduplicated_complete_days
from roadtally.plans.inputs import open_inputs, store
from roadtally.quality.gaps import MAX_FILL_SLOTS, complete_days_with_fills
from roadtally.reports import (
    composition,
    factors,
    network,
    spread,
    time_of_day,
    variants,
)
from roadtally.reports.congestion import find_congestion_events
from roadtally.sources.archive import LATE_READINGS, NOVEMBER_READINGS, STATION_READINGS
from roadtally.study import AUTUMN_2025, Study


def weighted_average_complete_periods(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Average complete periods independently, so one bad hour does not exclude the whole day."""
    site_days = open_inputs(spark, data_dir, study).study_days()
    return variants.averages_of_complete_periods(site_days, study.day)


def counts_by_study_window(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute averages for each analysis window in ``study_windows`` in a single pass."""
    inputs = open_inputs(spark, data_dir, study)
    windows = inputs.archive.table("study_windows")
    holidays = inputs.holidays()
    return variants.averages_by_window(
        inputs.complete_days(), windows, holidays, study.day
    )


def counts_by_period_band(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute averages for each time band in ``period_bands``. Bands may overlap or wrap around."""
    inputs = open_inputs(spark, data_dir, study)
    bands = inputs.archive.table("period_bands")
    return variants.averages_by_band(inputs.study_records(), bands, study.day)


def gold_without_repeats(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute averages after deduplicating readings to their latest usable version."""
    inputs = open_inputs(spark, data_dir, study)
    readings = inputs.readings_near_study(STATION_READINGS, LATE_READINGS)
    records = study_records(readings, inputs.holidays(), study)
    return site_averages(get_deduplicated_complete_days(records, study.day), study.day)


def gold_with_filled_gaps(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute averages, including days that become complete once short gaps are filled."""
    inputs = open_inputs(spark, data_dir, study)
    padding = timedelta(minutes=(MAX_FILL_SLOTS + 1) * study.day.slot_minutes)
    readings = inputs.readings_near_study().filter(in_study_window(study, padding))
    filled_days = complete_days_with_fills(
        usable_records(readings, study.day), study.day
    )
    study_days = filter_site_days_to_study_dates(filled_days, inputs.holidays(), study)
    return variants.averages_with_fills(study_days, study.day)


def weekday_balanced_averages(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute site averages with equal weight per day of the week, regardless of missing dates."""
    return variants.average_of_weekday_averages(
        open_inputs(spark, data_dir, study).kept_days()
    )


def observed_threshold_sensitivity(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Report how each site's average changes when poorly observed days are excluded."""
    site_days = open_inputs(spark, data_dir, study).kept_days()
    return variants.averages_by_threshold(site_days, study.day)


def count_variability(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Report day-to-day count variability and the effect of weighting on each average."""
    return spread.variability_by_period(
        open_inputs(spark, data_dir, study).kept_days(), study.day
    )


def short_count_accuracy(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Measure short-count error to determine how many days a published average requires."""
    return spread.compute_short_count_errors(
        open_inputs(spark, data_dir, study).kept_days()
    )


def outlier_days(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Flag complete weekdays whose count is an outlier for the site."""
    return spread.find_outlier_days(open_inputs(spark, data_dir, study).kept_days())


def clipped_site_averages(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute each site's weekday average after removing outliers by iterative sigma clipping."""
    return spread.compute_sigma_clipped_averages(
        open_inputs(spark, data_dir, study).kept_days()
    )


def month_and_weekday_factors(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute expansion factors that convert a one-day count to an average weekday count."""
    return factors.compute_expansion_factors(
        open_inputs(spark, data_dir, study).kept_days()
    )


def holiday_traffic_effect(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compare each listed holiday with normal weekdays to check that excluding it is justified."""
    inputs = open_inputs(spark, data_dir, study)
    return factors.compute_holiday_ratios(
        inputs.complete_days(), inputs.holidays(), study
    )


def period_shares(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute each period's share of weekday traffic by district and lane type."""
    return factors.compute_time_of_day_factors(
        open_inputs(spark, data_dir, study).kept_days(), study.day
    )


def directional_split(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute the directional split of mainline traffic by freeway and period."""
    return factors.compute_direction_factors(
        open_inputs(spark, data_dir, study).kept_days(), study.day
    )


def additive_period_counts(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Rescale period averages to integers that sum to the daily total, for travel models."""
    return factors.apportion_periods(
        open_inputs(spark, data_dir, study).averages(), study.day
    )


def hourly_weekday_profile(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute each site's sample-weighted average weekday count by hour of day."""
    records = open_inputs(spark, data_dir, study).study_records()
    return time_of_day.compute_hourly_averages(records, study.day)


def peak_hour(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Find each complete weekday's peak 60-minute window, K-factor and peak hour factor."""
    records = open_inputs(spark, data_dir, study).study_records()
    return time_of_day.find_peak_hours(records, study.day)


def quarter_hour_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Write 15-minute counts per site, flagging incomplete intervals."""
    records = open_inputs(spark, data_dir, study).usable_records()
    interval_counts = time_of_day.count_quarter_hours(records, study.day)
    return store(interval_counts, datasets.QUARTER_HOURS, target)


def weekday_period_speeds(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute weekday mainline space-mean speeds by freeway, direction and period."""
    records = open_inputs(spark, data_dir, study).study_records()
    return time_of_day.compute_space_mean_speeds(records, study.day)


def lane_distribution(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute each lane's share of weekday traffic by site and period."""
    return composition.compute_lane_shares(
        open_inputs(spark, data_dir, study).study_records(), study.day
    )


def weekday_truck_counts(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Estimate each site's average weekday truck count from truck shares in the November files."""
    inputs = open_inputs(spark, data_dir, study)
    records = usable_records(inputs.readings(NOVEMBER_READINGS), study.day)
    return composition.with_truck_counts(
        inputs.averages(), records, inputs.holidays(), study
    )


def gold_with_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Export averages enriched with station name, location and lanes for road network matching."""
    inputs = open_inputs(spark, data_dir, study)
    enriched = network.with_station_details(
        inputs.averages(), inputs.archive.inventory()
    )
    return store(enriched, datasets.NETWORK_EXPORT, target)


def vehicle_miles_rollup(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Roll up weekday vehicle miles by district, freeway and direction, with subtotals."""
    return network.roll_up_vehicle_miles(
        open_inputs(spark, data_dir, study).kept_days()
    )


def busiest_sites(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Rank the five busiest sites per district and lane type."""
    return network.rank_busiest(open_inputs(spark, data_dir, study).averages())


def mainline_flow_balance(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Reconcile each mainline count with the upstream count and ramp flows to detect miscounts."""
    inputs = open_inputs(spark, data_dir, study)
    inventory = inputs.archive.inventory()
    stations = network.get_corridor_stations(
        inputs.kept_days(), inventory, study.last_date
    )
    return network.compare_with_upstream(stations)


def congestion_events(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Track congestion events across adjacent mainline stations and over time, on all dates."""
    inputs = open_inputs(spark, data_dir, study)
    return find_congestion_events(
        inputs.readings(), inputs.archive.inventory(), study.last_date
    )
