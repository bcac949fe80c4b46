"""Data quality jobs that audit the feed and explain what is excluded from the averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally import datasets
from roadtally.plans.inputs import open_inputs, store
from roadtally.quality import (
    attributes,
    clocks,
    completeness,
    deliveries,
    gaps,
    shifts,
    stuck,
)
from roadtally.sources.archive import LATE_READINGS, STATION_READINGS
from roadtally.study import AUTUMN_2025, Study


def incomplete_day_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Quarantine incomplete site-days, with their failed rules and missing slots."""
    site_days = open_inputs(spark, data_dir, study).study_days()
    incomplete_df = completeness.explain_incomplete_days(site_days, study.day)
    return store(incomplete_df, datasets.INCOMPLETE_DAYS, target)


def record_attrition(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Reconcile bronze with silver: the records and vehicles each rule removes, per district."""
    inputs = open_inputs(spark, data_dir, study)
    return completeness.attrition_by_district(
        inputs.readings(), inputs.holidays(), study
    )


def station_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Count complete study days for each known station, including stations with none."""
    inputs = open_inputs(spark, data_dir, study)
    return completeness.coverage_by_station(
        inputs.readings(), inputs.holidays(), inputs.archive.inventory(), study
    )


def daily_completeness(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Count complete sites per study date and district, to detect missing files and outages."""
    inputs = open_inputs(spark, data_dir, study)
    return completeness.completeness_by_date(
        inputs.all_days(), inputs.holidays(), study
    )


def repeated_slot_audit(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Find site-days whose counts are inflated by duplicate records."""
    records = open_inputs(spark, data_dir, study).usable_records()
    return deliveries.find_duplicate_slots(records, study.day)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record arrival delay in days, to decide when a month can be published."""
    readings = open_inputs(spark, data_dir).readings(STATION_READINGS, LATE_READINGS)
    return deliveries.lateness_by_district(readings)


def outage_gaps(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """List every interval in which a station delivered no usable reading."""
    return gaps.find_outages(
        open_inputs(spark, data_dir, study).usable_records(), study.day
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Interpolate flow across gaps of up to three slots, to recover nearly complete days."""
    return gaps.interpolate_gaps(
        open_inputs(spark, data_dir, study).usable_records(), study.day
    )


def stuck_detector_runs(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Find detectors that report the same flow for an hour or more."""
    records = open_inputs(spark, data_dir, study).usable_records()
    return stuck.find_stuck_runs(records, study.day)


def clock_fault_audit(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Find site-days with a clock offset or off-grid timestamps, flagging those otherwise complete."""
    return clocks.find_clock_faults(
        open_inputs(spark, data_dir, study).usable_records(), study.day
    )


def site_level_shifts(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Find the strongest change point in each site's weekday counts and whether it is significant."""
    return shifts.find_level_shifts(open_inputs(spark, data_dir, study).kept_days())


def station_attribute_history(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Build each station's attribute history, to explain why a station has multiple averages."""
    readings = open_inputs(spark, data_dir, study).readings()
    return attributes.build_attribute_history(
        attributes.get_site_reporting_dates(readings, study.day)
    )


def inventory_mismatch(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Check reported station attributes against the inventory as of each date."""
    inputs = open_inputs(spark, data_dir, study)
    reporting_dates = attributes.get_site_reporting_dates(inputs.readings(), study.day)
    return attributes.find_inventory_mismatches(
        reporting_dates, inputs.archive.inventory()
    )
