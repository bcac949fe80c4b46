"""Statistical estimation and machine learning jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadtally.models import (
    bootstrap,
    clusters,
    corridors,
    day_factors,
    faults,
    forecast,
    imputation,
    sketches,
)
from roadtally.plans.inputs import open_inputs
from roadtally.reports.network import get_corridor_stations
from roadtally.study import AUTUMN_2025, Study


def approx_flow_percentiles(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Estimate percentiles of five-minute weekday flow per station and period."""
    return sketches.flow_percentiles(
        open_inputs(spark, data_dir, study).study_records(), study.day
    )


def approx_slot_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Estimate distinct stations and station intervals per district by day, month and overall."""
    return sketches.slot_coverage(open_inputs(spark, data_dir, study).usable_records())


def bootstrap_count_intervals(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each site's average by resampling its days."""
    return bootstrap.bootstrap_intervals(
        open_inputs(spark, data_dir, study).kept_days()
    )


def day_adjusted_site_averages(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Adjust each site's average for missing weekdays, using the other sites in its district."""
    return day_factors.day_adjusted_averages(
        open_inputs(spark, data_dir, study).kept_days()
    )


def balance_corridor_counts(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Balance counts along each corridor so that inflow equals outflow, estimating ramp flows."""
    inputs = open_inputs(spark, data_dir, study)
    stations = get_corridor_stations(
        inputs.kept_days(), inputs.archive.inventory(), study.last_date
    )
    return corridors.balance_counts(stations)


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Cluster sites into four factor groups by their weekday traffic profile."""
    records = open_inputs(spark, data_dir, study).study_records()
    return clusters.cluster_profiles(clusters.daily_profiles(records, study.day))


def missing_period_model(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    period: str = "PM",
) -> DataFrame:
    """Train a model to impute a period (default PM peak) and test it on the study's last month."""
    valid_days = open_inputs(spark, data_dir, study).kept_days()
    return imputation.estimate_period(
        valid_days, period, study.last_date.replace(day=1), study.day
    )


def period_count_forecast(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Forecast each site's period counts for the study's last two weeks from the earlier weeks."""
    last_monday = study.last_date - timedelta(days=study.last_date.weekday())
    valid_days = open_inputs(spark, data_dir, study).kept_days()
    return forecast.forecast_periods(
        valid_days, last_monday - timedelta(weeks=1), study.day
    )


def faulty_day_classifier(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Score the last month's station-days for detector faults, training on earlier labels."""
    inputs = open_inputs(spark, data_dir, study)
    features = faults.fault_symptoms(inputs.usable_records(), study.day)
    labels = faults.get_latest_labels(inputs.archive.table("day_reviews"))
    return faults.score_faults(
        features, labels, study.last_date.replace(day=1), study.last_date
    )
