"""Jobs that build the published tables and intermediate datasets from archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally import datasets
from roadtally.columns import RECORD_COLUMNS
from roadtally.operators.averages import build_gold
from roadtally.operators.records import with_labels, with_reject_reason
from roadtally.operators.site_days import (
    DEFERRED_REJECT_REASONS,
    aggregate_site_days,
    is_complete,
    silver_expectations,
)
from roadtally.plans.inputs import (
    StudyInputs,
    open_inputs,
    resolve_output_folder,
    store,
)
from roadtally.silver import rebuild_silver
from roadtally.sources.folders import HadoopPath
from roadtally.sources.tables import StoredTable
from roadtally.study import AUTUMN_2025, Study


def holiday_calendar(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the typed table of holidays and residual travel dates.

    All entries are preserved as listed. A null or an unparseable date fails the job.
    """
    return store(open_inputs(spark, data_dir).holidays(), datasets.HOLIDAYS, target)


def validate_records(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write usable records and quarantine the rest with a reject reason.

    Both are written in a single pass to the ``usable`` and ``quarantined`` partitions of one table.
    """
    validated = with_reject_reason(open_inputs(spark, data_dir).readings()).selectExpr(
        "*", "if(reject_reason IS NULL, 'usable', 'quarantined') AS disposition"
    )
    return store(validated, datasets.CHECKED_RECORDS, target).drop("disposition")


def label_records(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Add service date, calendar and time period columns to each record that has a timestamp."""
    return with_labels(
        open_inputs(spark, data_dir, study).readings(), study.day
    ).select(
        "timestamp",
        "station",
        "total_flow",
        "calendar_date",
        "minute_of_day",
        "service_date",
        "year",
        "month_number",
        "month",
        "day_of_week",
        "time_period",
    )


def study_weekday_records(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Extract usable records for the study's non-holiday weekdays, including incomplete days."""
    return (
        open_inputs(spark, data_dir, study)
        .study_records()
        .select("service_date", *RECORD_COLUMNS)
    )


def site_day_counts(
    spark: SparkSession, data_dir: str, *, study: Study = AUTUMN_2025
) -> DataFrame:
    """Aggregate traffic by site, date and period for all dates, and flag complete site-days."""
    site_days = open_inputs(spark, data_dir, study).all_days()
    return site_days.selectExpr("*", f"{is_complete(study.day)} AS is_complete")


def silver_weekday_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Build silver: counts per site, date and period on complete non-holiday weekdays."""
    return _build_silver(
        open_inputs(spark, data_dir, study), resolve_output_folder(spark, target)
    ).read()


def gold_weekday_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Build silver, then derive gold: each site's sample-weighted average weekday counts."""
    root = resolve_output_folder(spark, target)
    silver = _build_silver(open_inputs(spark, data_dir, study), root)
    return store(build_gold(silver.read(), study), datasets.GOLD, root.path)


def expectation_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Build silver and record how many site-days passed and failed each expectation."""
    root = resolve_output_folder(spark, target)
    silver = _build_silver(open_inputs(spark, data_dir, study), root)
    metrics = silver_expectations(study.day).report(
        spark, silver.notes()["expectations"]
    )
    return store(metrics.coalesce(1), datasets.EXPECTATION_COUNTS, root.path)


def _build_silver(inputs: StudyInputs, root: HadoopPath) -> StoredTable:
    """Fully rebuild silver in a single pass over bronze, or the archive used in its place."""
    day = inputs.study.day
    return rebuild_silver(
        root,
        aggregate_site_days(inputs.study_records(DEFERRED_REJECT_REASONS), day),
        day,
    )
