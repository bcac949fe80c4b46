"""Sample-weighted average counts per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import date_in, alias_columns
from roadtally.functions.weighting import weighted_count
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study


def weighted_counts(day: ServiceDay = STANDARD_DAY) -> list[Column]:
    """Return the weighted aggregate expressions for ``count_day``, ``count_ea`` and so on.

    Each is weighted and rounded independently, so period counts may not sum to the daily count.
    """
    return alias_columns(**{span.count: weighted_count(span) for span in day.spans})


def site_averages(
    site_days_df: DataFrame,
    day: ServiceDay = STANDARD_DAY,
    keys: Sequence[str] = SITE_COLUMNS,
) -> DataFrame:
    """Compute average counts per site, with the number and range of contributing dates.

    ``site_days_df`` has one row per site and date, so the row count equals the distinct date count.
    """
    return site_days_df.groupBy(*keys).agg(
        *weighted_counts(day),
        *alias_columns(
            number_of_weekdays="count(*)",
            first_service_date="min(service_date)",
            last_service_date="max(service_date)",
        ),
    )


def build_gold(silver: DataFrame, study: Study = AUTUMN_2025) -> DataFrame:
    """Build the gold table, one row per year and site, from the silver rows within the study."""
    months = ", ".join(folder.replace("/", "") for folder in study.month_folders)
    study_filter = f"year * 100 + month_number IN ({months}) AND {date_in('service_date', study.dates)}"
    averages_df = site_averages(
        silver.filter(study_filter), study.day, keys=("year", *SITE_COLUMNS)
    )
    label = lit(study.label).alias("analysis_period")
    return averages_df.select("year", label, *averages_df.columns[1:])
