"""Change history of reported station attributes, and mismatches against the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_ATTRIBUTES, SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.validity import is_identified
from roadtally.operators.joins import with_inventory_entry
from roadtally.operators.records import with_slots
from roadtally.operators.sequences import assign_run_ids
from roadtally.sources.folders import materialize
from roadtally.study import STANDARD_DAY, ServiceDay


def get_site_reporting_dates(
    readings: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Return one row per site and service date with any records, including unusable ones."""
    aggregations = alias_columns(
        first_timestamp="min(timestamp)",
        last_timestamp="max(timestamp)",
        records="count(*)",
    )
    return (
        with_slots(readings.filter(is_identified()), day)
        .groupBy(*SITE_DAY_COLUMNS)
        .agg(*aggregations)
    )


def build_attribute_history(site_dates: DataFrame) -> DataFrame:
    """Return one row per site and run of consecutive station reporting dates on which it appears.

    Dates are numbered on distinct station-date pairs rather than site rows. This avoids a skewed
    single-task sort when thousands of controllers share a station ID.
    """
    site_dates = materialize(site_dates)
    date_window = over(["station"], "service_date")
    station_dates = site_dates.select("station", "service_date").distinct()
    numbered_dates = station_dates.selectExpr(
        "*",
        f"row_number() {date_window} AS date_number",
        f"lead(service_date) {date_window} IS NULL AS is_last",
    )
    is_consecutive = (
        f"date_number = lag(date_number) {over(SITE_COLUMNS, 'date_number')} + 1"
    )
    joined = site_dates.join(numbered_dates, ["station", "service_date"])
    runs = assign_run_ids(joined, SITE_COLUMNS, "date_number", is_consecutive).groupBy(
        *SITE_COLUMNS, "stretch"
    )
    aggregations = alias_columns(
        first_timestamp="min(first_timestamp)",
        last_timestamp="max(last_timestamp)",
        days="count(*)",
        records="sum(records)",
        is_current="bool_or(is_last)",
    )
    return runs.agg(*aggregations).drop("stretch")


def find_inventory_mismatches(site_dates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report station attributes that differ from the inventory as of each service date.

    Stations with no inventory entry for the date are reported as ``unlisted``.
    """
    mismatch_exprs = ", ".join(
        f"if({name} <=> entry.{name}, NULL, '{name}')" for name in SITE_ATTRIBUTES
    )
    findings = f"if(entry IS NULL, array('unlisted'), array({mismatch_exprs}))"
    joined = with_inventory_entry(
        site_dates, inventory, "service_date", SITE_ATTRIBUTES
    )
    aggregations = alias_columns(
        records="sum(records)",
        days="count(DISTINCT service_date)",
        first_service_date="min(service_date)",
        last_service_date="max(service_date)",
    )
    return (
        joined.selectExpr(
            "station", "service_date", "records", f"explode({findings}) AS finding"
        )
        .filter("finding IS NOT NULL")
        .groupBy("station", "finding")
        .agg(*aggregations)
    )
