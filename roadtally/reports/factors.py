"""Factors that relate months, weekdays, holidays, periods and directions to the average day.

All window functions here run on data already aggregated to one row per group and period or date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadtally.columns import MAINLINE, SITE_COLUMNS
from roadtally.functions.clock import calendar_labels
from roadtally.functions.expressions import date_in, alias_columns, over
from roadtally.operators.site_days import unpivot_periods
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study


def compute_expansion_factors(valid_days: DataFrame) -> DataFrame:
    """Compute factors that scale a one-day count to an average weekday.

    Returns one factor per district, month and weekday. Each day is compared with its own site's
    mean, so sites with missing days do not bias the factor.
    """
    site_mean = alias_columns(usual=f"avg(count_day) {over(SITE_COLUMNS)}")
    with_site_mean = valid_days.select(
        "district", "count_day", *calendar_labels(), *site_mean
    )
    totals = with_site_mean.groupBy("district", "month_number", "day_of_week").agg(
        *alias_columns(
            site_days="count(*)",
            observed_flow="sum(count_day)",
            usual_flow="sum(usual)",
        )
    )
    return totals.selectExpr("*", "try_divide(usual_flow, observed_flow) AS factor")


def compute_holiday_ratios(
    complete_days: DataFrame, holidays: DataFrame, study: Study = AUTUMN_2025
) -> DataFrame:
    """Compute traffic per holiday and district relative to the same sites' non-holiday study days.

    ``complete_days`` must cover all dates. Holidays are aggregated to one row per date, which
    bounds their row count, and Spark broadcasts them if they are small enough.
    """
    holiday_dates = holidays.groupBy("holiday_date").agg(
        *alias_columns(
            holiday_types="array_join(array_sort(collect_set(holiday_type)), ',')"
        )
    )
    with_holidays = complete_days.join(
        holiday_dates, expr("service_date = holiday_date"), "left"
    )
    is_baseline_day = f"holiday_date IS NULL AND {date_in('service_date', study.dates)}"
    baseline = (
        f"avg(if({is_baseline_day}, count_day, NULL)) {over(SITE_COLUMNS)} AS normal"
    )
    return (
        with_holidays.selectExpr("*", baseline)
        .filter("holiday_date IS NOT NULL AND normal IS NOT NULL")
        .groupBy("holiday_date", "district", "holiday_types")
        .agg(
            *alias_columns(
                sites="count(*)",
                holiday_flow="sum(count_day)",
                normal_flow="sum(normal)",
            )
        )
        .selectExpr("*", "try_divide(holiday_flow, normal_flow) AS ratio")
    )


def compute_time_of_day_factors(
    valid_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute each period's share of daily flow and its hourly rate, by district and lane type."""
    group_keys = ("district", "lane_type")
    period_hours = ", ".join(
        f"'{p.name}', {len(p.slots) / day.slots_per_hour}D" for p in day.periods
    )
    by_period = unpivot_periods(valid_days, day).groupBy(*group_keys, "time_period")
    return by_period.agg(
        *alias_columns(site_days="count(*)", flow="sum(flow)")
    ).selectExpr(
        "*",
        f"try_divide(flow, sum(flow) {over(group_keys)}) AS share",
        f"flow / site_days / map({period_hours})[time_period] AS hourly_rate",
    )


def compute_direction_factors(
    valid_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute each freeway's mainline directional split per period and flag the peak direction."""
    group_keys = ("district", "freeway", "time_period")
    mainline = valid_days.filter(
        f"lane_type = '{MAINLINE}' AND freeway IS NOT NULL "
        "AND direction_of_travel IN ('N', 'S', 'E', 'W')"
    )
    by_direction = unpivot_periods(mainline, day).groupBy(
        *group_keys, "direction_of_travel"
    )
    return by_direction.agg(
        *alias_columns(site_days="count(*)", mean_count="avg(flow)")
    ).selectExpr(
        "*",
        f"try_divide(mean_count, sum(mean_count) {over(group_keys)}) AS share",
        f"mean_count = max(mean_count) {over(group_keys)} AS is_peak",
    )


def apportion_periods(averages: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Return one row per site and period, with integer counts that sum to the site's ``count_day``.

    Uses the largest remainder method with integer arithmetic, so equal remainders tie exactly.
    """
    period_names = ", ".join(f"'{period.name}'" for period in day.periods)
    count_columns = [period.count for period in day.periods]

    def numerator_sql(column: str) -> str:
        return f"cast(count_day AS decimal(19)) * cast({column} AS decimal(19))"

    remainders = [
        f"bigint(pmod({numerator_sql(column)}, total))" for column in count_columns
    ]
    sites = averages.selectExpr(
        "*", f"nullif(greatest({' + '.join(count_columns)}, 0), 0) AS total"
    )
    periods = sites.selectExpr(
        "*",
        f"array({', '.join(remainders)}) AS remainders",
        f"({' + '.join(remainders)}) div total AS unassigned",
        f"posexplode(array({', '.join(count_columns)})) AS (position, period_count)",
    )
    remainder = "remainders[position]"
    quotient = f"({numerator_sql('period_count')} - {remainder}) div total"
    higher_ranked = f"filter(remainders, (other, n) -> other > {remainder} OR (other = {remainder} AND n < position))"
    return periods.selectExpr(
        *SITE_COLUMNS,
        f"array({period_names})[position] AS time_period",
        "count_day",
        "period_count",
        f"{quotient} + if(size({higher_ranked}) < unassigned, 1, 0) AS adjusted_count",
    )
