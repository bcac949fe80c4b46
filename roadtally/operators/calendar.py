"""Study calendar operators: select the study's months and days of the week, excluding holidays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from roadtally.functions.clock import weekday
from roadtally.functions.expressions import date_in, sql_date_list
from roadtally.study import DAY_NAMES, Study

# Holiday table schema: three non-nullable columns and the expression that parses each one.
HOLIDAY_COLUMNS = {
    "holiday_date": "date(try_to_timestamp(holiday_date_string, 'yyyy-MM-dd'))",
    "holiday_name": "string(holiday_name)",
    "holiday_type": "string(holiday_type)",
}


def parse_holidays(raw_df: DataFrame) -> DataFrame:
    """Parse the manually maintained holiday list. A null or an unparseable date fails the job."""
    row_json = "to_json(struct(holiday_date_string, holiday_name, holiday_type))"
    return raw_df.selectExpr(
        *(
            f"coalesce({expr}, raise_error('no valid {name} in ' || {row_json})) AS {name}"
            for name, expr in HOLIDAY_COLUMNS.items()
        )
    )


def holiday_dates(holidays: DataFrame, study: Study) -> DataFrame:
    """Return the study's distinct holiday dates. At most one row per date, so safe to broadcast."""
    in_study = col("holiday_date").between(study.first_date, study.last_date)
    return broadcast(holidays.select("holiday_date").filter(in_study).dropDuplicates())


def exclude_holidays(df: DataFrame, holidays: DataFrame, study: Study) -> DataFrame:
    """Drop rows whose ``service_date`` is a holiday within the study, regardless of holiday type."""
    join_condition = F.expr("service_date = holiday_date")
    return df.join(holiday_dates(holidays, study), join_condition, "left_anti")


def in_study_window(study: Study, margin: timedelta = timedelta()) -> Column:
    """Return a predicate for records within the study window, extended by ``margin`` on each side.

    It uses ``timestamp``, the cheapest column to filter on.
    """
    return F.expr(
        f"timestamp >= TIMESTAMP_NTZ '{study.opens_at - margin}' "
        f"AND timestamp < TIMESTAMP_NTZ '{study.closes_at + margin}'"
    )


def on_study_weekday(study: Study) -> Column:
    """Return a predicate that checks if ``service_date`` is one of the study's days of the week."""
    weekday_numbers = ", ".join(
        str(DAY_NAMES.index(name)) for name in study.days_of_week
    )
    return F.expr(f"{weekday('service_date')} IN ({weekday_numbers})")


def filter_records_to_study_dates(
    records_df: DataFrame, holidays: DataFrame, study: Study
) -> DataFrame:
    """Keep the records whose service date is a study date, without shuffling them."""
    filtered_df = records_df.filter(in_study_window(study)).filter(
        on_study_weekday(study)
    )
    return exclude_holidays(filtered_df, holidays, study)


def filter_site_days_to_study_dates(
    site_days_df: DataFrame, holidays: DataFrame, study: Study
) -> DataFrame:
    """Keep the site-days on study dates."""
    return exclude_holidays(
        site_days_df.filter(date_in("service_date", study.dates)), holidays, study
    )


def cross_join_study_dates(
    df: DataFrame, holidays: DataFrame, study: Study
) -> DataFrame:
    """Cross join with every study date as ``service_date``, including dates without readings."""
    exploded_df = df.selectExpr(
        "*", f"explode(array({sql_date_list(study.dates)})) AS service_date"
    )
    return exclude_holidays(exploded_df, holidays, study)


def study_dates(holidays: DataFrame, study: Study) -> DataFrame:
    """Return one row per study date."""
    return cross_join_study_dates(
        holidays.sparkSession.range(0, 1, 1, 1), holidays, study
    ).drop("id")


def distinct_dates(df: DataFrame, column: str = "service_date") -> set[date]:
    """Collect a column's distinct dates. The result is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}
