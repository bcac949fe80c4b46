"""Delivery checks for duplicate records, late-arriving data and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.operators.slots import pack_hours, sum_over_slots
from roadtally.study import STANDARD_DAY, ServiceDay


def find_duplicate_slots(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Find site-days with multiple usable records at one timestamp and report the excess flow.

    The completeness check counts distinct timestamps, so these days pass with inflated counts.
    """
    packed = pack_hours(
        records,
        (*SITE_COLUMNS, "slot_offset"),
        day,
        "sum(total_flow) AS flow",
        highest="max(total_flow)",
        lowest="min(total_flow)",
        copies="count(*)",
    )

    def build_sum_sql(template: str) -> str:
        return f"sum({sum_over_slots(day, lambda n: template.format(n=n))})"

    aggregations = alias_columns(
        repeated_slots=build_sum_sql("if(copies[{n}] > 1, 1, 0)"),
        conflicting_slots=build_sum_sql("if(lowest[{n}] < highest[{n}], 1, 0)"),
        extra_records=build_sum_sql("greatest(copies[{n}] - 1, 0)"),
        count_day="sum(flow)",
        excess_flow="sum(flow) - " + build_sum_sql("coalesce(highest[{n}], 0)"),
    )
    return (
        packed.groupBy(*SITE_DAY_COLUMNS)
        .agg(*aggregations)
        .filter("repeated_slots > 0")
    )


def lateness_by_district(readings: DataFrame) -> DataFrame:
    """Count records, files and stations by district and delivery lag in calendar days.

    Rows are pre-aggregated by file and station to reduce the input to the two distinct counts.
    """
    lag = alias_columns(lag_days="datediff(date(delivered_at), date(timestamp))")
    pre_aggregated = (
        readings.filter("timestamp IS NOT NULL")
        .groupBy("district", *lag, "source_folder", "source_file", "station")
        .agg(*alias_columns(records="count(*)"))
    )
    lag_counts = pre_aggregated.groupBy("district", "lag_days").agg(
        *alias_columns(
            records="sum(records)",
            files="count(DISTINCT source_folder, source_file)",
            stations="count(DISTINCT station)",
        )
    )
    share = f"sum(records) {over(['district'], 'lag_days')} / sum(records) {over(['district'])}"
    return lag_counts.select("*", *alias_columns(cumulative_share=share))


def profile_nulls_by_folder(flow_dfs: Sequence[DataFrame]) -> DataFrame:
    """Report presence and null counts by source folder for every column in any ingestion flow."""
    columns = list(dict.fromkeys(name for df in flow_dfs for name in df.columns))

    def count_non_nulls(df: DataFrame) -> DataFrame:
        count_exprs = (
            f"count(`{name}`)" if name in df.columns else "NULL" for name in columns
        )
        counts = df.groupBy("source_folder").agg(
            *alias_columns(
                row_count="count(*)", filled=f"array({', '.join(count_exprs)})"
            )
        )
        counts_by_column = map_from_arrays(lit(columns), "filled")
        return counts.select(
            "source_folder",
            "row_count",
            explode(counts_by_column).alias("column_name", "filled"),
        )

    profiles = reduce(DataFrame.unionByName, map(count_non_nulls, flow_dfs))
    return profiles.groupBy("source_folder", "column_name").agg(
        *alias_columns(
            in_source="count(filled) > 0",
            row_count="sum(row_count)",
            null_count="sum(row_count - coalesce(filled, 0))",
        )
    )
