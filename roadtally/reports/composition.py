"""Traffic composition per site: lane distribution and truck share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from roadtally.columns import ROAD_COLUMNS, SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.clock import time_period
from roadtally.functions.expressions import alias_columns
from roadtally.functions.weighting import round_count
from roadtally.operators.calendar import on_study_weekday
from roadtally.operators.joins import null_safe_join
from roadtally.sources.folders import materialize
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study

LANE_COLUMN_PATTERN = re.compile(r"lane_(\d+)_flow")

# Join keys for each level at which the truck share is estimated, in fallback order.
TRUCK_SHARE_KEYS_BY_LEVEL = {
    "site": SITE_COLUMNS,
    "road": ("district", *ROAD_COLUMNS),
    "district": ("district",),
}
OTHER_DAYS = "_other_days"


def compute_lane_shares(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute each lane's flow and its share of the total across lanes, per site and period.

    ``empty_records`` counts records where the lane had zero flow while the site had traffic.
    A high value suggests a failed loop detector.
    """
    matches = map(LANE_COLUMN_PATTERN.fullmatch, records.columns)
    lane_columns = {int(match[1]): match[0] for match in matches if match}
    if not lane_columns:
        raise ValueError("readings have no lane_<number>_flow columns")
    lane_structs = ", ".join(
        f"struct({lane} AS lane, count({column}) AS records, "
        f"count_if({column} = 0 AND total_flow > 0) AS empty_records, sum({column}) AS flow)"
        for lane, column in lane_columns.items()
    )
    total_lane_flow = " + ".join(
        f"coalesce(sum({column}), 0)" for column in lane_columns.values()
    )
    by_period = records.groupBy(*SITE_COLUMNS, time_period(day).alias("time_period"))
    return (
        by_period.agg(
            *alias_columns(lanes=f"array({lane_structs})", all_lanes=total_lane_flow)
        )
        .selectExpr(*SITE_COLUMNS, "time_period", "all_lanes", "inline(lanes)")
        .filter("records > 0")
        .selectExpr("* EXCEPT (all_lanes)", "try_divide(flow, all_lanes) AS share")
    )


def with_truck_counts(
    averages: DataFrame,
    records: DataFrame,
    holidays: DataFrame,
    study: Study = AUTUMN_2025,
) -> DataFrame:
    """Estimate each site's average daily truck count as its count times the truck share.

    Truck traffic is lower on weekends and holidays, so the share uses the study's days of the
    week in any month, excluding holidays. Not every detector classifies vehicles: a site with no
    classified vehicles falls back to its road within the district, then to the district. Other
    days are used only if the district has no qualifying day. ``share_source`` records the source.
    """
    flow_aggs = alias_columns(trucks="sum(truck_flow)", vehicles="sum(total_flow)")
    site_days = (
        records.filter("truck_flow IS NOT NULL")
        .groupBy(*SITE_DAY_COLUMNS)
        .agg(*flow_aggs)
    )
    holiday_dates = holidays.select("holiday_date").distinct()
    site_days = site_days.join(
        holiday_dates, expr("service_date = holiday_date"), "left"
    )
    is_regular_day = on_study_weekday(study) & isnull("holiday_date")
    site_days = materialize(
        site_days.withColumn("kind", when(is_regular_day, "").otherwise(OTHER_DAYS))
    )

    def vehicle_mix_sql(level: str, day_type: str) -> str:
        trucks, vehicles = (
            f"sum(if(kind = '{day_type}', {column}, 0))"
            for column in ("trucks", "vehicles")
        )
        fields = (
            f"'{level}{day_type}' AS source, {trucks} AS trucks, {vehicles} AS vehicles"
        )
        return f"if({vehicles} > 0, struct({fields}), NULL)"

    counts = averages.select(*SITE_COLUMNS, "count_day")
    day_types = ("", OTHER_DAYS)
    for level, join_keys in TRUCK_SHARE_KEYS_BY_LEVEL.items():
        mix_aggs = alias_columns(
            **{
                f"{level}{day_type}_mix": vehicle_mix_sql(level, day_type)
                for day_type in day_types
            }
        )
        counts = null_safe_join(
            counts, site_days.groupBy(*join_keys).agg(*mix_aggs), join_keys, "left"
        )
    preferred_mix = coalesce(
        *(
            f"{level}{day_type}_mix"
            for day_type in day_types
            for level in TRUCK_SHARE_KEYS_BY_LEVEL
        )
    )
    return counts.withColumn("mix", preferred_mix).select(
        *SITE_COLUMNS,
        "count_day",
        *alias_columns(
            share_source="mix.source",
            truck_share="mix.trucks / mix.vehicles",
            truck_count=round_count(expr("count_day * mix.trucks / mix.vehicles")),
        ),
    )
