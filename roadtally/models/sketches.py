"""Low-cost monitoring metrics from mergeable sketches, which shuffle summaries instead of records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.functions.clock import time_period
from roadtally.functions.expressions import alias_columns
from roadtally.study import STANDARD_DAY, ServiceDay

PERCENTILES = (50, 85, 95)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 500
# A distinct-count sketch keeps 2 ** 14 hashes. It is exact up to that cardinality and has about
# 0.8% standard error above it.
SKETCH_BITS = 14


def flow_percentiles(
    records_df: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute approximate percentiles of the five-minute flow per station and period.

    Each percentile is a value observed in its group, not an interpolation.
    """
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    percentiles_expr = (
        f"approx_percentile(total_flow, array({quantiles}), {RANK_ACCURACY})"
    )
    groups = records_df.groupBy("station", time_period(day).alias("time_period"))
    return groups.agg(
        *alias_columns(records="count(*)", flows=percentiles_expr)
    ).selectExpr(
        "station",
        "time_period",
        "records",
        *(
            f"flows[{index}] AS p{percentile}"
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def slot_coverage(records_df: DataFrame) -> DataFrame:
    """Estimate distinct stations and station timestamps per district by day, by month and overall.

    Records are sketched once at the daily grain, and those sketches are merged for coarser grains.
    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect its estimate.
    """
    daily_df = records_df.groupBy("district", "service_date").agg(
        *alias_columns(
            records="count(*)",
            stations=f"theta_sketch_agg(station, {SKETCH_BITS})",
            slots=f"theta_sketch_agg(xxhash64(station, timestamp), {SKETCH_BITS})",
        )
    )
    grains = (
        "stack(3, 'day', service_date, 'month', trunc(service_date, 'MM'), 'all', NULL)"
    )
    stacked_df = daily_df.selectExpr("*", f"{grains} AS (grain, span_start)")
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in ("stations", "slots")
    }
    return stacked_df.groupBy("district", "grain", "span_start").agg(
        *alias_columns(records="sum(records)", **estimates)
    )
