"""Adjust averages for missing days using the model count = site level x district date factor.

Without this, a site that only reported on Fridays would look busier than it is. Levels and factors
are fitted alternately, which is iterative proportional fitting on the observed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import alias_columns
from roadtally.operators.joins import null_safe_join
from roadtally.sources.folders import ScratchSpace

ITERATIONS = 20
# Number of salt buckets for joining district factors to sites, to avoid skew on the district key.
NUM_SALTS = 256


def day_adjusted_averages(
    site_days_df: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each site's level multiplied by its district's mean factor.

    A site's days are collected into one row, so computing its level needs no shuffle. Each
    iteration shuffles only partial sums per district and date.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    scratch = ScratchSpace(site_days_df.sparkSession)
    site_aggs = alias_columns(
        series="collect_list(struct(service_date, count_day))",
        days="count(*)",
        total="sum(count_day)",
        salt=f"int(pmod(xxhash64({', '.join(SITE_COLUMNS)}), {NUM_SALTS}))",
    )
    sites_df = scratch.store(site_days_df.groupBy(*SITE_COLUMNS).agg(*site_aggs))

    def salted_join(df: DataFrame, districts_df: DataFrame) -> DataFrame:
        salt_expr = f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
        salted_df = scratch.store(districts_df).selectExpr("*", salt_expr)
        return null_safe_join(df, salted_df, ["district", "salt"])

    factor_sum = "reduce(series, 0D, (sum, day) -> sum + factors[day.service_date])"
    levels_df = sites_df.selectExpr("*", "total / days AS level")
    for _ in range(iterations - 1):
        site_factors_df = salted_join(sites_df, _fit_factors(levels_df))
        levels_df = site_factors_df.selectExpr(
            "*", f"{_ratio('total', factor_sum)} AS level"
        )

    mean_factor = (
        "reduce(map_values(factors), 0D, (sum, factor) -> sum + factor) / size(factors)"
    )
    means_df = _fit_factors(levels_df).selectExpr(
        "district", f"{mean_factor} AS mean_factor"
    )
    return salted_join(levels_df, means_df).selectExpr(
        *SITE_COLUMNS, "days", "level * mean_factor AS adjusted_count"
    )


def _fit_factors(levels_df: DataFrame) -> DataFrame:
    """Return one row per district with a map from date to fitted factor."""
    site_days_df = levels_df.selectExpr("district", "level", "inline(series)")
    factor_agg = alias_columns(factor=_ratio("sum(count_day)", "sum(level)"))
    map_agg = alias_columns(
        factors="map_from_entries(collect_list(struct(service_date, factor)))"
    )
    return (
        site_days_df.groupBy("district", "service_date")
        .agg(*factor_agg)
        .groupBy("district")
        .agg(*map_agg)
    )


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
