"""Forecast period counts as a site's level multiplied by a day-of-week factor."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.robust import binned_median, log_count
from roadtally.operators.site_days import unpivot_periods
from roadtally.sources.folders import materialize
from roadtally.study import STANDARD_DAY, ServiceDay

# Days that deviate from the site median by more than this fraction are excluded as faults.
PLAUSIBLE_DEVIATION = 0.2
# Weight of the prior, in dates, that shrinks each weekday effect towards the overall mean.
PRIOR_DATES = 0.25


def forecast_periods(
    site_days_df: DataFrame, forecast_from: date, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Train on the days before ``forecast_from`` and forecast each period from that date onward.

    Date effects are estimated across all sites and then averaged into weekday effects. A site's
    level is the mean of its counts after removing date effects and excluding outliers.

    ``baseline_count`` is the site's unadjusted training mean, included as a benchmark.
    """
    is_training = f"service_date < DATE '{forecast_from}'"
    measure_cols = (
        name for period in day.periods for name in (period.count, period.samples)
    )
    counts_df = materialize(
        site_days_df.select(*SITE_DAY_COLUMNS, "count_day", *measure_cols)
    )
    effects = _date_effects(counts_df.filter(is_training))
    when_clauses = "".join(
        f"WHEN DATE '{d}' THEN {math.exp(e)!r}D " for d, e in sorted(effects.items())
    )
    date_factor = f"CASE service_date {when_clauses}END" if effects else "double(NULL)"
    weekday_factors = ", ".join(
        f"{math.exp(effect)!r}D" for effect in _weekday_effects(effects)
    )

    series_window = over((*SITE_COLUMNS, "time_period"))
    # Sum in date order so that floating-point results are deterministic across runs.
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    ordered_window = over(
        (*SITE_COLUMNS, "time_period"), "service_date", unbounded_frame
    )
    inlier_expr = (
        f"if(abs(typical - middle) <= {PLAUSIBLE_DEVIATION} * middle, typical, NULL)"
    )
    return (
        unpivot_periods(counts_df, day)
        .selectExpr(
            *SITE_DAY_COLUMNS, "time_period", "flow", f"flow / {date_factor} AS typical"
        )
        .selectExpr("*", f"median(typical) {series_window} AS middle")
        .selectExpr(
            "*",
            f"avg(if({is_training}, flow, NULL)) {ordered_window} AS baseline_count",
            f"coalesce(avg({inlier_expr}) {ordered_window}, middle) AS level",
        )
        .filter(f"NOT {is_training} AND baseline_count IS NOT NULL")
        .selectExpr(
            *SITE_DAY_COLUMNS,
            "time_period",
            "flow AS actual_count",
            "baseline_count",
            f"greatest(level, 0) * array({weekday_factors})[weekday(service_date)] forecast_count",
        )
    )


def _date_effects(train_df: DataFrame) -> dict[date, float]:
    """Return, per training date, the median log ratio of each site's count to its own median."""
    log_count_expr = log_count("count_day")
    ratios_df = train_df.selectExpr(
        "service_date",
        f"{log_count_expr} - median({log_count_expr}) {over(SITE_COLUMNS)} AS ratio",
    )
    return dict(
        ratios_df.groupBy("service_date")
        .agg(*alias_columns(effect=binned_median("ratio")))
        .collect()
    )


def _weekday_effects(date_effects: Mapping[date, float]) -> list[float]:
    """Return the effects for Monday to Sunday, using the overall mean where training data is missing."""
    overall_mean = fmean(date_effects.values()) if date_effects else 0.0
    by_weekday = (
        [e for d, e in date_effects.items() if d.weekday() == n] for n in range(7)
    )
    return [
        (sum(effects) + PRIOR_DATES * overall_mean) / (len(effects) + PRIOR_DATES)
        for effects in by_weekday
    ]
