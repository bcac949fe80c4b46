"""Variability of each site's daily counts and the effect of outliers on its average.

These functions take valid site-days, with at most one row per site and study date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.weighting import weighted_mean, round_count
from roadtally.operators.site_days import unpivot_periods
from roadtally.study import STANDARD_DAY, ServiceDay

OUTLIER_MAD_THRESHOLD = 5.0
CLIP_SIGMAS = 2.5
SHORT_COUNT_DAYS = (1, 2, 3, 5, 10)
ERROR_TOLERANCE_PERCENT = 5


def variability_by_period(
    valid_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute the range, mean, weighted mean and standard error of counts per site and period."""
    periods = unpivot_periods(valid_days, day, whole_day=True)
    return periods.groupBy(*SITE_COLUMNS, "time_period").agg(
        *alias_columns(
            days="count(*)",
            min_count="min(flow)",
            max_count="max(flow)",
            mean_count="avg(flow)",
            weighted_mean=weighted_mean("flow", "samples"),
            stddev_count="stddev_samp(flow)",
            standard_error="stddev_samp(flow) / sqrt(count(*))",
        )
    )


def compute_short_count_errors(
    valid_days: DataFrame, lengths: Sequence[int] = SHORT_COUNT_DAYS
) -> DataFrame:
    """Estimate short-count error by comparing rolling means with the mean of a site's other days.

    Each rolling window of valid days is a trial, provided the site has at least as many holdout
    days and they have traffic. Returns the mean and root-mean-square relative error and the share
    of trials within ``ERROR_TOLERANCE_PERCENT``, per lane type and window length.
    """
    site_window = over(SITE_COLUMNS)
    rolling_sums = ", ".join(
        f"struct({length} AS days_counted, sum(count_day) "
        f"{over(SITE_COLUMNS, 'service_date', f'ROWS {length - 1} PRECEDING')} AS counted)"
        for length in lengths
    )
    with_rolling_sums = valid_days.selectExpr(
        "lane_type",
        f"row_number() {over(SITE_COLUMNS, 'service_date')} AS day_number",
        f"count(*) {site_window} AS days",
        f"sum(count_day) {site_window} AS total",
        f"array({rolling_sums}) AS stretches",
    )
    trials = with_rolling_sums.selectExpr("*", "inline(stretches)").filter(
        "day_number >= days_counted AND days >= 2 * days_counted AND total > counted"
    )
    # Scale both means to a common denominator so the tolerance check is exact for integer counts.
    scaled_holdout = "(total - counted) * days_counted"
    abs_error = f"abs(counted * (days - days_counted) - {scaled_holdout})"
    return trials.groupBy("lane_type", "days_counted").agg(
        *alias_columns(
            trials="count(*)",
            mean_error=f"avg({abs_error} / ({scaled_holdout}))",
            rms_error=f"sqrt(avg(pow({abs_error} / ({scaled_holdout}), 2)))",
            share_tolerated=f"count_if(100 * {abs_error} <= {ERROR_TOLERANCE_PERCENT} * {scaled_holdout}) / count(*)",
        )
    )


def find_outlier_days(
    valid_days: DataFrame, mad_threshold: float = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Find days more than ``mad_threshold`` median absolute deviations from their site's median."""
    site_window = over(SITE_COLUMNS)
    deviation = "(count_day - median_count)"
    return (
        valid_days.selectExpr(
            *SITE_DAY_COLUMNS,
            "count_day",
            f"median(count_day) {site_window} AS median_count",
        )
        .selectExpr("*", f"median(abs{deviation}) {site_window} AS median_deviation")
        .filter(f"abs{deviation} > {mad_threshold} * median_deviation")
        .selectExpr("*", f"try_divide({deviation}, median_deviation) AS score")
    )


def compute_sigma_clipped_averages(
    valid_days: DataFrame, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Compute each site's weighted average after sigma clipping to convergence.

    A site's days are collected into an array and clipped within the row, so any number of passes
    costs one shuffle. Each pass either removes a day or converges, so one pass per day is enough.
    """
    clipping_sql = f"""
        reduce(
            days,
            struct(days AS remaining, 0 AS passes, false AS settled),
            (state, unused) -> if(state.settled, state, {_clipping_pass_sql("state", sigmas)})
        )"""
    site_series = valid_days.groupBy(*SITE_COLUMNS).agg(
        *alias_columns(days="array_sort(collect_list(struct(count_day, samples_day)))")
    )
    clipped = site_series.selectExpr(
        *SITE_COLUMNS, "size(days) AS days_total", f"{clipping_sql} AS state"
    )
    inliers = clipped.selectExpr(
        *SITE_COLUMNS, "days_total", "state.passes", "inline(state.remaining)"
    )
    return inliers.groupBy(*SITE_COLUMNS).agg(
        *alias_columns(
            rounds="max(passes)",
            days_removed="max(days_total) - count(*)",
            days_left="count(*)",
            count_day=round_count(weighted_mean("count_day", "samples_day")),
        )
    )


def _clipping_pass_sql(state: str, sigmas: float) -> str:
    """Build the SQL expression for the state after one sigma clipping pass.

    Deviations are scaled by the number of days and squared before comparison. This avoids division
    and square roots, so the comparison is exact for integer counts on the threshold.
    """
    days = f"{state}.remaining"
    n = f"size({state}.remaining)"
    squared_deviation = f"pow({n} * d.count_day - total, 2)"
    inliers = (
        f"filter({days}, d -> {squared_deviation} * ({n} - 1) <= {sigmas**2} * squares)"
    )
    has_converged = f"size({inliers}) = {n}"
    next_state = (
        f"struct({inliers} AS remaining, {state}.passes + if({has_converged}, 0, 1) AS passes, "
        f"{has_converged} AS settled)"
    )
    state_from_total = f"reduce({days}, 0D, (sum, d) -> sum + {squared_deviation}, squares -> {next_state})"
    return f"reduce({days}, 0D, (sum, d) -> sum + d.count_day, total -> {state_from_total})"
