"""Impute a period's count from the day's other periods and the district's other sites."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.robust import clamp, log_count
from roadtally.operators.joins import null_safe_join
from roadtally.sources.folders import materialize
from roadtally.study import STANDARD_DAY, ServiceDay, SlotSpan

# Normal day-to-day variation is within about 10%. Larger deviations indicate faults and are clipped.
TYPICAL_DEVIATION = 0.1


def estimate_period(
    site_days_df: DataFrame,
    period_name: str,
    test_from: date,
    day: ServiceDay = STANDARD_DAY,
) -> DataFrame:
    """Train on the days before ``test_from`` and estimate the period from that date onward.

    In log space, each other period gives an estimate based on the site's typical ratio to the
    target period. Their median, ``consensus``, is robust to one faulty period. A ridge regression
    learns how much to adjust it towards each estimate and towards one from other sites that day.

    ``baseline_count`` is the site's unadjusted training mean, included as a benchmark.
    """
    target_period = {period.name: period for period in day.periods}[period_name]
    other_periods = [period for period in day.periods if period != target_period]
    estimates_df = _with_peer_estimate(
        materialize(
            _with_site_estimates(site_days_df, target_period, other_periods, test_from)
        )
    )
    deviation = clamp("guess - consensus", -TYPICAL_DEVIATION, TYPICAL_DEVIATION)
    estimates_df = estimates_df.withColumn(
        "leanings", F.expr(f"transform(guesses, guess -> {deviation})")
    )

    weights = _fit_weights(estimates_df.filter("is_training"))
    correction = "".join(
        f" + {weight!r}D * leanings[{i}]" for i, weight in enumerate(weights)
    )
    return estimates_df.filter("NOT is_training").selectExpr(
        *SITE_DAY_COLUMNS,
        "actual_count",
        "baseline_count",
        f"greatest(expm1(consensus{correction}), 0) AS estimated_count",
    )


def _with_site_estimates(
    site_days_df: DataFrame,
    target_period: SlotSpan,
    other_periods: list[SlotSpan],
    test_from: date,
) -> DataFrame:
    """Add an estimate from each of the other periods, dropping sites without training data."""
    is_training = f"service_date < DATE '{test_from}'"
    log_target = log_count(target_period.count)

    def aggregate_training(agg_func: str, expr: str) -> str:
        return f"{agg_func}(if({is_training}, {expr}, NULL)) {over(SITE_COLUMNS)}"

    estimates = ", ".join(
        f"{log_other} + {aggregate_training('median', f'{log_target} - {log_other}')}"
        for log_other in (log_count(period.count) for period in other_periods)
    )
    lower_mid = (len(other_periods) - 1) // 2
    upper_mid = len(other_periods) // 2
    return (
        site_days_df.selectExpr(
            *SITE_DAY_COLUMNS,
            f"{is_training} AS is_training",
            f"{target_period.count} AS actual_count",
            f"{log_target} AS actual",
            f"{aggregate_training('avg', target_period.count)} AS baseline_count",
            f"{aggregate_training('median', log_target)} AS usual",
            f"array({estimates}) AS guesses",
        )
        .filter("baseline_count IS NOT NULL")
        .selectExpr(
            "*",
            f"(sort_array(guesses)[{lower_mid}] + sort_array(guesses)[{upper_mid}]) / 2 AS consensus",
        )
    )


def _with_peer_estimate(site_days_df: DataFrame) -> DataFrame:
    """Append an estimate based on the same-day residuals of the district's other sites.

    Residuals are summed as decimals so that subtracting a site's own residual is exact and does
    not leak its target value.
    """
    join_keys = ("district", "service_date")
    residual = f"cast({clamp('actual - usual', -2 * TYPICAL_DEVIATION, 2 * TYPICAL_DEVIATION)} AS decimal(7, 6))"
    site_days_df = site_days_df.withColumn("surprise", F.expr(residual))
    districts_df = site_days_df.groupBy(*join_keys).agg(
        *alias_columns(surprises="sum(surprise)", sites="count(*)")
    )
    peer_estimate = "usual + double(surprises - surprise) / sites"
    joined_df = null_safe_join(site_days_df, districts_df, join_keys)
    return joined_df.withColumn(
        "guesses", F.expr(f"array_append(guesses, {peer_estimate})")
    )


def _fit_weights(train_df: DataFrame) -> list[float]:
    """Fit ridge weights for ``leanings``; return an empty list if the residuals do not vary."""
    features_df = train_df.select(
        *alias_columns(
            features=array_to_vector("leanings"),
            label=clamp("actual - consensus", -TYPICAL_DEVIATION, TYPICAL_DEVIATION),
            volume="exp(usual)",
        )
    )
    features_df = materialize(features_df)
    if not features_df.selectExpr("max(label) - min(label) > 1e-6").first()[0]:
        return []
    ridge = LinearRegression(
        weightCol="volume", regParam=0.01, fitIntercept=False, solver="normal"
    )
    return ridge.fit(features_df).coefficients.toArray().tolist()
