"""Detect lasting level shifts in site counts, such as after a loop failure or a recalibration.

Counts are compared as logarithms rounded to thousandths. A shift therefore represents a ratio,
and medians are exact and have low-cardinality input regardless of the number of sites per district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.robust import log_count
from roadtally.operators.joins import null_safe_join
from roadtally.sources.folders import ScratchSpace, materialize

MIN_SEGMENT_DAYS = 3
MIN_SITES = 3
# A significant shift is at least about 10% of the count and SHIFT_SCORE_THRESHOLD times its uncertainty.
MIN_SHIFT_SIZE = 100
SHIFT_SCORE_THRESHOLD = 8


def find_level_shifts(
    valid_days: DataFrame, min_segment_days: int = MIN_SEGMENT_DAYS
) -> DataFrame:
    """Find each site's best-fitting change point and flag whether the shift is significant.

    District-wide date effects are removed first. Each segment's level is the median of at least
    ``min_segment_days`` days, so it is robust to a single faulty day. The change point is the
    earliest date that minimises total absolute deviation. If ``is_real`` is true, the site's
    average mixes two levels.
    """
    series_agg = alias_columns(
        days="sort_array(collect_list(struct(service_date, level)))"
    )
    site_series = (
        _remove_date_effects(valid_days).groupBy(*SITE_COLUMNS).agg(*series_agg)
    )
    split_points = (
        f"explode(sequence({min_segment_days}, size(days) - {min_segment_days})) AS cut"
    )
    candidate_splits = (
        site_series.filter(f"size(days) >= {2 * min_segment_days}")
        .selectExpr("*", split_points)
        .selectExpr(
            *SITE_COLUMNS,
            "days[cut].service_date AS shift_date",
            "sort_array(slice(days.level, 1, cut)) AS before",
            "sort_array(slice(days.level, cut + 1, size(days))) AS after",
        )
        .selectExpr(
            "*", f"{_median_sql('before')} AS old", f"{_median_sql('after')} AS new"
        )
        .selectExpr(
            "*",
            f"sort_array({_absolute_deviations_sql('before', 'old')} || {_absolute_deviations_sql('after', 'new')}) AS errors",
        )
        .selectExpr("*", "reduce(errors, 0D, (sum, error) -> sum + error) AS misfit")
    )
    rank = f"row_number() {over(SITE_COLUMNS, 'misfit, shift_date')} AS rank"
    uncertainty = f"{_median_sql('errors')} * sqrt(1 / size(before) + 1 / size(after))"
    return (
        candidate_splits.selectExpr("*", rank)
        .filter("rank = 1")
        .selectExpr(
            *SITE_COLUMNS,
            "shift_date",
            "bigint(size(before)) AS days_before",
            "bigint(size(after)) AS days_after",
            "expm1(old / 1000) AS level_before",
            "expm1(new / 1000) AS level_after",
            f"abs(new - old) >= greatest({MIN_SHIFT_SIZE}, {SHIFT_SCORE_THRESHOLD} * {uncertainty}) AS is_real",
        )
    )


def _remove_date_effects(valid_days: DataFrame) -> DataFrame:
    """Subtract, per district and date, the median deviation of sites from their own median."""
    levels = valid_days.selectExpr(
        *SITE_COLUMNS, "service_date", f"rint(1000 * {log_count('count_day')}) AS level"
    )
    levels = materialize(
        levels.selectExpr("*", f"median(level) {over(SITE_COLUMNS)} AS usual")
    )
    join_keys = ("district", "service_date")
    effect_agg = alias_columns(
        effect=f"if(count(*) >= {MIN_SITES}, median(level - usual), 0)"
    )
    date_effects = ScratchSpace(valid_days.sparkSession).store(
        levels.groupBy(*join_keys).agg(*effect_agg)
    )
    with_effects = null_safe_join(levels, date_effects, join_keys)
    return with_effects.selectExpr(
        *SITE_COLUMNS, "service_date", "level - effect AS level"
    )


def _median_sql(sorted_array: str) -> str:
    return f"({sorted_array}[(size({sorted_array}) - 1) div 2] + {sorted_array}[size({sorted_array}) div 2]) / 2"


def _absolute_deviations_sql(levels: str, centre: str) -> str:
    return f"transform({levels}, level -> abs(level - {centre}))"
