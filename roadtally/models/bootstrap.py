"""Percentile bootstrap confidence intervals for the weighted mean (Efron, 1979)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import alias_columns
from roadtally.functions.weighting import weighted_mean

RESAMPLES = 2000


def bootstrap_intervals(
    valid_days: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute each site's weighted mean daily count and its bootstrap confidence interval.

    A site's days (at most one per study date) are collected into an array and resampled there, so
    resamples are never exploded into rows. The result does not depend on partitioning or retries.
    """
    site_stats = valid_days.groupBy(*SITE_COLUMNS).agg(
        *alias_columns(
            days="count(*)",
            weighted_mean=weighted_mean("count_day", "samples_day"),
            series="array_sort(collect_list(struct(service_date, count_day, samples_day)))",
        )
    )
    bounds = _make_resampler(confidence, n_resamples, seed)(
        "series.count_day", "series.samples_day"
    )
    return site_stats.withColumn("bounds", bounds).selectExpr(
        *SITE_COLUMNS,
        "days",
        "weighted_mean",
        "bounds[0] AS lower_bound",
        "bounds[1] AS upper_bound",
    )


def _make_resampler(
    confidence: float, n_resamples: int, seed: int
) -> Callable[..., Column]:
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<double>")
    def compute_bounds(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        # Draw counts per resample and day, cached for reuse by sites with the same number of days.
        draws: dict[int, np.ndarray] = {}

        def compute_interval(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
            n_days = len(counts)
            if n_days not in draws:
                rng = np.random.default_rng([seed, n_days])
                draws[n_days] = rng.multinomial(
                    n_days, [1 / n_days] * n_days, n_resamples
                ).astype(float)
            means = (draws[n_days] @ (counts * weights)) / (draws[n_days] @ weights)
            return np.quantile(means, quantiles, method="inverted_cdf").clip(
                counts.min(), counts.max()
            )

        for counts, weights in batches:
            yield pd.Series(list(map(compute_interval, counts, weights)), dtype=object)

    return compute_bounds
