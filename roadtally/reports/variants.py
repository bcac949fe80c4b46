"""Weighted average variants: alternative day selections, time bands and observation thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, explode, expr, lit, weekday

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.clock import day_name
from roadtally.functions.expressions import alias_columns
from roadtally.functions.weighting import weighted_count, weighted_mean, round_count
from roadtally.operators.averages import weighted_counts
from roadtally.operators.tally import SlotAggregator
from roadtally.study import MINUTES_PER_DAY, STANDARD_DAY, ServiceDay, SlotSpan

OBSERVED_THRESHOLDS = (50, 75, 90, 100)


def averages_of_complete_periods(
    site_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Average each span over the days on which it is complete, regardless of the other spans."""
    day_counts = {
        f"days_{span.suffix}": f"count_if({span.is_complete})" for span in day.spans
    }
    return site_days.groupBy(*SITE_COLUMNS).agg(
        *weighted_counts(day), *alias_columns(**day_counts)
    )


def averages_with_fills(
    filled_days: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Average counts per site over complete and gap-filled days, with interpolation statistics."""
    fill_aggs = alias_columns(
        number_of_weekdays="count(*)",
        repaired_days="count_if(filled_slots > 0)",
        filled_slots="sum(filled_slots)",
    )
    return filled_days.groupBy(*SITE_COLUMNS).agg(*weighted_counts(day), *fill_aggs)


def average_of_weekday_averages(valid_days: DataFrame) -> DataFrame:
    """Compute each site's daily average with equal weight for each day of the week.

    Fridays are busier than Mondays, so ``weighted_mean`` is biased towards the days a site has
    data for. ``balanced_mean`` averages each day of the week first.
    """
    weekday_totals = valid_days.groupBy(*SITE_COLUMNS, weekday("service_date")).agg(
        *alias_columns(
            days="count(*)",
            weighted="sum(count_day * samples_day)",
            samples="sum(samples_day)",
        )
    )
    return weekday_totals.groupBy(*SITE_COLUMNS).agg(
        *alias_columns(
            days_of_week="count(*)",
            fewest_days="min(days)",
            most_days="max(days)",
            weighted_mean="sum(weighted) / sum(samples)",
            balanced_mean="avg(weighted / samples)",
        )
    )


def explode_window_dates(windows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Explode each analysis period into its service dates to allow an equi-join on date."""
    dates = windows.filter("first_date <= last_date").selectExpr(
        "analysis_period",
        "days_of_week",
        "explode(sequence(first_date, last_date)) AS service_date",
    )
    matching_dates = dates.filter(
        array_contains("days_of_week", day_name("service_date"))
    )
    non_holiday_dates = matching_dates.join(
        holidays, expr("service_date = holiday_date"), "left_anti"
    )
    return non_holiday_dates.drop("days_of_week")


def averages_by_window(
    complete_days: DataFrame,
    windows: DataFrame,
    holidays: DataFrame,
    day: ServiceDay = STANDARD_DAY,
) -> DataFrame:
    """Average counts per analysis period and site. A site-day can belong to several periods."""
    window_days = complete_days.join(
        explode_window_dates(windows, holidays), "service_date"
    )
    average_aggs = (*weighted_counts(day), *alias_columns(number_of_days="count(*)"))
    return window_days.groupBy("analysis_period", *SITE_COLUMNS).agg(*average_aggs)


def averages_by_band(
    records: DataFrame, bands: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Average counts per time band and site, over the days on which the band is complete.

    The day is split at every band boundary and records are pre-aggregated per span. The spans are
    then joined to the bands that contain them, so overlapping bands do not fan out the records.
    """
    spans = _split_at_band_boundaries(bands, day)
    span_structs = ", ".join(
        f"struct({span.slots.start} AS first_slot, {span.count} AS flow, {span.samples} AS samples, "
        f"{span.periods} AS seen)"
        for span in spans
    )
    span_totals = (
        SlotAggregator(SITE_DAY_COLUMNS, spans)
        .of(records)
        .selectExpr(*SITE_DAY_COLUMNS, f"inline(array({span_structs}))")
    )

    band_keys = ("band_id", "scheme", "band_name")
    slot_count = f"int(pmod(end_minute - start_minute, {MINUTES_PER_DAY}) div {day.slot_minutes})"
    start_slot = f"int((start_minute - {day.opening_minute}) div {day.slot_minutes})"
    slots = f"transform(sequence(0, {slot_count} - 1), n -> pmod({start_slot} + n, {day.slots_per_day}))"
    band_slots = bands.selectExpr(
        *band_keys, f"{slot_count} AS length", f"explode({slots}) AS first_slot"
    )

    band_days = (
        span_totals.join(band_slots, "first_slot")
        .groupBy(*band_keys, "length", *SITE_DAY_COLUMNS)
        .agg(*alias_columns(flow="sum(flow)", samples="sum(samples)", seen="sum(seen)"))
    )
    average = round_count(weighted_mean("flow", "samples"))
    by_band_and_site = band_days.filter("seen = length").groupBy(
        *band_keys, *SITE_COLUMNS
    )
    return by_band_and_site.agg(
        *alias_columns(number_of_days="count(*)", average_count=average)
    )


def _split_at_band_boundaries(bands: DataFrame, day: ServiceDay) -> list[SlotSpan]:
    """Split the day into spans at band boundaries, collecting at most one row per minute of the day."""
    boundaries = bands.selectExpr("explode(array(start_minute, end_minute)) AS minute")
    distinct_minutes = boundaries.selectExpr(
        f"pmod(minute, {MINUTES_PER_DAY})"
    ).distinct()
    minutes = {minute for (minute,) in distinct_minutes.collect()}
    if any(minute % day.slot_minutes for minute in minutes):
        raise ValueError(f"band edges must be multiples of {day.slot_minutes} minutes")
    split_points = sorted({0, day.slots_per_day, *map(day.slot_at, minutes)})
    return [
        SlotSpan(f"from_{start}", range(start, stop))
        for start, stop in zip(split_points, split_points[1:])
    ]


def averages_by_threshold(
    valid_days: DataFrame,
    day: ServiceDay = STANDARD_DAY,
    thresholds: Sequence[int] = OBSERVED_THRESHOLDS,
) -> DataFrame:
    """Average counts per site and threshold, over days whose percent observed meets the threshold."""
    meets_threshold = "average_percent_observed >= threshold"
    with_thresholds = valid_days.withColumn("threshold", explode(lit(list(thresholds))))
    return with_thresholds.groupBy(*SITE_COLUMNS, "threshold").agg(
        *alias_columns(
            days_total="count(*)",
            days_qualified=f"count_if({meets_threshold})",
            count_day=weighted_count(day.whole, meets_threshold),
            count_all_days=weighted_count(day.whole),
        )
    )
