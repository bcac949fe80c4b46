"""Checks for timestamps misaligned with slot boundaries: all-day clock skew and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_DAY_COLUMNS
from roadtally.functions.clock import NO_OFFSET, in_seconds
from roadtally.functions.expressions import alias_columns
from roadtally.operators.site_days import is_complete
from roadtally.operators.tally import SlotAggregator, distinct_timestamp_count_sql
from roadtally.study import STANDARD_DAY, ServiceDay


def find_clock_faults(records: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Find site-days with misaligned timestamps and report whether those make the day incomplete.

    A site-day's clock offset is its most frequent slot offset, with ties broken by the smallest.
    Timestamps at any other offset are outliers, counted in ``strays``. A constant offset passes
    the completeness check, but a day with outliers rarely does.
    """
    timestamp_counts = (
        f"{distinct_timestamp_count_sql(span)} AS {span.periods}" for span in day.spans
    )
    partial_aggregates = SlotAggregator(SITE_DAY_COLUMNS, day.spans).partial(records)
    offsets = partial_aggregates.selectExpr(
        *SITE_DAY_COLUMNS, "slot_offset", *timestamp_counts
    )
    offset_struct = f"struct(-periods_day AS rank, slot_offset, periods_day, {is_complete(day)} AS whole)"
    site_days = offsets.groupBy(*SITE_DAY_COLUMNS).agg(
        *alias_columns(clock=f"min({offset_struct})", latest_offset="max(slot_offset)"),
        *alias_columns(**{span.periods: f"sum({span.periods})" for span in day.spans}),
    )
    return site_days.filter(f"latest_offset > {NO_OFFSET}").select(
        *SITE_DAY_COLUMNS,
        *alias_columns(
            offset_seconds=in_seconds("clock.slot_offset"),
            timestamps="periods_day",
            strays="periods_day - clock.periods_day",
            is_complete=is_complete(day),
            is_complete_without_strays="clock.whole",
        ),
    )
