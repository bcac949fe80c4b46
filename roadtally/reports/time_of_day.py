"""Time-of-day reports: hourly averages, quarter-hour counts, peak hours and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadtally.columns import MAINLINE, ROAD_COLUMNS, SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.clock import slot_time, time_period
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.weighting import weighted_mean
from roadtally.operators.site_days import is_complete
from roadtally.operators.slots import (
    SITE_KEY,
    complete_day_series,
    sum_over_slots,
    with_site_key,
)
from roadtally.operators.tally import SlotAggregator
from roadtally.study import STANDARD_DAY, ServiceDay, SlotSpan


def get_hourly_spans(day: ServiceDay = STANDARD_DAY) -> list[SlotSpan]:
    """Return the slot spans for clock hours 0 to 23, in that order."""
    start_slots = {f"h{hour}": day.slot_at(hour * 60) for hour in range(24)}
    return [
        SlotSpan(name, range(start, start + day.slots_per_hour))
        for name, start in start_slots.items()
    ]


def complete_days_by_hour(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Aggregate complete site-days in one pass, with columns for each span in ``get_hourly_spans``."""
    return (
        SlotAggregator(SITE_DAY_COLUMNS, (*day.periods, *get_hourly_spans(day)))
        .of(records)
        .filter(is_complete(day))
    )


def compute_hourly_averages(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute the weighted average count and daily share per site and clock hour over complete days."""
    hour_structs = ", ".join(
        f"struct({hour} AS hour_of_day, {span.count} AS flow, {span.samples} AS samples)"
        for hour, span in enumerate(get_hourly_spans(day))
    )
    group_keys = (*SITE_KEY, "station_length")
    complete_days = with_site_key(complete_days_by_hour(records, day)).repartition(
        *SITE_KEY
    )
    hourly_counts = complete_days.selectExpr(
        *group_keys, f"inline(array({hour_structs}))"
    ).filter("samples > 0")
    averages = hourly_counts.groupBy(*group_keys, "hour_of_day").agg(
        *alias_columns(days="count(*)", average_count=weighted_mean("flow", "samples"))
    )
    share = f"try_divide(average_count, sum(average_count) {over(SITE_KEY)}) AS share"
    return averages.selectExpr(
        *SITE_COLUMNS, "hour_of_day", "days", "average_count", share
    )


def find_peak_hours(records: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Find the busiest rolling hour of each complete site-day, breaking ties by earliest start."""
    slots_per_hour = day.slots_per_hour
    hour_flow = sum_over_slots(day, lambda n: f"flows[first + {n}]")
    rolling_flows = f"transform(sequence(0, {day.slots_per_day - slots_per_hour}), first -> {hour_flow})"
    peaks = (
        complete_day_series(records, day)
        .selectExpr("*", "transform(series, entry -> entry.flow) AS flows")
        .selectExpr("*", f"{rolling_flows} AS hour_flows")
        .selectExpr("*", "array_max(hour_flows) AS peak_flow")
        .selectExpr(
            *SITE_DAY_COLUMNS,
            "peak_flow",
            f"slice(series, int(array_position(hour_flows, peak_flow)), {slots_per_hour}) AS peak",
            "reduce(flows, 0D, (sum, flow) -> sum + flow) AS count_day",
        )
    )
    return peaks.select(
        *SITE_DAY_COLUMNS,
        slot_time(day, "peak[0].slot", "peak[0].slot_offset").alias("peak_start"),
        "peak_flow",
        "count_day",
        *alias_columns(
            k_factor="try_divide(peak_flow, count_day)",
            peak_hour_factor=f"try_divide(peak_flow / {slots_per_hour}, array_max(peak.flow))",
        ),
    )


def count_quarter_hours(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Aggregate counts per site and clock quarter-hour, rebalanced by date for writing.

    Each hour's four quarters are kept in one row and exploded only after the last shuffle.
    """
    slots_per_quarter, remainder = divmod(day.slots_per_hour, 4)
    if remainder:
        raise ValueError("a quarter-hour must be a whole number of slots")
    quarters = [
        SlotSpan(f"q{n}", range(n * slots_per_quarter, (n + 1) * slots_per_quarter))
        for n in range(4)
    ]
    slot_in_hour = f"slot % {day.slots_per_hour}"
    hourly_rows = SlotAggregator(
        (*SITE_DAY_COLUMNS, "hour_slot"), quarters, slot=slot_in_hour
    ).of(records.withColumn("hour_slot", expr(f"slot - {slot_in_hour}")))
    quarter_structs = ", ".join(
        f"struct(hour_slot + {q.slots.start} AS slot, {q.count} AS flow, {q.samples} AS samples, "
        f"{q.periods} AS slots)"
        for q in quarters
    )
    intervals = hourly_rows.hint("rebalance", "service_date").selectExpr(
        *SITE_DAY_COLUMNS, f"inline(array({quarter_structs}))"
    )
    return intervals.filter("slots > 0").select(
        *SITE_COLUMNS,
        slot_time(day).alias("interval_start"),
        "service_date",
        time_period(day).alias("time_period"),
        "flow",
        "samples",
        "slots",
        *alias_columns(is_complete=f"slots = {slots_per_quarter}"),
    )


def compute_space_mean_speeds(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute mainline speed per road and period as vehicle miles divided by vehicle hours.

    An arithmetic mean of speeds would overweight high-speed, low-flow intervals.
    """
    valid_records = records.filter(
        f"lane_type = '{MAINLINE}' AND total_flow > 0 AND station_length > 0 AND avg_speed > 0"
    )
    totals = valid_records.groupBy(
        *ROAD_COLUMNS, time_period(day).alias("time_period")
    ).agg(
        *alias_columns(
            records="count(*)",
            vehicle_miles="sum(total_flow * station_length)",
            vehicle_hours="sum(total_flow * station_length / avg_speed)",
        )
    )
    return totals.selectExpr("*", "vehicle_miles / vehicle_hours AS speed")
