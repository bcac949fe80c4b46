"""Time series gaps: detect outages and interpolate short gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.clock import NO_OFFSET, in_seconds, slot_time
from roadtally.functions.expressions import alias_columns
from roadtally.operators.breaks import find_breaks, successive_slots
from roadtally.operators.site_days import is_complete
from roadtally.operators.slots import pack_hours
from roadtally.operators.tally import SlotAggregator
from roadtally.study import STANDARD_DAY, ServiceDay

MAX_FILL_SLOTS = 3


def find_outages(records: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Find each station's pairs of consecutive timestamps that are more than one slot length apart.

    Timestamps within a slot are always closer than that, so only the min and max per slot are
    needed. This pre-aggregation also removes skew from stations shared by many controllers.
    """
    packed_hours = pack_hours(
        records,
        ["station"],
        day,
        earliest="min(slot_offset)",
        latest="max(slot_offset)",
    )
    gaps = find_breaks(
        packed_hours, ["station"], day, "{after}.earliest <= {before}.latest"
    )
    drift_seconds = in_seconds("after.earliest - before.latest")
    return gaps.select(
        "station",
        *alias_columns(
            last_seen=slot_time(day, "slot", "before.latest"),
            next_seen=slot_time(day, "slot + distance", "after.earliest"),
            gap_minutes=f"(distance * {day.slot_minutes * 60} + {drift_seconds}) / 60",
            missing_slots="if(after.earliest > before.latest, distance, distance - 1)",
        ),
    )


def interpolate_gaps(
    records: DataFrame,
    day: ServiceDay = STANDARD_DAY,
    max_gap_slots: int = MAX_FILL_SLOTS,
) -> DataFrame:
    """Linearly interpolate the flow for each slot in a site's gaps of up to ``max_gap_slots``.

    Only records aligned to a slot boundary are used, and duplicates within a slot are averaged.
    """
    aligned = records.filter(f"slot_offset = {NO_OFFSET}")
    gaps = find_breaks(
        pack_hours(aligned, SITE_COLUMNS, day, flow="avg(total_flow)"),
        SITE_COLUMNS,
        day,
    )
    missing_slots = gaps.filter(f"distance <= {max_gap_slots + 1}").selectExpr(
        "*", "explode(sequence(1, distance - 1)) AS step"
    )
    return missing_slots.select(
        slot_time(day, "slot + step").alias("timestamp"),
        *SITE_COLUMNS,
        *alias_columns(
            filled_flow=_linear_interpolation_sql("before.flow", "after.flow"),
            gap_slots="int(distance - 1)",
        ),
    )


def complete_days_with_fills(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Return site-days that are complete as received or after interpolating ``filled_slots``.

    An interpolated slot adds flow but no samples, so a gap-filled day has slightly less weight.
    Days that are already complete are unchanged, even if a misaligned record covers a slot.
    The input is scanned once: each observed slot is exploded into itself and the fills after it.
    """
    keys = (*SITE_COLUMNS, "slot_offset")
    slot_aggs = {
        "total": "sum(total_flow)",
        "copies": "count(*)",
        "samples": "sum(samples)",
    }
    slot_pairs = successive_slots(
        pack_hours(records, keys, day, **slot_aggs), keys, day
    )
    fill_count = f"if(slot_offset = {NO_OFFSET} AND distance <= {MAX_FILL_SLOTS + 1}, distance - 1, 0)"
    filled_flow = _linear_interpolation_sql(
        "before.total / before.copies", "after.total / after.copies"
    )
    all_slots = slot_pairs.selectExpr(
        "*", f"explode(sequence(0, int({fill_count}))) AS step"
    ).selectExpr(
        *keys,
        "step > 0 AS is_fill",
        f"date_add(service_date, int((slot + step) div {day.slots_per_day})) AS service_date",
        f"(slot + step) % {day.slots_per_day} AS slot",
        f"if(step > 0, {filled_flow}, before.total) AS total_flow",
        "if(step > 0, 0, before.samples) AS samples",
    )
    subtotals = SlotAggregator((*SITE_DAY_COLUMNS, "is_fill"), day.spans).of(all_slots)
    was_complete = f"NOT is_fill AND {is_complete(day)}"

    def daily_total_sql(value: str) -> str:
        return f"coalesce(sum({value}) FILTER (WHERE {was_complete}), sum({value}))"

    measure_columns = (
        name for span in day.spans for name in (span.count, span.samples, span.periods)
    )
    daily_aggs = alias_columns(
        **{name: daily_total_sql(name) for name in measure_columns},
        filled_slots=daily_total_sql("if(is_fill, periods_day, 0)"),
    )
    return (
        subtotals.groupBy(*SITE_DAY_COLUMNS).agg(*daily_aggs).filter(is_complete(day))
    )


def _linear_interpolation_sql(start: str, end: str) -> str:
    return f"{start} + ({end} - {start}) * step / distance"
