"""Find stuck detectors that repeatedly report the same flow."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.clock import slot_time
from roadtally.functions.expressions import alias_columns, over
from roadtally.operators.sequences import assign_run_ids
from roadtally.operators.slots import (
    SITE_DAY_KEY,
    SITE_KEY,
    pack_hours,
    unpack_hours,
    with_site_key,
)
from roadtally.study import STANDARD_DAY, ServiceDay


def find_stuck_runs(records: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Find runs of identical flows, spaced exactly one slot apart, that last at least an hour.

    A missing slot or a misaligned timestamp ends a run; a date boundary does not. Runs are found
    per day, and only the few that are long enough or touch a day boundary are merged across days.
    """
    packed_hours = pack_hours(
        records, (*SITE_COLUMNS, "slot_offset"), day, flow="max(total_flow)"
    )
    daily_runs = _find_runs_within_days(
        unpack_hours(_filter_candidate_hours(with_site_key(packed_hours), day))
    )
    meets_min_length = f"slots >= {day.slots_per_hour}"
    candidate_runs = daily_runs.filter(
        f"{meets_min_length} OR slot = 0 OR slot + slots = {day.slots_per_day}"
    ).select(
        *SITE_DAY_KEY,
        "station_length",
        "flow",
        "slots",
        *alias_columns(
            run_start=slot_time(day, "slot", "slot_offset"),
            run_end=slot_time(day, "slot + slots - 1", "slot_offset"),
        ),
    )
    window = over(SITE_KEY, "run_start")
    continues_run = (
        f"service_date > lag(service_date) {window} AND flow = lag(flow) {window} "
        f"AND run_start = lag(run_end) {window} + INTERVAL {day.slot_minutes} MINUTES"
    )
    run_aggs = alias_columns(
        station_length="max(station_length)",
        run_start="min(run_start)",
        run_end="max(run_end)",
        slots="sum(slots)",
        stuck_flow="max(flow)",
    )
    with_run_ids = assign_run_ids(candidate_runs, SITE_KEY, "run_start", continues_run)
    merged_runs = with_run_ids.groupBy(*SITE_KEY, "stretch").agg(*run_aggs)
    return merged_runs.filter(meets_min_length).select(
        *SITE_COLUMNS, "run_start", "run_end", "slots", "stuck_flow"
    )


def _filter_candidate_hours(packed_hours: DataFrame, day: ServiceDay) -> DataFrame:
    """Keep packed hours that could overlap an hour-long run, including their misaligned timestamps.

    Such a run fully covers the first or second half of some clock hour, and ends within an hour
    of the last half-hour it covers. That half-hour may be in the previous or next day.
    """
    slots_per_hour = day.slots_per_hour
    midpoint = day.slots_per_hour // 2

    def is_constant_sql(start: int, stop: int) -> str:
        return " AND ".join(
            ["true", *(f"flow[{n}] = flow[{start}]" for n in range(start, stop))]
        )

    has_constant_half = f"({is_constant_sql(0, midpoint)}) OR ({is_constant_sql(midpoint, slots_per_hour)})"
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {slots_per_hour} FOLLOWING"
    last_flagged_hour = (
        f"max(flat_at) {over(SITE_DAY_KEY, 'first_slot', frame)} AS last_flat"
    )
    at_day_boundary = f"first_slot IN (0, {day.slots_per_day - slots_per_hour})"
    return (
        packed_hours.selectExpr(
            "*", f"if({has_constant_half}, first_slot, NULL) AS flat_at"
        )
        .selectExpr("*", last_flagged_hour)
        .filter(f"last_flat >= first_slot - {slots_per_hour} OR {at_day_boundary}")
        .select(*packed_hours.columns)
    )


def _find_runs_within_days(slots: DataFrame) -> DataFrame:
    """Return the first slot of each run within a site-day, with the run length as ``slots``."""
    window = over(SITE_DAY_KEY, "slot, slot_offset")

    def is_same_run_sql(window_func: str, step: int) -> str:
        return (
            f"{window_func}(slot) {window} = slot + {step} AND {window_func}(flow) {window} = flow "
            f"AND {window_func}(slot_offset) {window} = slot_offset"
        )

    with_boundaries = slots.selectExpr(
        "*",
        f"({is_same_run_sql('lag', -1)}) IS NOT TRUE AS opens",
        f"({is_same_run_sql('lead', 1)}) IS NOT TRUE AS closes",
    )
    run_length = f"if(closes, 1, lead(slot) {window} - slot + 1) AS slots"
    return (
        with_boundaries.filter("opens OR closes")
        .selectExpr("*", run_length)
        .filter("opens")
    )
