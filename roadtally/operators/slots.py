"""Pack per-slot values into hourly arrays to reduce shuffle size.

Grouping by site and timestamp shuffles one row per record, most of it the repeated site key.
Packing computes the same aggregates as arrays in one row per hour. This still combines duplicates
map-side, shuffles a twelfth of the rows, and keeps adjacent slots together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import ArrayType

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.study import ServiceDay

# Site key optimized for consecutive windows and aggregations. The leading hash resolves most sort
# comparisons. The length is cast to a string because Spark reshuffles at every step when a key
# contains a floating-point column.
SITE_KEY = (
    "site_hash",
    *(name for name in SITE_COLUMNS if name != "station_length"),
    "length_text",
)
SITE_DAY_KEY = (*SITE_KEY, "service_date")


def with_site_key(df: DataFrame) -> DataFrame:
    """Add the derived columns that ``SITE_KEY`` requires."""
    key_columns = alias_columns(
        site_hash=xxhash64(*SITE_COLUMNS), length_text="string(station_length + 0D)"
    )
    return df.select("*", *key_columns)


def pack_hours(
    records: DataFrame,
    keys: Sequence[str],
    day: ServiceDay,
    *hourly_aggs: str,
    **slot_aggs: str,
) -> DataFrame:
    """Aggregate to one row per ``keys``, service date and hour, identified by ``first_slot``.

    Each of ``slot_aggs`` is a single SQL aggregate call and produces an array with one element per
    slot. The first must be null exactly where a slot has no record. ``hourly_aggs`` are aliased
    aggregates over the whole hour. Add ``slot_offset`` to the keys to distinguish exact timestamps.
    """
    slot_in_hour = f"slot % {day.slots_per_hour}"

    def build_slot_array(agg_expr: str) -> str:
        elements = (
            f"{agg_expr} FILTER (WHERE position = {n})"
            for n in range(day.slots_per_hour)
        )
        return f"array({', '.join(elements)})"

    indexed_df = records.selectExpr(
        "*", f"{slot_in_hour} AS position", f"slot - {slot_in_hour} AS first_slot"
    )
    array_columns = alias_columns(
        **{name: build_slot_array(agg_expr) for name, agg_expr in slot_aggs.items()}
    )
    return indexed_df.groupBy(*keys, "service_date", "first_slot").agg(
        *array_columns, *map(expr, hourly_aggs)
    )


def sum_over_slots(day: ServiceDay, build_term: Callable[[int], str]) -> str:
    """Return SQL that sums ``build_term(position)`` over the positions of a packed hour."""
    return " + ".join(map(build_term, range(day.slots_per_hour)))


def slot_arrays(packed_df: DataFrame) -> list[str]:
    """Return the names of the per-slot array columns."""
    return [
        field.name
        for field in packed_df.schema
        if isinstance(field.dataType, ArrayType)
    ]


def explode_filled_positions(packed_df: DataFrame) -> DataFrame:
    """Explode each packed hour into one row per ``position`` that has a record."""
    first_array = slot_arrays(packed_df)[0]
    exploded_df = packed_df.selectExpr(
        "*", f"posexplode({first_array}) AS (position, filled)"
    )
    return exploded_df.filter("filled IS NOT NULL")


def unpack_hours(packed_df: DataFrame) -> DataFrame:
    """Return one row per non-empty slot: the keys, ``service_date``, ``slot`` and aggregates."""
    array_columns = slot_arrays(packed_df)
    keys = [
        name for name in packed_df.columns if name not in ("first_slot", *array_columns)
    ]
    value_exprs = (f"{name}[position] AS {name}" for name in array_columns)
    return explode_filled_positions(packed_df).selectExpr(
        *keys, "first_slot + position AS slot", *value_exprs
    )


def complete_day_series(records: DataFrame, day: ServiceDay) -> DataFrame:
    """Return each complete site-day with a time-ordered ``series`` of slot, offset and flow.

    A day with more packed rows than slots must have too many timestamps. One extra row is enough
    to fail the completeness check, so no task shuffles or collects more than that for any day.
    """
    packed_df = pack_hours(
        records, (*SITE_COLUMNS, "slot_offset"), day, flow="sum(total_flow)"
    )
    row_number = (
        f"row_number() {over(SITE_DAY_KEY, 'first_slot, slot_offset')} AS number"
    )
    numbered_df = with_site_key(packed_df).selectExpr("*", row_number)
    capped_df = numbered_df.filter(f"number <= {day.slots_per_day + 1}")

    entries = "transform(flow, (flow, n) -> struct(first_slot + n AS slot, slot_offset, flow))"
    series = (
        f"sort_array(filter(flatten(collect_list({entries})), e -> e.flow IS NOT NULL))"
    )
    series_df = capped_df.groupBy(*SITE_DAY_KEY, "station_length").agg(
        *alias_columns(series=series)
    )
    period_bounds_match = " AND ".join(
        period.contains(f"get(series, {position}).slot")
        for period in day.periods
        for position in (period.slots[0], period.slots[-1])
    )
    complete_df = series_df.filter(
        f"size(series) = {day.slots_per_day} AND {period_bounds_match}"
    )
    return complete_df.select("service_date", *SITE_COLUMNS, "series")
