"""Detect breaks in a slot time series without exploding the packed hours that have none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.functions.expressions import over
from roadtally.operators.slots import explode_filled_positions, slot_arrays
from roadtally.study import ServiceDay


def find_breaks(
    packed_df: DataFrame,
    keys: Sequence[str],
    day: ServiceDay,
    continuity_condition: str = "true",
) -> DataFrame:
    """Find the breaks between consecutive non-null slots in each series identified by ``keys``.

    A slot's *entry* is a struct of its packed aggregates. Two adjacent slots are continuous if
    their entries satisfy the SQL template ``continuity_condition``, which refers to them as
    ``{before}`` and ``{after}``. The result has the ``service_date``, ``slot`` and entry ``before``
    each break, the entry ``after`` it, and their ``distance`` in slots.

    The window processes one row per key and hour, regardless of the number of records.
    """
    array_cols = slot_arrays(packed_df)
    last_position = day.slots_per_hour - 1

    def is_continuous(before: str, after: str) -> str:
        both_present = f"{before}.{array_cols[0]} IS NOT NULL AND {after}.{array_cols[0]} IS NOT NULL"
        return f"({both_present} AND {continuity_condition.format(before=before, after=after)})"

    entries = [
        *(_entry(array_cols, position) for position in range(last_position + 1)),
        "next_entry",
    ]
    has_no_breaks = " AND ".join(
        [
            f"next_position = {last_position + 1}",
            *map(is_continuous, entries, entries[1:]),
        ]
    )
    candidates_df = _with_next_entry(packed_df, keys, day).filter(
        f"({has_no_breaks}) IS NOT TRUE"
    )
    pairs_df = _consecutive_slot_pairs(candidates_df, keys, day)
    return pairs_df.filter(
        f"distance > 1 OR (distance = 1 AND NOT {is_continuous('before', 'after')})"
    )


def successive_slots(
    packed_df: DataFrame, keys: Sequence[str], day: ServiceDay
) -> DataFrame:
    """Pair every non-null slot with the next one, using the same schema as ``find_breaks``.

    ``after`` and ``distance`` are null for the last slot of each key.
    """
    return _consecutive_slot_pairs(_with_next_entry(packed_df, keys, day), keys, day)


def _consecutive_slot_pairs(
    hourly_df: DataFrame, keys: Sequence[str], day: ServiceDay
) -> DataFrame:
    array_cols = slot_arrays(hourly_df)
    when_clauses = (
        f"WHEN position < {i} AND {array_cols[0]}[{i}] IS NOT NULL THEN {i}"
        for i in range(day.slots_per_hour)
    )
    return (
        explode_filled_positions(hourly_df)
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS following")
        .selectExpr(
            *keys,
            "service_date",
            "first_slot + position AS slot",
            f"{_entry(array_cols, 'position')} AS before",
            f"if(following IS NULL, next_entry, {_entry(array_cols, 'following')}) AS after",
            "coalesce(following, next_position) - position AS distance",
        )
    )


def _with_next_entry(
    packed_df: DataFrame, keys: Sequence[str], day: ServiceDay
) -> DataFrame:
    """Add the first entry after each hour and its offset in slots from the start of that hour."""
    array_cols = slot_arrays(packed_df)
    when_clauses = (
        f"WHEN {array_cols[0]}[{i}] IS NOT NULL THEN {i}"
        for i in range(day.slots_per_hour)
    )
    hourly_df = packed_df.selectExpr(
        "*",
        f"xxhash64({', '.join(keys)}) AS key_hash",
        f"unix_date(service_date) * {day.slots_per_day}L + first_slot AS serial",
        f"CASE {' '.join(when_clauses)} END AS first_filled",
    )
    ordered_window = over(("key_hash", *keys), "serial")
    return hourly_df.selectExpr(
        *packed_df.columns,
        f"lead(serial + first_filled) {ordered_window} - serial AS next_position",
        f"lead({_entry(array_cols, 'first_filled')}) {ordered_window} AS next_entry",
    )


def _entry(array_cols: Sequence[str], position: int | str) -> str:
    return f"struct({', '.join(f'get({name}, {position}) AS {name}' for name in array_cols)})"
