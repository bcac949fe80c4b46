"""Helpers for conditional broadcast, null-safe and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadtally.functions.expressions import alias_columns, over
from roadtally.sources.folders import materialize

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Intended for materialized DataFrames with a few fixed-width columns. Larger inputs fall back
    to a shuffle join, with the same result.
    """
    return broadcast(df) if df.count() <= max_rows else df


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping one copy of each join key."""
    right_keys = {key: f"right_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), expr(join_condition), how
    )
    return joined_df.drop(*right_keys.values())


def with_inventory_entry(
    df: DataFrame, inventory_df: DataFrame, date_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``entry``, the station's inventory entry as of the date in ``date_col``.

    It is a struct of ``valid_from``, ``entry_id`` and ``fields``, or null if the station has no
    entry yet. Ties on ``valid_from`` are broken by the highest ``entry_id``.

    Both sides are first unioned and aggregated to one row per station and date. This avoids joining
    each row to all of its station's entries, and avoids skew from stations with many rows.
    """
    df = materialize(df)
    lookup_keys_df = df.selectExpr("station", f"{date_col} AS day", "true AS asked")
    entry_expr = f"struct(valid_from, entry_id, {', '.join(fields)}) AS entry"
    entries_df = inventory_df.selectExpr("station", "valid_from AS day", entry_expr)
    timeline_df = (
        lookup_keys_df.unionByName(entries_df, allowMissingColumns=True)
        .groupBy("station", "day")
        .agg(*alias_columns(asked="bool_or(asked)", entry="max(entry)"))
    )
    effective_entry = f"max(entry) {over(['station'], 'day')} AS entry"
    as_of_df = timeline_df.selectExpr(
        "station", f"day AS {date_col}", "asked", effective_entry
    )
    return df.join(
        as_of_df.filter("asked").drop("asked"), ["station", date_col], "left"
    )
