"""Deduplicate readings to their latest version, and compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.clock import slot_time
from roadtally.functions.expressions import (
    alias_columns,
    over,
    normalize_negative_zeros,
)
from roadtally.operators.portions import split_duplicate_candidates
from roadtally.operators.site_days import is_complete
from roadtally.operators.slots import pack_hours, unpack_hours
from roadtally.operators.tally import SlotAggregator
from roadtally.sources.folders import ScratchSpace
from roadtally.study import STANDARD_DAY, ServiceDay

# The latest version is the one that sorts highest on these columns, in order. Nulls sort lowest.
VERSION_ORDER_COLUMNS = ("delivered_at", "samples", "total_flow", "percent_observed")


def get_latest_records(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the latest record for each site and exact timestamp.

    Read the result before ``scratch`` is cleaned up. Duplicate candidates are shuffled once; all
    other records pass through without a shuffle.
    """
    candidates_df, unique_df = split_duplicate_candidates(records, scratch)
    # A leading numeric key resolves most sort comparisons and keeps a site's slots in order.
    sort_key = f"shiftleft(bigint(hash({', '.join(SITE_COLUMNS)})), 32) + slot AS place"
    latest_first = ", ".join(
        f"{name} DESC NULLS LAST" for name in VERSION_ORDER_COLUMNS
    )
    rank = f"row_number() {over(('place', 'portion', 'timestamp', *SITE_COLUMNS), latest_first)} AS rank"
    deduplicated_df = (
        candidates_df.selectExpr("*", sort_key).selectExpr("*", rank).filter("rank = 1")
    )
    columns = (
        "timestamp",
        *SITE_DAY_COLUMNS,
        "slot",
        "slot_offset",
        *VERSION_ORDER_COLUMNS,
    )
    latest_df = deduplicated_df.select(*columns).unionByName(unique_df.select(*columns))
    return latest_df.withColumns(normalize_negative_zeros("station_length"))


def get_deduplicated_complete_days(
    records: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Return counts and samples for complete site-days, using each record's latest version."""
    latest_df = _unpack_latest_records(_pack_latest_records(records, day), day)
    return (
        SlotAggregator(SITE_DAY_COLUMNS, day.spans)
        .of(latest_df)
        .filter(is_complete(day))
    )


def join_old_and_new(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key on either side, with ``in_old``, ``in_new``, ``old_*`` and ``new_*``.

    Equivalent to a null-safe full outer join. Each side must have at most one row per key.
    """
    tagged_df = old_df.selectExpr(*keys, *value_columns, "'old' AS side").unionByName(
        new_df.selectExpr(*keys, *value_columns, "'new' AS side")
    )
    agg_exprs = {}
    for side in ("old", "new"):
        agg_exprs[f"in_{side}"] = f"bool_or(side = '{side}')"
        for column in value_columns:
            agg_exprs[f"{side}_{column}"] = (
                f"max({column}) FILTER (WHERE side = '{side}')"
            )
    return tagged_df.groupBy(*keys).agg(*alias_columns(**agg_exprs))


def _pack_latest_records(records: DataFrame, day: ServiceDay) -> DataFrame:
    """Pack the latest version of each record into hourly arrays.

    ``max`` aggregates map-side and is unaffected by row order or duplicates.
    """
    latest_version = f"max(struct({', '.join(VERSION_ORDER_COLUMNS)}))"
    return pack_hours(
        records, (*SITE_COLUMNS, "slot_offset"), day, winner=latest_version
    )


def _unpack_latest_records(packed_df: DataFrame, day: ServiceDay) -> DataFrame:
    timestamp = slot_time(day, offset="slot_offset").alias("timestamp")
    return unpack_hours(packed_df).select(
        timestamp, *SITE_DAY_COLUMNS, "slot", "slot_offset", "winner.*"
    )
