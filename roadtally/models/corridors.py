"""Balance counts along a road so that inflow equals outflow in every segment.

A segment runs from one counted mainline station to the next and includes the ramps between them.
The balanced counts are the non-negative values that minimize the sum of ``change ** 2 / count``,
so larger counts absorb more of a discrepancy. Adjusting an uncounted ramp has almost no penalty,
so it absorbs any discrepancy it can explain.

At the optimum each segment has a ``price`` (its Lagrange multiplier), and every count is derived
from the adjacent prices. A price depends only on its two neighbours, so a road of any length can
be partitioned into blocks. Each block is solved exactly with its boundary prices fixed, and reports
the sensitivity of its boundary flows to them. That leaves one small system per road for the
boundary prices. A single-block road takes one iteration, and a longer road takes two unless
non-negativity constraints become active.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame

from roadtally.columns import MAINLINE, OFF_RAMP, ON_RAMP, ROAD_COLUMNS
from roadtally.functions.expressions import alias_columns
from roadtally.models.segment_prices import (
    RESPONSE,
    UNCOUNTED_VARIANCE,
    move_boundaries,
    solve_block,
)
from roadtally.reports.network import with_upstream_aggregates
from roadtally.sources.folders import ScratchSpace
from roadtally.workers import distribute_package

BLOCK_SEGMENTS = 10_000


def balance_counts(
    stations: DataFrame, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Return a balanced row per counted mainline station and per ramp of ``get_corridor_stations``.

    ``segment`` numbers a road's mainline stations from 1 in the direction of travel; a ramp takes
    the number of the nearest one at or upstream of it. Ramps before the first or after the last
    mainline station cannot be balanced, so they keep their observed count, which may be null.
    """
    is_mainline = f"lane_type = '{MAINLINE}'"
    eligible_df = stations.where(f"count IS NOT NULL OR NOT {is_mainline}")
    upstream_df = with_upstream_aggregates(
        eligible_df, passed=("sum", f"int({is_mainline})")
    )
    segmented_df = upstream_df.selectExpr(
        "*", f"coalesce(passed, 0) + int({is_mainline}) AS segment"
    )
    solved_df = _solve(_build_segments(segmented_df), block_segments)

    signed_price = f"if(lane_type = '{ON_RAMP}', price, -price)"
    balanced_count = f"""CASE
        WHEN {is_mainline} THEN flow
        WHEN count IS NOT NULL THEN greatest(count, 0) * greatest(1 + coalesce({signed_price}, 0), 0)
        WHEN is_closed THEN {UNCOUNTED_VARIANCE}D * greatest({signed_price}, 0)
    END"""
    return segmented_df.join(solved_df, [*ROAD_COLUMNS, "segment"], "left").selectExpr(
        *ROAD_COLUMNS,
        "segment",
        "station",
        "lane_type",
        "postmile",
        "count AS observed_count",
        f"{balanced_count} AS balanced_count",
        f"{balanced_count} - count AS adjustment",
        "count IS NULL AND is_closed IS TRUE AS is_estimated",
    )


def _build_segments(segmented_df: DataFrame) -> DataFrame:
    """Aggregate each mainline station and its downstream ramps into one unsolved segment row."""
    aggs = {}
    for prefix, lane_type in (
        ("mainline", MAINLINE),
        ("on", ON_RAMP),
        ("off", OFF_RAMP),
    ):
        aggs[f"{prefix}_count"] = (
            f"sum(if(lane_type = '{lane_type}', greatest(count, 0), 0))"
        )
        aggs[f"{prefix}_uncounted"] = (
            f"count_if(lane_type = '{lane_type}' AND count IS NULL)"
        )
    return (
        segmented_df.where("segment > 0")
        .groupBy(*ROAD_COLUMNS, "segment")
        .agg(*alias_columns(**aggs))
    )


def _solve(segments_df: DataFrame, block_segments: int) -> DataFrame:
    """Compute each segment's ``price``, mainline ``flow`` and whether a downstream station closes it."""
    distribute_package(segments_df.sparkSession)
    scratch = ScratchSpace(segments_df.sparkSession)
    block_keys = [*ROAD_COLUMNS, "block"]
    boundary_cols = ("start_price", "end_price", "last_price")
    initial_values = (
        f"0D AS {name}" for name in ("price", "flow", *boundary_cols, *RESPONSE)
    )
    unsolved_df = segments_df.selectExpr(
        "*", f"(segment - 1) div {block_segments} AS block", *initial_values
    )
    converged_dfs = []
    schema = unsolved_df.schema.toNullable()
    for iteration in itertools.count():
        solved_df = scratch.store(
            unsolved_df.groupBy(*block_keys).applyInPandas(solve_block, schema)
        )
        boundaries_df = solved_df.where("inflow IS NOT NULL").selectExpr(
            *block_keys,
            *boundary_cols,
            *RESPONSE,
            f"{iteration} AS passes",
            "segment AS last",
            "false AS settled",
        )
        updated_df = scratch.store(
            boundaries_df.groupBy(*ROAD_COLUMNS).applyInPandas(
                move_boundaries, boundaries_df.schema
            )
        )
        joined_df = solved_df.drop(*boundary_cols).join(
            updated_df.select(*block_keys, *boundary_cols, "last", "settled"),
            block_keys,
        )
        output_cols = (
            *ROAD_COLUMNS,
            "segment",
            "price",
            "flow",
            "segment < last AS is_closed",
        )
        converged_dfs.append(joined_df.where("settled").selectExpr(*output_cols))
        if updated_df.where("NOT settled").isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        unsolved_df = joined_df.where("NOT settled").drop("last", "settled")
