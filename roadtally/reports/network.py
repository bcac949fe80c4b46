"""Road network reports on average counts: exports, rollups, rankings and upstream comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from roadtally.columns import MAINLINE, OFF_RAMP, ON_RAMP, ROAD_COLUMNS, SITE_COLUMNS
from roadtally.functions.expressions import alias_columns, over
from roadtally.operators.joins import with_inventory_entry
from roadtally.operators.sequences import with_running_aggregates

DEFAULT_TOP_N = 5
# Postmiles increase northbound and eastbound.
IS_DECREASING_POSTMILE = "direction_of_travel IN ('S', 'W')"


def with_station_details(averages: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join each site's daily average to its inventory entry as of its last service date."""
    detail_columns = ("station_name", "postmile", "lanes")
    counts = averages.select(*SITE_COLUMNS, "last_service_date", "count_day")
    return with_inventory_entry(
        counts, inventory, "last_service_date", detail_columns
    ).selectExpr(
        *counts.columns,
        *(f"entry.{name}" for name in ("entry_id", *detail_columns)),
        "if(entry.lanes > 0, count_day / entry.lanes, NULL) AS count_per_lane",
    )


def roll_up_vehicle_miles(valid_days: DataFrame) -> DataFrame:
    """Roll up vehicle miles by district, freeway and direction, with subtotals and a grand total.

    ``depth`` is the number of columns a row is grouped by, distinguishing subtotals from null keys.
    """
    rollup_keys = ("district", *ROAD_COLUMNS)
    by_site = valid_days.filter("station_length > 0").groupBy(*SITE_COLUMNS)
    site_miles = by_site.agg(
        *alias_columns(days="count(*)", miles="sum(count_day) * station_length")
    )
    rollup_aggs = alias_columns(
        depth=f"int({len(rollup_keys)} - bit_count(grouping_id()))",
        sites="count(*)",
        site_days="sum(days)",
        total_miles="sum(miles)",
        weekday_miles="sum(miles / days)",
    )
    totals = site_miles.rollup(*rollup_keys).agg(*rollup_aggs)
    return totals.select(
        "depth", *rollup_keys, "sites", "site_days", "total_miles", "weekday_miles"
    )


def rank_busiest(averages: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top`` busiest sites per district and lane type. Ties share a rank and are kept.

    Spark pushes the ``rank`` limit down to each task before the shuffle, so a large district only
    shuffles its candidate rows.
    """
    rank = f"rank() {over(['district', 'lane_type'], 'count_day DESC')} AS count_rank"
    ranked = averages.selectExpr(*SITE_COLUMNS, "count_day", "number_of_weekdays", rank)
    return ranked.filter(f"count_rank <= {top}")


def get_corridor_stations(
    valid_days: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Return the inventory's mainline and ramp stations on ``as_of``, with their mean daily ``count``.

    ``position`` is the postmile, signed so that it increases in the direction of travel. ``count``
    is null for a station with no valid days.
    """
    location_columns = (*ROAD_COLUMNS, "lane_type", "postmile")
    latest_entry = f"max(struct(valid_from, entry_id, {', '.join(location_columns)}))"
    by_station = inventory.filter(f"valid_from <= DATE '{as_of}'").groupBy("station")
    locations = (
        by_station.agg(*alias_columns(entry=latest_entry))
        .select("station", *(f"entry.{name}" for name in location_columns))
        .dropna()
        .filter(f"lane_type IN ('{MAINLINE}', '{ON_RAMP}', '{OFF_RAMP}')")
        .selectExpr(
            "*", f"if({IS_DECREASING_POSTMILE}, -postmile, postmile) AS position"
        )
    )
    counts = valid_days.groupBy("station").agg(*alias_columns(count="avg(count_day)"))
    return locations.join(counts, "station", "left")


def with_upstream_aggregates(
    stations: DataFrame, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over upstream stations; see ``with_running_aggregates``.

    At the same postmile, mainline stations sort before ramps. Remaining ties use ``tie_break``:
    station number order, reversed for directions with decreasing postmiles.
    """
    with_sort_keys = stations.selectExpr(
        "*",
        f"lane_type != '{MAINLINE}' AS is_ramp",
        f"if({IS_DECREASING_POSTMILE}, ~station, station) AS tie_break",
    )
    return with_running_aggregates(
        with_sort_keys, ROAD_COLUMNS, ("position", "is_ramp", "tie_break"), **aggregates
    )


def compare_with_upstream(stations: DataFrame) -> DataFrame:
    """Compare each mainline count with the upstream count plus the net ramp flow between them.

    Each station with a count is assigned to the segment of its nearest upstream mainline station,
    which avoids joining every ramp to every segment of its road.
    """
    is_mainline = f"lane_type = '{MAINLINE}'"
    with_upstream = with_upstream_aggregates(
        stations.filter("count IS NOT NULL"),
        upstream=(
            "max",
            f"if({is_mainline}, struct(position, tie_break, station, count), NULL)",
        ),
    )

    def ramp_flow_sql(lane_type: str) -> str:
        return f"sum(if(lane_type = '{lane_type}' AND position > upstream.position, count, 0))"

    by_segment = with_upstream.filter("upstream IS NOT NULL").groupBy(
        *ROAD_COLUMNS, *alias_columns(upstream_station="upstream.station")
    )
    segment_totals = by_segment.agg(
        *alias_columns(
            downstream_station=f"max(station) FILTER (WHERE {is_mainline})",
            upstream_count="max(upstream.count)",
            downstream_count=f"max(count) FILTER (WHERE {is_mainline})",
            on_flow=ramp_flow_sql(ON_RAMP),
            off_flow=ramp_flow_sql(OFF_RAMP),
        )
    )
    bounded_segments = segment_totals.filter("downstream_station IS NOT NULL")
    return bounded_segments.selectExpr(
        "*", "upstream_count + on_flow - off_flow AS expected_count"
    )
