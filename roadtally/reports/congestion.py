"""Detect congestion events across adjacent mainline stations and over time.

A cell is a five-minute interval in which a station is congested. An event is a connected component
of cells, with edges between consecutive intervals at one station and between adjacent stations in
the same interval. During an event, counts reflect road capacity rather than demand.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from roadtally.columns import MAINLINE, ROAD_COLUMNS
from roadtally.functions.clock import floor_minutes
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.validity import is_usable
from roadtally.operators.components import connected_components, relabel
from roadtally.operators.sequences import with_running_aggregates
from roadtally.sources.folders import ScratchSpace

CONGESTION_THRESHOLD_MPH = 35
CELL_MINUTES = 5
CELL_INTERVAL = f"INTERVAL {CELL_MINUTES} MINUTES"


def find_congestion_events(
    readings: DataFrame,
    inventory: DataFrame,
    as_of: date,
    threshold_mph: float = CONGESTION_THRESHOLD_MPH,
) -> DataFrame:
    """Return one row per congestion event, with its origin, start time and extent.

    Station locations come from the inventory on ``as_of``. Each station's cells are first grouped
    into consecutive runs, so the graph only needs edges between runs at adjacent stations.
    """
    with ScratchSpace(readings.sparkSession) as scratch:
        intervals = scratch.store(_find_slow_intervals(readings, threshold_mph))
        stations = _get_mainline_stations(
            intervals.select("station").distinct(), inventory, as_of
        )
        cells = intervals.filter("cell_start IS NOT NULL").join(stations, "station")
        cells = scratch.store(_with_run_ids(cells))

        neighbour_cells = cells.selectExpr(
            "station AS neighbour", "cell_start", "run AS neighbour_run"
        )
        edges = cells.join(neighbour_cells, ["neighbour", "cell_start"]).select(
            "run", "neighbour_run"
        )
        by_event = relabel(cells, "run", connected_components(edges, scratch)).groupBy(
            *ROAD_COLUMNS, "run"
        )
        event_aggs = alias_columns(
            first_station="run.station",
            event_start="run.cell_start",
            event_end=f"max(cell_start) + {CELL_INTERVAL}",
            cells="count(*)",
            stations="count(DISTINCT station)",
            min_postmile="min(postmile)",
            max_postmile="max(postmile)",
            min_speed="min(speed)",
        )
        return ScratchSpace(readings.sparkSession).store(
            by_event.agg(*event_aggs).drop("run")
        )


def _find_slow_intervals(readings: DataFrame, threshold_mph: float) -> DataFrame:
    """Return each station's cells, plus one row with a null ``cell_start`` for uncongested records."""
    cell_start = when(
        col("avg_speed") < threshold_mph, floor_minutes("timestamp", CELL_MINUTES)
    )
    valid_readings = readings.filter(is_usable()).filter("avg_speed > 0")
    by_interval = valid_readings.groupBy("station", cell_start.alias("cell_start"))
    return by_interval.agg(*alias_columns(speed="min(avg_speed)"))


def _get_mainline_stations(
    reporting_stations: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Return reporting mainline stations, with the previous one on the road as ``neighbour``."""
    latest_entry = f"max(struct(valid_from, entry_id, {', '.join(ROAD_COLUMNS)}, lane_type, postmile))"
    by_station = inventory.filter(col("valid_from") <= as_of).groupBy("station")
    locations = (
        by_station.agg(*alias_columns(entry=latest_entry))
        .select("station", "entry.*")
        .dropna()
    )
    mainline = locations.filter(f"lane_type = '{MAINLINE}'").join(
        reporting_stations, "station", "semi"
    )
    sort_keys = ("postmile", "station")
    with_previous = with_running_aggregates(
        mainline, ROAD_COLUMNS, sort_keys, before=("max", "struct(postmile, station)")
    )
    return with_previous.selectExpr(
        "station", *ROAD_COLUMNS, "postmile", "before.station AS neighbour"
    )


def _with_run_ids(cells: DataFrame) -> DataFrame:
    """Add a ``run`` ID of (start time, station), so an event's minimum ID identifies its origin."""
    window = over(["station"], "cell_start")
    continues_run = (
        f"lag(cell_start) {window} + {CELL_INTERVAL} = cell_start AS continues"
    )
    run_start = f"max(if(continues, NULL, cell_start)) {window} AS cell_start"
    flagged_cells = cells.selectExpr("*", continues_run)
    return flagged_cells.selectExpr(
        *cells.columns, f"struct({run_start}, station) AS run"
    )
