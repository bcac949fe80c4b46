"""Streaming sessionization and status monitoring for stations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import floor_minutes
from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.validity import is_identified, is_usable
from roadtally.operators.calendar import distinct_dates
from roadtally.operators.sequences import assign_run_ids
from roadtally.sources.folders import ScratchSpace, cached
from roadtally.sources.tables import StoredTable
from roadtally.streaming.runner import is_batch_committed, start_table_stream

SESSION_GAP_MINUTES = 30
INACTIVITY_MINUTES = 60


def build_partial_sessions(
    readings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate usable records per station into time buckets too short to contain a session gap.

    This bounds the number of rows per station and day, regardless of how many records it sends.
    """
    interval = floor_minutes("timestamp", gap_minutes).alias("interval_start")
    aggregations = alias_columns(
        session_start="min(timestamp)",
        session_end="max(timestamp)",
        records="count(*)",
        flow="sum(total_flow)",
    )
    partial_sessions = (
        readings.filter(is_usable()).groupBy("station", interval).agg(*aggregations)
    )
    return partial_sessions.drop("interval_start")


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a station's partial or full sessions that overlap or are within ``gap_minutes``."""
    order_by = "session_start, session_end"
    preceding_window = over(
        ["station"], order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    within_gap = f"session_start <= max(session_end) {preceding_window} + INTERVAL {gap_minutes} MINUTES"
    aggregations = alias_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        records="sum(records)",
        flow="sum(flow)",
    )
    with_run_ids = assign_run_ids(sessions, ["station"], order_by, within_gap)
    return with_run_ids.groupBy("station", "stretch").agg(*aggregations).drop("stretch")


def follow_sessions(
    readings: DataFrame,
    table: StoredTable,
    gap_minutes: int = SESSION_GAP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of open and closed station sessions, merging those a late record connects.

    Sessions are partitioned by end date. Each batch rewrites only the partitions of the sessions
    it updates or creates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with ScratchSpace(batch_df.sparkSession) as scratch:
                sessions, dates = _compute_session_updates(
                    batch_df, table, gap_minutes, scratch
                )
                table.replace(table.gathered(sessions), dates, {"batch": batch_id})

    return start_table_stream(readings, table, process_batch, every=every)


def find_mergeable_sessions(
    sessions: DataFrame, new_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sessions within ``gap_minutes`` of a new session for the same station."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    merge_bounds = new_sessions.selectExpr(
        "station AS reporter",
        f"session_start - {gap} AS opens",
        f"session_end + {gap} AS closes",
    )
    join_condition = (
        "station = reporter AND session_end >= opens AND session_start <= closes"
    )
    return sessions.join(merge_bounds, expr(join_condition), "semi")


def _compute_session_updates(
    batch_df: DataFrame, table: StoredTable, gap_minutes: int, scratch: ScratchSpace
) -> tuple[DataFrame, set[date]]:
    """Return all sessions on changed dates, and those dates. Only affected ones are re-merged."""

    def merge_with_end_date(partial_sessions: DataFrame) -> DataFrame:
        sessions = merge_sessions(partial_sessions, gap_minutes)
        return sessions.withColumn("end_date", expr("date(session_end)"))

    new_sessions = scratch.store(
        merge_with_end_date(build_partial_sessions(batch_df, gap_minutes))
    )
    dates = distinct_dates(new_sessions, "end_date")
    if not dates or not table.exists():
        return new_sessions, dates
    min_date_df = new_sessions.selectExpr(
        f"date(min(session_start) - INTERVAL {gap_minutes} MINUTES)"
    )
    (min_date,) = min_date_df.first()
    candidates = table.read([day for day in table.date_versions() if day >= min_date])
    affected = scratch.store(
        find_mergeable_sessions(candidates, new_sessions, gap_minutes)
    )
    dates |= distinct_dates(affected, "end_date")
    unchanged = table.read(dates).join(affected, ["station", "session_start"], "anti")
    return (
        merge_with_end_date(affected.unionByName(new_sessions)).unionByName(unchanged),
        dates,
    )


def aggregate_station_activity(readings: DataFrame) -> DataFrame:
    """Compute record counts and latest timestamps per station from streaming or batch readings."""
    identified = readings.filter(is_identified()).withColumn("usable", is_usable())
    return identified.groupBy("station").agg(
        *alias_columns(
            records="count(*)",
            usable_records="count_if(usable)",
            last_seen="max(timestamp)",
            last_usable="max(if(usable, timestamp, NULL))",
        )
    )


def with_status(
    activity: DataFrame, silence_minutes: int = INACTIVITY_MINUTES
) -> DataFrame:
    """Add ``status`` relative to the feed's latest record, so a feed stall marks none as silent."""
    recency_check = f">= newest - INTERVAL {silence_minutes} MINUTES"
    status_expr = (
        f"CASE WHEN last_usable {recency_check} THEN 'ok' "
        f"WHEN last_seen {recency_check} THEN 'unusable' ELSE 'silent' END AS status"
    )
    latest_timestamp = activity.agg(F.max("last_seen")).scalar()
    return activity.withColumn("newest", latest_timestamp).selectExpr(
        *activity.columns, status_expr
    )


def follow_station_status(
    readings: DataFrame,
    table: StoredTable,
    silence_minutes: int = INACTIVITY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the station status table. Spark's state store holds one row per station.

    Each batch overwrites the whole table, since a station's status can change without new records.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as activity:
            table.replace(
                with_status(activity, silence_minutes), notes={"batch": batch_id}
            )

    return start_table_stream(
        aggregate_station_activity(readings), table, process_batch, "complete", every
    )
