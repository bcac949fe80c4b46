"""Streaming aggregations of readings: the silver table and the rolling freeway flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from roadtally.columns import MAINLINE, ROAD_COLUMNS
from roadtally.functions.clock import floor_minutes
from roadtally.functions.expressions import alias_columns
from roadtally.functions.validity import is_usable
from roadtally.operators.calendar import distinct_dates, study_dates
from roadtally.silver import SilverLayer
from roadtally.sources.folders import cached
from roadtally.sources.tables import StoredTable
from roadtally.streaming.runner import is_batch_committed, start_table_stream
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study


def follow_silver(
    readings: DataFrame,
    silver: SilverLayer,
    holidays: DataFrame,
    study: Study = AUTUMN_2025,
    every: str | None = None,
) -> StreamingQuery:
    """Stream into silver, adding completed days and removing those that gain an extra timestamp.

    The stored aggregates serve as state. Each batch reads and rewrites only the dates it contains.
    """
    dates = distinct_dates(study_dates(holidays, study))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(silver.tallies, batch_id):
            silver.absorb(batch_df, {"batch": batch_id})
        silver.refresh(dates)

    return start_table_stream(readings, silver.tallies, process_batch, every=every)


def compute_window_sums(
    readings: DataFrame, window_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Compute partial sums of mainline records and flow per road and sliding window.

    Records are pre-aggregated per slide interval, so only those sums are replicated across windows.
    """
    mainline = readings.filter(is_usable()).filter(f"lane_type = '{MAINLINE}'")
    grouped = mainline.groupBy(
        *ROAD_COLUMNS, floor_minutes("timestamp", slide_minutes).alias("step_start")
    )
    partial_sums = grouped.agg(
        *alias_columns(records="count(*)", flow="sum(total_flow)")
    )
    window = F.window(
        "step_start", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    bounds = alias_columns(window_start=window.start, window_end=window.end)
    return partial_sums.select(*ROAD_COLUMNS, *bounds, "records", "flow")


def compute_rolling_flow(
    partial_sums: DataFrame, day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Total ``compute_window_sums``. ``hourly_rate`` is mean flow per record, scaled to an hour."""
    return partial_sums.groupBy(*ROAD_COLUMNS, "window_start", "window_end").agg(
        *alias_columns(
            records="sum(records)",
            flow="sum(flow)",
            hourly_rate=f"{day.slots_per_hour} * sum(flow) / sum(records)",
        )
    )


def follow_rolling_flow(
    readings: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of ``compute_rolling_flow`` results, updating windows for late records.

    Windows never close, so Spark's state store would grow without bound. Instead, each batch is
    merged into the stored windows for the dates it affects.
    """

    def with_window_date(windows: DataFrame) -> DataFrame:
        return windows.withColumn("window_date", expr("date(window_start)"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        with cached(with_window_date(compute_window_sums(batch_df))) as partial_sums:
            dates = distinct_dates(partial_sums, "window_date")
            updated_windows = compute_rolling_flow(
                table.with_stored(partial_sums, dates)
            )
            table.replace(
                table.gathered(with_window_date(updated_windows)),
                dates,
                {"batch": batch_id},
            )

    return start_table_stream(readings, table, process_batch, every=every)
