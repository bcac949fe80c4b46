"""Jobs that replay archived readings through a streaming query and return its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadtally import datasets
from roadtally.columns import RECORD_COLUMNS, ROAD_COLUMNS, SITE_DAY_COLUMNS
from roadtally.plans.inputs import resolve_output_folder
from roadtally.silver import SilverLayer
from roadtally.sources.archive import Archive
from roadtally.sources.replay import replay
from roadtally.sources.tables import StoredTable
from roadtally.streaming.counts import follow_rolling_flow, follow_silver
from roadtally.streaming.resends import follow_distinct_readings
from roadtally.streaming.stations import follow_sessions, follow_station_status
from roadtally.study import AUTUMN_2025, Study

ACTIVITY_COLUMNS = ("timestamp", "station", "samples", "total_flow")


def stream_silver_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update counts for complete weekdays, with no cutoff for late records."""
    archive = Archive(spark, data_dir)
    silver = SilverLayer(resolve_output_folder(spark, target), study.day)
    start_query = partial(
        follow_silver, silver=silver, holidays=archive.holidays(), study=study
    )
    replay(archive, RECORD_COLUMNS, silver.tallies.location, start_query)
    count_columns = (span.count for span in study.day.spans)
    return silver.table.read().select(*SITE_DAY_COLUMNS, *count_columns, "samples_day")


def stream_drop_resent_records(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate resent records in the stream and write each distinct reading once."""
    table = StoredTable(
        resolve_output_folder(spark, target), datasets.DISTINCT_READINGS
    )
    return _replay_into_table(
        table, data_dir, RECORD_COLUMNS, follow_distinct_readings
    ).select(*RECORD_COLUMNS)


def stream_rolling_freeway_flow(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Track mainline flow by freeway and direction in one-hour windows sliding every 15 minutes."""
    table = StoredTable(resolve_output_folder(spark, target), datasets.ROLLING_FLOW)
    columns = (*ACTIVITY_COLUMNS, *ROAD_COLUMNS, "lane_type")
    return _replay_into_table(table, data_dir, columns, follow_rolling_flow).drop(
        "window_date"
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Sessionize each station's readings, merging sessions that a late record connects."""
    table = StoredTable(
        resolve_output_folder(spark, target), datasets.REPORTING_SESSIONS
    )
    return _replay_into_table(table, data_dir, ACTIVITY_COLUMNS, follow_sessions).drop(
        "end_date"
    )


def stream_station_status(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain a status table showing which stations send no records or only unusable ones."""
    table = StoredTable(resolve_output_folder(spark, target), datasets.STATION_STATUS)
    return _replay_into_table(table, data_dir, ACTIVITY_COLUMNS, follow_station_status)


def _replay_into_table(
    table: StoredTable,
    data_dir: str,
    columns: Sequence[str],
    start_query: Callable[..., StreamingQuery],
) -> DataFrame:
    archive = Archive(table.location.spark, data_dir)
    replay(archive, columns, table.location, partial(start_query, table=table))
    return table.read()
