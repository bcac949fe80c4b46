"""Tests for resuming jobs on existing tables as new files are added to the archive."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from roadtally.plans.definitions import load_sql_definition
from roadtally.plans.registry import JOBS
from roadtally.sources.archive import STATION_READINGS, Archive
from roadtally.sources.folders import HadoopPath
from roadtally.sources.replay import LandingZone
from tests.rows import deliver, reading, values
from tests.volume import measure_shuffle_and_spill

# Maps each job to the columns that report its previous state and therefore differ after a resume.
RESUMABLE_JOBS = {
    "stream_silver_counts": [],
    "stream_station_status": [],
    "stream_rolling_freeway_flow": [],
    "stream_reporting_sessions": [],
    "stream_drop_resent_records": [],
    "bronze_ingest": [],
    "bronze_schema_drift": [],
    "raw_to_gold_update": [],
    "add_month_flow": [],
    "latest_record_upsert": [],
    "gold_refresh_late_files": ["old_count_day", "old_number_of_weekdays"],
}


def test_interrupted_delivery_completes_on_retry(spark, root, tmp_path, monkeypatch):
    rows = [reading("2025-09-30 12:00"), reading("2025-10-01 12:00")]
    deliver(tmp_path / f"{STATION_READINGS}.parquet", rows)
    landing_zone = LandingZone(root, Archive(spark, str(tmp_path)))
    original_move_to = HadoopPath.move_to

    def fail_on_october_move(source, destination):
        if "/2025/10/" in destination.path:
            raise InterruptedError
        original_move_to(source, destination)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", fail_on_october_move)
        landing_zone.deliver(STATION_READINGS)
    paths = landing_zone.deliver(STATION_READINGS).values()
    delivered_df = spark.read.parquet(*paths, recursiveFileLookup=True)
    assert values(delivered_df, "source_folder") == ["2025/09", "2025/10"]


def test_multi_month_archive_is_delivered_without_sort_spill(spark, root, tmp_path):
    def deliver_and_read(session, data_dir):
        landing_zone = LandingZone(
            HadoopPath(session, root.path), Archive(session, data_dir)
        )
        paths = landing_zone.deliver(STATION_READINGS).values()
        assert len(paths) == 7
        return session.read.parquet(*paths, recursiveFileLookup=True)

    earlier_rows = [reading(f"2025-{month:02d}-15 12:00") for month in range(1, 7)]
    assert (
        measure_shuffle_and_spill(deliver_and_read, spark, tmp_path, earlier_rows)[
            "spilled_bytes"
        ]
        == 0
    )


def test_file_modified_after_delivery_raises_error(spark, root, tmp_path):
    readings_dir = tmp_path / f"{STATION_READINGS}.parquet"
    rows = [reading("2025-09-30 12:00")]
    delivered_path = deliver(readings_dir, rows)
    landing_zone = LandingZone(root, Archive(spark, str(tmp_path)))
    landing_zone.deliver(STATION_READINGS)
    shutil.copy(
        deliver(tmp_path / "other", [*rows, reading("2025-10-01 12:00")]),
        delivered_path,
    )
    with pytest.raises(ValueError, match="has changed"):
        landing_zone.deliver(STATION_READINGS)


@pytest.mark.parametrize("job", ["bronze_ingest", "stream_reporting_sessions"])
def test_empty_archive_produces_empty_table(spark, tmp_path, job):
    deliver(tmp_path / f"{STATION_READINGS}.parquet", [])
    assert JOBS[job](spark, str(tmp_path)).isEmpty()
