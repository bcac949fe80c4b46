"""Tests that ingestion jobs write most readings without shuffling or sorting them."""

from __future__ import annotations

import pytest

from roadtally.plans.registry import JOBS
from tests.volume import READINGS, OUT_OF_RANGE_READINGS, measure_shuffle_and_spill

DEDUPLICATION_JOBS = [
    "latest_record_upsert",
    "stream_drop_resent_records",
]


@pytest.mark.parametrize("job", DEDUPLICATION_JOBS)
def test_readings_with_unique_keys_are_not_shuffled(spark, tmp_path, job):
    metrics = measure_shuffle_and_spill(JOBS[job], spark, tmp_path)
    assert metrics["shuffled_rows"] < len(READINGS) / 4
    assert metrics["spilled_bytes"] == 0


BRONZE_LOAD_JOBS = [
    "full_refresh_withdrawn_files",
    "dataset_catalog",
    "bronze_ingest_restart",
    "bronze_schema_drift",
    "raw_to_gold_update",
    "bronze_ingest",
    "add_month_flow",
    "gold_refresh_late_files",
    "named_tables_stay_current",
    "expectation_history",
]


@pytest.mark.parametrize("job", BRONZE_LOAD_JOBS)
def test_multi_date_files_load_into_bronze_without_sorting(spark, tmp_path, job):
    assert measure_shuffle_and_spill(JOBS[job], spark, tmp_path)["spilled_bytes"] == 0


OUT_OF_RANGE_DATE_JOBS = [
    "dataset_catalog",
    "bronze_schema_drift",
    "raw_to_gold_update",
    "bronze_ingest",
    "add_month_flow",
    "gold_refresh_late_files",
    "expectation_history",
    "named_tables_stay_current",
]


@pytest.mark.parametrize("job", OUT_OF_RANGE_DATE_JOBS)
def test_out_of_range_dates_do_not_trigger_sort_of_other_readings(spark, tmp_path, job):
    assert (
        measure_shuffle_and_spill(JOBS[job], spark, tmp_path, OUT_OF_RANGE_READINGS)[
            "spilled_bytes"
        ]
        == 0
    )
