"""Tests for jobs that use the station inventory, on synthetic data with many ties and nulls."""

from __future__ import annotations

import random
import shutil

import pyarrow.parquet as pq
import pytest

from roadtally.plans.definitions import load_sql_definition
from roadtally.plans.registry import JOBS
from tests.compare import assert_same_rows, run_sql
from tests.rows import INVENTORY_FIELDS, DEFAULT_SITE, make_full_day, on, table

STATION_IDS = range(-20, 100)
DATES = ["2025-09-04", "2025-10-30"]
ENTRY_CHOICES = {
    "station": STATION_IDS,
    "valid_from": [*map(on, ["2024-01-01", *DATES, "2025-10-31", "2025-11-01"])],
    "direction_of_travel": ["N", "S", "W"] * 3 + ["s", None],
    "lane_type": ["ML"] * 5 + ["OR", "FR"] * 2 + ["HV", None],
    "postmile": [-1.0, 0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, None],
    "lanes": [-1, 0, 2, 3, None],
}


@pytest.fixture(scope="module")
def crowded_data(awkward_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(2)
    shutil.copytree(awkward_data, data_dir, dirs_exist_ok=True)
    days = (
        make_full_day(rng.choice(DATES), rng.randrange(20), station=station)
        for station in STATION_IDS
    )
    pq.write_table(
        table(row for day in days for row in day), data_dir / "station_readings.parquet"
    )
    entries = (
        DEFAULT_SITE
        | {"entry_id": i}
        | {name: rng.choice(choices) for name, choices in ENTRY_CHOICES.items()}
        for i in range(400)
    )
    pq.write_table(
        table(entries, INVENTORY_FIELDS), data_dir / "station_inventory.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "mainline_flow_balance",
        "gold_with_inventory",
        "inventory_mismatch",
        "busiest_sites",
    ],
)
def test_job_matches_sql_definition_with_inventory_ties_and_nulls(
    spark, crowded_data, job
):
    expected = run_sql(crowded_data, load_sql_definition(job))
    assert expected.num_rows >= 5
    assert_same_rows(JOBS[job](spark, crowded_data), expected)
