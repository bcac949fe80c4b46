"""Tests for the default table location used when a job has no target path."""

from __future__ import annotations

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roadtally.plans.tables import holiday_calendar
from roadtally.sources.folders import new_tables_folder


def test_job_writes_to_warehouse_by_default(spark, sample_data):
    warehouse = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path
    files = holiday_calendar(spark, sample_data).inputFiles()
    assert files and all(urlparse(file).path.startswith(warehouse) for file in files)


@pytest.mark.parametrize(
    ("warehouse", "expected"),
    [
        ("hdfs:///data/spark-warehouse", "hdfs:///data/spark-warehouse/"),
        ("file:/home/analyst/spark-warehouse", "hdfs:///scratch/"),
    ],
)
def test_falls_back_to_checkpoint_dir_only_for_default_warehouse(warehouse, expected):
    conf = {
        "spark.sql.warehouse.dir": warehouse,
        "spark.checkpoint.dir": "hdfs:///scratch",
    }
    session = SimpleNamespace(conf=conf, sparkContext=None)
    assert new_tables_folder(session).path.startswith(expected)
