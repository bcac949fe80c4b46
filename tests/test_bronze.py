"""Tests for exactly-once streaming ingestion into bronze across failures and source changes."""

from __future__ import annotations

import os
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from roadtally.catalog import Namespace
from roadtally.sources.folders import HadoopPath
from roadtally.sources.tables import RevisionLog
from roadtally.streaming.bronze import BronzeTable
from tests.compare import assert_same_rows
from tests.rows import READING_FIELDS, deliver, make_df, reading, make_series, values
from tests.volume import OUT_OF_RANGE_READINGS

FIELDS_WITH_TRUCKS = READING_FIELDS | {"truck_flow": pa.float64()}


@pytest.fixture
def folders(tmp_path):
    return {"september": tmp_path / "09", "october": tmp_path / "10"}


def make_readings(*flows):
    return make_series("2025-09-04 12:00", flows)


def test_ingests_two_flows_exactly_once(spark, root, folders):
    september = [*make_readings(1, 2) * 2, reading(None), reading("2025-03-09 02:30")]
    october = [reading("2025-11-02 01:30", station=None)]
    deliver(folders["september"], september[:3])
    deliver(folders["september"] / "resent", september[3:])
    deliver(folders["october"], october)
    BronzeTable(root).ingest(folders, files_per_batch=1)
    description = BronzeTable(root).describe()
    BronzeTable(root).ingest(folders)
    assert BronzeTable(root).describe() == description
    assert_same_rows(BronzeTable(root).read(), make_df(spark, september + october))


@pytest.mark.parametrize("undated", [1, 5])
def test_batch_written_in_date_groups_preserves_all_rows(spark, root, folders, undated):
    rows = [
        *OUT_OF_RANGE_READINGS * 2,
        *make_readings(1, 2, 3),
        *[reading(None)] * undated,
    ]
    bronze = BronzeTable(root)
    deliver(folders["september"], rows)
    bronze.ingest({"september": folders["september"]})
    assert_same_rows(bronze.read(), make_df(spark, rows))


def test_task_count_scales_with_batch_size_on_a_single_core(spark, root, folders):
    session = spark.newSession()
    padded_fields = READING_FIELDS | {"padding": pa.binary()}
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for seed in range(3):
        # Pad with random bytes to get a large file without needing many rows.
        padding = random.Random(seed).randbytes(9 << 20)
        deliver(folders["september"], [reading(None, padding=padding)], padded_fields)
    bronze = BronzeTable(HadoopPath(session, root.path))
    bronze.ingest({"september": folders["september"]})
    assert len(bronze.read().inputFiles()) == bronze.read().count() == 3


def test_incremental_run_ingests_only_new_files_regardless_of_mtime(root, folders):
    bronze = BronzeTable(root)
    deliver(folders["september"], make_readings(1))
    folders["october"].mkdir()
    bronze.ingest(folders)
    initial_loads = bronze.loads()
    os.utime(deliver(folders["september"], make_readings(2)), (86_400, 86_400))
    deliver(folders["october"], make_readings(3))
    bronze.ingest(folders)
    assert (initial_loads, bronze.loads()) == (
        {"september": 1},
        {"september": 2, "october": 1},
    )
    assert values(bronze.read(), "total_flow") == [1, 2, 3]
    assert values(bronze.read(after=initial_loads), "total_flow") == [2, 3]


def test_new_column_is_null_in_existing_rows(root, folders):
    bronze = BronzeTable(root)
    for folder in folders.values():
        deliver(folder, make_readings(1))
    bronze.ingest(folders)
    deliver(folders["october"], [reading(None, truck_flow=4.0)], FIELDS_WITH_TRUCKS)
    bronze.ingest(folders)
    assert values(bronze.read(), "truck_flow") == [None, None, 4]


def test_uncommitted_rows_are_invisible_until_retry_commits(root, folders, monkeypatch):
    bronze = BronzeTable(root)
    for folder in folders.values():
        deliver(folder, make_readings(1))
    bronze.ingest(folders)
    deliver(folders["september"], make_readings(2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RevisionLog, "add", lambda *_, **__: 1 / 0)
        bronze.ingest(folders)
    assert values(bronze.read(), "total_flow") == [1, 1]
    bronze.ingest(folders)
    assert values(bronze.read(), "total_flow") == [1, 1, 2]


def test_ignores_orphan_files_from_failed_batch(root, folders, monkeypatch):
    bronze = BronzeTable(root)
    flows = {"september": folders["september"]}
    deliver(folders["september"], make_readings(1))
    bronze.ingest(flows)
    deliver(folders["september"], make_readings(2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopPath, "move_to", lambda *_: 1 / 0)
        bronze.ingest(flows)
    bronze.ingest(flows)
    assert len(list(Path(bronze.location.path).rglob("*.parquet"))) == 3
    assert values(bronze.read(), "total_flow") == [1, 2]


def test_batch_replay_after_write_is_idempotent(root, folders, monkeypatch):
    bronze = BronzeTable(root)
    flows = {"september": folders["september"]}
    original_write = HadoopPath.write_once
    deliver(folders["september"], make_readings(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            HadoopPath, "write_once", lambda *args: (original_write(*args), 1 / 0)
        )
        bronze.ingest(flows)
    bronze.ingest(flows)
    assert bronze.read().count() == 1


def test_widens_numeric_types_without_rereading_ingested_files(spark, root, folders):
    bronze = BronzeTable(root)
    folder = folders["september"]
    bigint_value = 2**40
    for samples, dtype in (
        (1, pa.int32()),
        (bigint_value, pa.int64()),
        (3, pa.int16()),
    ):
        deliver(
            folder,
            [reading(None, samples=samples)],
            READING_FIELDS | {"samples": dtype},
        )
    bronze.ingest({"september": folder})
    assert dict(bronze.read().dtypes)["samples"] == "bigint"
    for ingested_file in folder.iterdir():
        ingested_file.write_bytes(b"deliberately corrupted for the test")
    double_fields = READING_FIELDS | {"samples": pa.float64()}
    deliver(folder / "a [b]", [reading(None, samples=0.5)], double_fields)
    bronze.ingest({"september": folder})
    assert values(bronze.read(), "samples") == [0.5, 1, 3, bigint_value]
    namespace = Namespace(spark, "widened")
    namespace.create((root / "database").path)
    namespace.register(bronze)
    assert_same_rows(namespace.table("bronze"), bronze.read())


def test_numeric_to_string_change_fails_until_file_is_removed(root, folders, tmp_path):
    bronze = BronzeTable(root)
    flows = {"september": folders["september"]}
    deliver(folders["september"], make_readings(1))
    string_fields = READING_FIELDS | {"samples": pa.string()}
    invalid_file = deliver(
        folders["september"], [reading(None, samples="many")], string_fields
    )
    with pytest.raises(ValueError, match="samples comes as both"):
        bronze.ingest(flows)
    invalid_file.rename(tmp_path / "set_aside.parquet")
    bronze.ingest(flows)
    assert values(bronze.read(), "total_flow") == [1]


def test_adopted_archive_is_read_in_place(root, folders):
    bronze = BronzeTable(root)
    archived_file = deliver(folders["september"], make_readings(1))
    deliver(folders["october"], make_readings(2))
    for _ in range(2):
        bronze.adopt("september", folders["september"])
    adopted_loads = bronze.loads()
    bronze.ingest(folders)
    assert values(bronze.read(), "total_flow") == [1, 2]
    assert values(bronze.read(after=adopted_loads), "total_flow") == [2]
    assert archived_file.as_uri() in bronze.read().inputFiles()
    with pytest.raises(ValueError, match="already ingested"):
        bronze.adopt("october", folders["october"])


def test_rejects_invalid_flows(root, folders):
    bronze = BronzeTable(root)
    deliver(folders["september"], make_readings(1))
    deliver(folders["october"], [{"station": 1}], {"station": pa.int64()})
    bronze.ingest({"september": folders["september"]})
    invalid_flows = {
        "use a new name": {"september": folders["october"]},
        "lack the columns": {"october": folders["october"]},
        "only letters": {"../up": folders["september"]},
        "already read by": {"again": folders["september"]},
    }
    for message, flows in invalid_flows.items():
        with pytest.raises(ValueError, match=message):
            bronze.ingest(flows)
