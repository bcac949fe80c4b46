"""Tests for table commits and the shared directory for intermediate results."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from roadtally.catalog import Namespace
from roadtally.session import BASE_CONF, tuned
from roadtally.sources.folders import materialize, get_shared_folder
from roadtally.sources.literals import create_local_df
from roadtally.sources.tables import Dataset, RevisionLog, StoredTable
from tests.rows import on, values

MONDAY, TUESDAY, WEDNESDAY = map(on, ("2025-09-08", "2025-09-09", "2025-09-10"))


@pytest.fixture
def table(root):
    comment = "Made-up rows, with a ' and a \\"
    return StoredTable(root, Dataset("notes", comment, date_column="day"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "day date, text string")


def test_read_fails_before_first_write(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_date_partitions_can_be_overwritten_and_cleared_independently(table, rows):
    table.replace(rows((MONDAY, "a"), (TUESDAY, "b"), (WEDNESDAY, "c")))
    table.replace(rows((MONDAY, "d")), [MONDAY, TUESDAY])
    table.append(rows((MONDAY, "e")))
    assert values(table.read(), "text") == ["c", "d", "e"]
    assert values(table.read([TUESDAY, WEDNESDAY]), "text") == ["c"]
    assert table.read([]).isEmpty()
    table.replace(rows(), [MONDAY])
    assert values(table.read(), "text") == ["c"]
    table.replace(rows())
    assert table.read().columns == ["day", "text"]
    assert table.read().isEmpty()


def test_read_by_date_prunes_other_partitions(table, rows):
    table.append(rows((MONDAY, "a")))
    table.append(rows((TUESDAY, "b")))
    assert set(table.read([MONDAY]).inputFiles()).isdisjoint(
        table.read([TUESDAY]).inputFiles()
    )


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((MONDAY, "old")))
    snapshot_df = table.read()
    table.replace(rows((MONDAY, "new")))
    assert (values(snapshot_df, "text"), values(table.read(), "text")) == (
        ["old"],
        ["new"],
    )


def test_failed_write_commits_neither_rows_nor_metadata(table, rows):
    table.replace(rows((MONDAY, "old")), notes={"batch": 1})
    failing_df = (
        rows((MONDAY, "new")).repartition(2).filter("assert_true(text = 'old') IS NULL")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, notes={"batch": 2})
    assert (values(table.read(), "text"), table.notes()) == (["old"], {"batch": 1})


def test_conflicting_commit_fails(table, rows):
    table.replace(rows((MONDAY, "first")))
    with pytest.raises(FileExistsError):
        RevisionLog(table.location).add({}, table.dataset)


def test_read_after_many_writes_scans_one_directory_per_date_without_filter(
    table, rows, capsys
):
    for batch in range(30):
        dates = [MONDAY + timedelta(batch), MONDAY + timedelta(batch + 1)]
        table.replace(rows(*((day, str(batch)) for day in dates)).coalesce(1), dates)
    table.read().explain()
    assert "Filter " not in capsys.readouterr().out
    assert len(table.read().inputFiles()) == table.read().count() == 31


def test_unpartitioned_table_rejects_partition_overwrite(root, table, rows):
    StoredTable(root, Dataset("notes", "Undated")).replace(rows((MONDAY, "a")))
    with pytest.raises(ValueError, match="as a whole"):
        table.replace(rows((MONDAY, "b")), [MONDAY])


def test_registered_view_exposes_current_rows_and_comment(spark, root, table, rows):
    namespace = Namespace(spark, "stored_tables")
    namespace.create((root / "_namespace").path)
    table.replace(rows())
    namespace.register(table)
    assert spark.table("stored_tables.notes").isEmpty()
    table.replace(rows((MONDAY, "a"), (TUESDAY, "b")))
    table.replace(rows((MONDAY, "c")), [MONDAY])
    table.replace(rows(), [WEDNESDAY])
    namespace.register(table)
    view_df = spark.table("stored_tables.notes")
    assert values(view_df, "day", "text") == [(MONDAY, "c"), (TUESDAY, "b")]
    assert values(namespace.listing(), "description", "row_count") == [
        (table.dataset.comment, 2)
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert get_shared_folder(spark).path == checkpoint_dir
    files_before = set(Path(checkpoint_dir).rglob("part-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(Path(checkpoint_dir).rglob("part-*")) > files_before


def test_write_once_is_atomic_and_idempotent(spark, root):
    folder = root / "delivery"
    with pytest.raises(SparkRuntimeException):
        folder.write_once(
            spark.range(0, 4, 1, 4).filter("assert_true(id < 3) IS NULL").write
        )
    assert not folder.exists()
    for num_rows in (2, 5):
        folder.write_once(spark.range(num_rows).write)
    assert spark.read.parquet(root.path, recursiveFileLookup=True).count() == 2


def test_tuned_respects_session_overrides_and_restores_conf(spark):
    overridden_key, *other_keys = BASE_CONF
    session = spark.newSession()
    session.conf.set(overridden_key, "12345")
    original_conf = session.conf.getAll
    with tuned(session):
        assert session.conf.get(overridden_key) == "12345"
        assert all(session.conf.get(key) == BASE_CONF[key] for key in other_keys)
    assert session.conf.getAll == original_conf
