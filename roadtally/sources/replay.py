"""Replay archived readings through the streaming pipelines to backfill or test a change.

Archived rows are copied unchanged into the streams' source folders. Each copy has a manifest of
its input files, so a job restarted on the same tables copies only newly archived files and each
file's rows are ingested exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadtally.operators.records import require_record_columns
from roadtally.session import COPY_CONF, tuned
from roadtally.sources.archive import STATION_READINGS, Archive
from roadtally.sources.files import read_with_merged_schema
from roadtally.sources.folders import HadoopPath
from roadtally.streaming.runner import read_file_stream, await_query

INPUT_FILES = "_input_files.json"
NUM_REPLAY_ROUNDS = 3

DataFrameTransform = Callable[[DataFrame], DataFrame]


class StagedBatch(NamedTuple):
    """One partition (``part``) of a ``copy``, staged in ``folder`` pending delivery."""

    copy: str
    part: str
    folder: HadoopPath


class LandingZone:
    """Monthly landing folders (``root/landing/yyyy/MM``) that receive archived readings."""

    def __init__(self, root: HadoopPath, archive: Archive) -> None:
        self._root = root / "landing"
        self._archive = archive

    @property
    def folders(self) -> list[str]:
        years = self._root.names("[0-9]*")
        return [
            f"{year}/{month}" for year in years for month in (self._root / year).names()
        ]

    @property
    def flows(self) -> dict[str, str]:
        """Source paths keyed by flow name, e.g. ``month_2025_09`` reads ``2025/09``."""
        return {
            f"month_{folder.replace('/', '_')}": (self._root / folder).path
            for folder in self.folders
        }

    def deliver(
        self,
        table: str,
        expected_folders: Sequence[str] = (),
        delivery: str | None = None,
        transform: DataFrameTransform = lambda df: df,
    ) -> dict[str, str]:
        """Copy rows from a table's new files to their ``source_folder`` and return all flows.

        To deliver a table in batches, name each ``delivery`` and filter it with ``transform``.
        Any of the ``expected_folders`` that receives no rows is initialized with an empty file.
        """
        delivery = delivery or table
        staging_dir = self._root / "_staging" / delivery
        for batch in _stage_new_files(
            self._archive, table, staging_dir, transform, "source_folder"
        ):
            if not re.fullmatch(r"\d{4}/\d{2}", batch.part):
                raise ValueError(
                    f"source_folder {batch.part!r} is not of the form yyyy/MM"
                )
            batch.folder.move_to(self._root / batch.part / delivery / batch.copy)
        for folder in expected_folders:
            _init_source_folder(
                self._root / folder / delivery,
                lambda: transform(self._archive.readings(table)),
            )
        return self.flows

    def withdraw(self, delivery: str) -> None:
        """Move a recalled delivery from the monthly folders to ``_withdrawn``."""
        for folder in self.folders:
            for copy_name in (self._root / folder / delivery).names("copy-*"):
                path = f"{folder}/{delivery}/{copy_name}"
                (self._root / path).move_to(self._root / "_withdrawn" / path)


def replay(
    archive: Archive,
    columns: Sequence[str],
    base_dir: HadoopPath,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Run the query created by ``start_query`` over archived readings it has not yet processed.

    Readings are replayed in rounds, each holding every third day's deliveries, so batches overlap
    in time like late-arriving data. After each round, the query resumes until it has caught up.
    """
    source_dir = base_dir / "_replay" / "inbox"
    readings_df = archive.readings().select(*columns)

    def select_columns(df: DataFrame) -> DataFrame:
        return df.select(*columns, "delivered_at")

    def process_available() -> None:
        await_query(
            start_query(
                read_file_stream(archive.spark, source_dir.path, readings_df.schema)
            )
        )

    round_expr = f"pmod(unix_date(date(delivered_at)), {NUM_REPLAY_ROUNDS})"
    batches = _stage_new_files(
        archive,
        STATION_READINGS,
        base_dir / "_replay" / "staging",
        select_columns,
        round_expr,
    )
    for batch in batches:
        batch.folder.move_to(source_dir / batch.copy / f"wave-{batch.part}")
        process_available()
    if not batches:
        _init_source_folder(source_dir, lambda: readings_df)
        process_available()


def _stage_new_files(
    archive: Archive,
    table: str,
    staging_dir: HadoopPath,
    transform: DataFrameTransform,
    partition_expr: str,
) -> list[StagedBatch]:
    """Stage the table's new files in one write, partitioned by the SQL ``partition_expr``.

    Return all pending batches, including any left by an interrupted run.
    """
    copy_names = staging_dir.names("copy-*")
    file_sizes = archive.file_sizes(table)
    for copy_name in copy_names:
        for path, size in (staging_dir / copy_name / INPUT_FILES).read_json().items():
            if file_sizes.pop(path, None) != size:
                raise ValueError(f"{path} has changed or gone since it was delivered")
    if file_sizes:
        copy_names.append(f"copy-{len(copy_names) + 1:06d}")
        df = transform(
            require_record_columns(
                read_with_merged_schema(archive.spark, list(file_sizes))
            )
        )
        with tuned(archive.spark, COPY_CONF), (
            staging_dir / copy_names[-1]
        ).drafted() as temp_path:
            df.selectExpr("*", f"{partition_expr} AS part").write.partitionBy(
                "part"
            ).parquet(temp_path.path)
            (temp_path / INPUT_FILES).create_json(file_sizes)
    return [
        StagedBatch(
            copy_name,
            unquote(name.removeprefix("part=")),
            staging_dir / copy_name / name,
        )
        for copy_name in copy_names
        for name in (staging_dir / copy_name).names("part=*")
    ]


def _init_source_folder(
    folder: HadoopPath, df_factory: Callable[[], DataFrame]
) -> None:
    """If the folder does not exist, write an empty file with the schema of ``df_factory()``."""
    if not folder.exists():
        folder.write_once(df_factory().limit(0).write)
