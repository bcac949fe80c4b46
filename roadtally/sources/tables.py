"""Versioned Parquet tables with atomic, manifest-based commits.

Overwriting in place makes a table unavailable while a job runs, or permanently if it fails.
Instead, each write goes to a new folder and is committed by a numbered manifest that maps each
date to its current folders. Nothing is overwritten or deleted, so a DataFrame remains a snapshot
of the revision it was read from. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from roadtally.functions.expressions import date_in, quoted_name
from roadtally.session import WRITE_CONF, PARTITIONED_WRITE_CONF, tuned
from roadtally.sources.folders import HadoopPath
from roadtally.sources.literals import create_local_df

FOLDER_COLUMN = "written_as"
# Placeholder partition key in the manifest of a table without a date column.
UNDATED_PARTITION = "all"


@dataclass(frozen=True)
class Dataset:
    """A table definition: name, descriptive metadata and partitioning.

    If ``date_column`` is set, it must be non-null and is used to partition, read and replace data.
    """

    name: str
    comment: str
    kind: str = "materialized_view"
    properties: Mapping[str, str] = field(default_factory=dict)
    date_column: str | None = None
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSlice:
    """A subset of a dataset's current rows: a Parquet folder, read options and a predicate."""

    path: str
    columns: list[str]
    where: str = "true"
    options: tuple[str, ...] = ()


class RevisionLog:
    """A dataset's log of numbered manifests. The latest defines the current revision."""

    def __init__(self, table_folder: HadoopPath) -> None:
        self._folder = table_folder / "_revisions"

    def latest(self) -> dict[str, Any]:
        """Return the latest manifest, or an empty dict if nothing has been committed."""
        name = self._folder.last_name("*.json")
        return (self._folder / name).read_json() if name else {}

    def add(
        self, previous: Mapping[str, Any], dataset: Dataset, **content: Any
    ) -> None:
        """Commit the revision after ``previous``. Fails if another writer already committed it."""
        revision = previous.get("revision", 0) + 1
        manifest = {
            "revision": revision,
            "kind": dataset.kind,
            "comment": dataset.comment,
            "properties": dict(dataset.properties),
        }
        (self._folder / f"{revision:010d}.json").create_json(manifest | content)


class StoredTable:
    """A versioned dataset stored at ``root/<name>``.

    Every write accepts ``notes``, metadata committed atomically with the rows. Jobs use it to
    record their progress so that no input is counted twice after a restart.
    """

    def __init__(self, root: HadoopPath, dataset: Dataset) -> None:
        self.dataset = dataset
        self.location = root / dataset.name
        self._revisions = RevisionLog(self.location)

    def describe(self) -> dict[str, Any]:
        """Return the current manifest, including revision, kind, comment, properties and notes."""
        return self._revisions.latest()

    def exists(self) -> bool:
        return bool(self.describe())

    def notes(self) -> dict[str, Any]:
        return self.describe().get("notes", {})

    def date_versions(self) -> dict[date, str]:
        """Return a version token for each non-empty date partition. Each write to it changes it."""
        folders = self.describe().get("folders", {})
        return {date.fromisoformat(day): names[-1] for day, names in folders.items()}

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current revision, pruning partitions to ``dates`` if given."""
        manifest = self.describe()
        if not manifest:
            raise FileNotFoundError(
                f"nothing has been published at {self.location.path}"
            )
        spark = self.location.spark
        schema = manifest["schema"]
        folders = manifest["folders"]
        days = (
            folders.keys()
            if dates is None
            else self._dated(folders).keys() & map(str, dates)
        )
        paths = [
            self._folder(name, day).path
            for day in sorted(days)
            for name in folders[day]
        ]
        if not paths:
            return create_local_df(spark, [], schema)
        with tuned(spark):
            reader = spark.read.schema(f"{schema}, {FOLDER_COLUMN} string")
            df = reader.option("basePath", self.location.path).parquet(*paths)
        return df.selectExpr(*map(quoted_name, StructType.fromDDL(schema).names))

    def parts(self) -> list[TableSlice]:
        """Return the slices of the current revision, for readers that do not use this library."""
        manifest, days_by_folder = self.describe(), {}
        columns = StructType.fromDDL(manifest["schema"]).names
        for day, names in manifest["folders"].items():
            for name in names:
                days_by_folder.setdefault(name, []).append(day)

        def build_predicate(days: list[str]) -> str:
            dates = map(date.fromisoformat, days)
            return (
                "true"
                if days == [UNDATED_PARTITION]
                else date_in(self.dataset.date_column, dates)
            )

        return [
            TableSlice(
                self._folder(name).path, columns, build_predicate(days_by_folder[name])
            )
            for name in days_by_folder
        ]

    def with_stored(
        self, rows: DataFrame, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Union ``rows`` with the stored rows for ``dates``, if the table exists."""
        return rows.unionByName(self.read(dates), True) if self.exists() else rows

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date so each partition is written as a few well-sized files."""
        return rows.hint("rebalance", self.dataset.date_column)

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[date] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the whole table or only the ``dates`` partitions, emptying any without new rows.

        An ``Observation`` in ``notes`` is stored as the metrics it collected during the write.
        """
        previous, retained_folders = self.describe(), {}
        if dates is not None:
            folders = self._dated(previous.get("folders", {}))
            retained_folders = {
                day: folders[day] for day in sorted(folders.keys() - map(str, dates))
            }
        self._publish(previous, retained_folders, rows, notes or {})

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        previous = self.describe()
        self._publish(previous, previous.get("folders", {}), rows, notes or {})

    def _publish(
        self,
        previous: Mapping[str, Any],
        retained_folders: dict[str, list[str]],
        rows: DataFrame,
        notes: Mapping[str, Any],
    ) -> None:
        name = f"r{previous.get('revision', 0) + 1}-{uuid.uuid4().hex[:12]}"
        folder = self._folder(name)
        date_column = self.dataset.date_column
        with tuned(
            rows.sparkSession, PARTITIONED_WRITE_CONF if date_column else WRITE_CONF
        ):
            partition_columns = filter(None, (date_column, *self.dataset.partition_by))
            rows.write.partitionBy(*partition_columns).parquet(folder.path)
        if date_column:
            written_partitions = [
                entry.partition("=")[2] for entry in folder.names(f"{date_column}=*")
            ]
        else:
            written_partitions = (
                [UNDATED_PARTITION] if folder.last_name("[^_.]*") else []
            )
        metrics = {
            key: note.get
            for key, note in notes.items()
            if isinstance(note, Observation)
        }
        self._revisions.add(
            previous,
            self.dataset,
            schema=rows.schema.toNullable().toDDL(),
            folders=retained_folders
            | {
                day: [*retained_folders.get(day, []), name]
                for day in written_partitions
            },
            notes={**previous.get("notes", {}), **notes, **metrics},
        )

    def _dated(self, folders: dict[str, list[str]]) -> dict[str, list[str]]:
        if UNDATED_PARTITION in folders:
            raise ValueError(
                f"{self.location.path} was written as a whole, not date by date"
            )
        return folders

    def _folder(self, name: str, day: str = UNDATED_PARTITION) -> HadoopPath:
        folder = self.location / f"{FOLDER_COLUMN}={name}"
        return (
            folder
            if day == UNDATED_PARTITION
            else folder / f"{self.dataset.date_column}={day}"
        )
