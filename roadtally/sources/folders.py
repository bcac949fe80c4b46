"""Hadoop file system helpers and scratch storage for intermediate results."""

from __future__ import annotations

import itertools
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roadtally.session import WRITE_CONF, tuned

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder accessed through the same Hadoop FileSystem API that Spark uses."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. It must not already exist."""
        with self.drafted() as temp_path:
            fs, path = temp_path._resolve()
            stream = fs.create(path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def write_once(self, *writers: DataFrameWriter) -> None:
        """Write the Parquet folder atomically, unless it already exists."""
        if not self.exists():
            with self.drafted() as temp_path:
                for writer in writers:
                    writer.parquet(temp_path.path, mode="append")

    @contextmanager
    def drafted(self) -> Iterator[HadoopPath]:
        """Yield a temporary path that Spark readers ignore; rename it to this path on success."""
        parent = HadoopPath(self.spark, self.path.rstrip("/").rpartition("/")[0])
        temp_path = parent / f"_draft-{uuid.uuid4().hex}"
        yield temp_path
        temp_path.move_to(self)

    def move_to(self, destination: HadoopPath) -> None:
        """Move this file or folder with a single rename. ``destination`` must not exist."""
        fs, path = destination._resolve()
        if not fs.exists(parent := path.getParent()):
            fs.mkdirs(parent)
        if fs.exists(path) or not fs.rename(self._resolve()[1], path):
            raise FileExistsError(f"{destination.path} was created by another writer")

    def _matches(self, pattern: str) -> Any:
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """Return the cluster's checkpoint directory, used for intermediate results.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtally-"))
        path = sc.getCheckpointDir()
    return HadoopPath(spark, path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    """Return a unique scratch path under the shared folder."""
    return get_shared_folder(spark) / f"roadtally-{purpose}-{uuid.uuid4().hex}"


def new_tables_folder(spark: SparkSession) -> HadoopPath:
    """Return a unique warehouse path for published tables, safe from scratch cleanup.

    Spark's default warehouse is in the working directory, which executors do not share. Sessions
    using that default fall back to a path under the shared folder.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if re.fullmatch(r"file:.*/spark-warehouse/?", warehouse):
        return new_scratch_folder(spark, "tables")
    return HadoopPath(spark, warehouse) / f"roadtally-tables-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark).path
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir or not PurePosixPath(
        urlparse(checkpoint_dir).path
    ).is_relative_to(urlparse(shared_dir).path):
        spark.sparkContext.setCheckpointDir(shared_dir)
    with tuned(spark):
        return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the block. Partitions on a lost executor are recomputed."""
    with tuned(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


class ScratchSpace:
    """Stores intermediate results as Parquet tables under a unique path in the shared folder.

    Written tables have no lineage, survive executor loss and give Spark accurate size statistics.
    When used as a context manager, it deletes the tables on exit; otherwise they are retained.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.folder = new_scratch_folder(spark, "scratch")
        self._numbers = itertools.count()

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = (self.folder / f"table-{next(self._numbers)}").path
        with tuned(rows.sparkSession, WRITE_CONF):
            rows.write.partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = self.folder._resolve()
        fs.delete(path, True)
