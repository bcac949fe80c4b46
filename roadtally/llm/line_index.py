"""An LSM-style index of line hashes, stored as leveled sorted runs in a shared directory.

A run is a Parquet table bucketed and sorted by hash. Each new batch is sorted the same way and
merge-joined with each run bucket by bucket, which avoids shuffling or re-sorting the runs. Hashes
not found in any run are written as a level 0 run. Each higher level ``k`` holds one run of fewer
than ``fanout ** (k + 1)`` batches, so the run count grows logarithmically with the batch count.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.expressions import sql_string_literal
from roadtally.operators.joins import null_safe_join
from roadtally.session import tuned
from roadtally.sources.folders import HadoopPath

RUN_SCHEMA = "line_hash binary, doc_id bigint"
LINE_SCHEMA = "line_hash binary, doc_id bigint, text_hash bigint, line int"
USE_SORTED_BUCKETS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
# Target lines per bucket (about 1 GB). Each bucket is sorted and merged by a single task.
BUCKET_LINES = 20_000_000


@dataclass(frozen=True)
class Run:
    name: str
    level: int
    batches: int


class LineIndex:
    """Tracks each line's owner: the highest-ID document in the first batch containing the line.

    ``buckets`` is fixed by the first batch. It defaults to enough buckets for ``expected_lines``,
    and at least the session's shuffle partition count. A batch is committed when its small manifest
    is written, so a batch that fails partway can be retried. The directory supports only one writer
    at a time, and the files of compacted runs are not deleted.
    """

    def __init__(
        self,
        folder: HadoopPath,
        buckets: int | None = None,
        fanout: int = 3,
        expected_lines: int = 0,
    ) -> None:
        if fanout < 2:
            raise ValueError("a level must hold at least two batches")
        self._folder = folder
        self._spark = folder.spark
        self._fanout = fanout
        manifest_name = folder.last_name("batch-*.json")
        manifest = (folder / manifest_name).read_json() if manifest_name else {}
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        default_buckets = max(
            shuffle_partitions, math.ceil(expected_lines / BUCKET_LINES)
        )
        self._buckets = manifest.get("buckets") or buckets or default_buckets
        self._repeats: list[str] = manifest.get("repeats", [])
        self.runs = [Run(**run) for run in manifest.get("runs", [])]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``LINE_SCHEMA`` rows to the index. The input is read twice."""
        new_hashes = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        new_hashes = new_hashes.repartition(self._buckets, "line_hash")
        with self._opened(self.runs) as runs:
            for run in runs:
                new_hashes = new_hashes.join(run.hint("merge"), "line_hash", "anti")
            new_run = self._write(new_hashes, level=0, batches=1)

        duplicate_dirs = [*self._repeats, f"repeats-{uuid.uuid4().hex}"]
        owners = self._spark.read.schema(RUN_SCHEMA).parquet(self._path(new_run.name))
        duplicates = null_safe_join(lines, owners, ["line_hash", "doc_id"], "anti")
        duplicates.write.parquet(self._path(duplicate_dirs[-1]))

        runs = self._compacted([*self.runs, new_run])
        manifest = {
            "buckets": self._buckets,
            "runs": [*map(asdict, runs)],
            "repeats": duplicate_dirs,
        }
        (self._folder / f"batch-{len(duplicate_dirs):010d}.json").create_json(manifest)
        self.runs, self._repeats = runs, duplicate_dirs

    def repeats(self) -> DataFrame:
        """Return all indexed lines that appear in a document other than their owner."""
        return self._spark.read.schema(LINE_SCHEMA).parquet(
            *map(self._path, self._repeats)
        )

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact a full level 0 and any intermediate levels into the first level with capacity."""
        level = 0
        while sum(
            run.batches for run in runs if run.level <= level
        ) >= self._fanout ** (level + 1):
            level += 1
        if level == 0:
            return runs
        runs_to_merge = [run for run in runs if run.level <= level]
        with self._opened(runs_to_merge) as tables:
            owners = reduce(DataFrame.union, tables).repartition(
                self._buckets, "line_hash"
            )
            merged_run = self._write(
                owners, level, sum(run.batches for run in runs_to_merge)
            )
        return [*(run for run in runs if run.level > level), merged_run]

    def _write(self, owners: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"run-{uuid.uuid4().hex}", level, batches)
        writer = owners.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=self._path(run.name))
        return run

    @contextmanager
    def _opened(self, runs: Sequence[Run]) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack, tuned(self._spark, USE_SORTED_BUCKETS):
            tables = [stack.enter_context(self._table_name()) for _ in runs]
            for table, run in zip(tables, runs):
                self._spark.sql(
                    f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash)"
                    f" SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
                    f" LOCATION {sql_string_literal(self._path(run.name))}"
                )
            yield [self._spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _path(self, name: str) -> str:
        return (self._folder / name).path
