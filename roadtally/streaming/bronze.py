"""The bronze table: named flows ingest raw files from their source folders exactly once.

Each flow is a file stream with its own checkpoint, because a single query over a union of folders
could not add a source for a new month. The stream passes only the new file paths to each batch,
which infers the schema when it reads them. No schema has to be declared in advance, and previously
ingested files are never reopened.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.datasets import BRONZE
from roadtally.operators.records import require_record_columns
from roadtally.session import COPY_CONF, MAX_UNSORTED_DATES, tuned
from roadtally.sources.files import (
    read_with_merged_schema,
    validate_schema_compatibility,
    union_with_type_widening,
)
from roadtally.sources.folders import HadoopPath
from roadtally.sources.tables import TableSlice, RevisionLog
from roadtally.streaming.runner import read_path_stream

# Partition columns of a flow's output. Each run that finds new files gets the next load number, so
# consumers can read incrementally by load. The date is the calendar date, not the service date.
LOAD_COLUMN = "bronze_load"
BATCH_COLUMN = "bronze_batch"
DATE_COLUMN = "bronze_date"
PARTITION_SCHEMA = f"{LOAD_COLUMN} int, {BATCH_COLUMN} int, {DATE_COLUMN} date"
# Progress is checkpointed after this many files, so an interrupted backfill loses only one batch.
FILES_PER_BATCH = 10_000
# Sort up to this fraction of a batch to avoid an extra scan for each group of sparse dates.
SORTED_ROW_FRACTION = 1 / 16


@dataclass(frozen=True)
class IngestFlow:
    """A source folder, the sink for its data and checkpoint, and its last completed load.

    ``layouts`` maps subfolders of ``sink`` to schemas, one for each distinct batch schema. An
    archive adopted in place has no sink, and its only layout is the source folder.
    """

    folder: str
    sink: str | None
    load: int = 0
    layouts: dict[str, str] = field(default_factory=dict)


class BronzeTable:
    """An append-only table of raw records in the folder ``root/bronze``."""

    dataset = BRONZE

    def __init__(self, root: HadoopPath) -> None:
        self.location = root / BRONZE.name
        self._spark = root.spark
        self._revisions = RevisionLog(self.location)

    def describe(self) -> dict[str, Any]:
        """Return the table metadata: revision, kind, comment, properties and flows."""
        return self._revisions.latest()

    def loads(self) -> dict[str, int]:
        """Return the last completed load number for each flow."""
        return {name: flow.load for name, flow in _parse_flows(self.describe()).items()}

    def resets(self) -> int:
        """Return how many times the table has been reset. Each reset restarts load numbering."""
        return self.describe().get("resets", 0)

    def ingest(
        self,
        flows: Mapping[str, str],
        files_per_batch: int = FILES_PER_BATCH,
        reset: bool = False,
    ) -> None:
        """Ingest the new files of all flows concurrently, then stop.

        ``flows`` maps names to folders. A new name adds a flow, and an omitted flow keeps its
        rows. New data becomes visible only after all flows in the run have finished. After a
        failure, the next run resumes the same load and skips any files that have been removed.

        With ``reset``, all streamed flows, including omitted ones, discard their checkpoints and
        rows and reload their folders. This is the only way to remove an ingested file's rows.
        """
        metadata = self.describe()
        known_flows = _parse_flows(metadata)
        active: dict[str, IngestFlow] = {}
        for name, folder in flows.items():
            active[name] = _get_or_create_flow(name, folder, known_flows | active)
        if reset:
            streamed = {
                name: flow for name, flow in (known_flows | active).items() if flow.sink
            }
            known_flows = {
                name: flow for name, flow in known_flows.items() if name not in streamed
            }
            reset_id = uuid.uuid4().hex[:12]
            active = {
                name: IngestFlow(streamed[name].folder, f"{reset_id}-{name}")
                for name in streamed
            }
        active = {name: flow for name, flow in active.items() if flow.sink}
        schemas = [
            StructType.fromDDL(ddl)
            for flow in known_flows.values()
            for ddl in flow.layouts.values()
        ]
        self._run(active.values(), schemas, files_per_batch)
        loaded = {
            name: updated
            for name, flow in active.items()
            if (updated := self._loaded(flow))
        }
        if loaded or reset:
            self._record(metadata, known_flows | loaded, reset)

    def adopt(self, name: str, folder: str) -> None:
        """Register an archive as part of bronze in place, without copying its data.

        Its files must not change afterwards. Adopting the same archive again is a no-op.
        """
        metadata = self.describe()
        known_flows = _parse_flows(metadata)
        if name in known_flows and known_flows[name].sink:
            raise ValueError(f"flow {name} is already ingested by stream")
        folder = _get_or_create_flow(name, folder, known_flows).folder
        if name not in known_flows:
            df = self._spark.read.parquet(
                folder, mergeSchema=True, recursiveFileLookup=True
            )
            layouts = {folder: require_record_columns(df).schema.toDDL()}
            self._record(
                metadata, known_flows | {name: IngestFlow(folder, None, 1, layouts)}
            )

    def read(
        self,
        after: Mapping[str, int] | None = None,
        dates: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read all rows, or only those added since ``after``, an earlier result of ``loads()``.

        ``dates`` prunes partitions to an inclusive range of calendar dates. Columns are matched
        by name and their types widened. Columns missing from a row's source file are null.
        """
        dfs_by_flow = self.read_flows(after, dates)
        if not dfs_by_flow:
            raise FileNotFoundError(
                f"no file has been ingested into {self.location.path}"
            )
        return union_with_type_widening(list(dfs_by_flow.values()))

    def read_flows(
        self,
        after: Mapping[str, int] | None = None,
        dates: tuple[date, date] | None = None,
    ) -> dict[str, DataFrame]:
        """Like ``read``, but return one DataFrame per flow, with only that flow's columns."""

        def build_date_filter(date_expr: str) -> str:
            return (
                f"{date_expr} BETWEEN DATE '{dates[0]}' AND DATE '{dates[1]}'"
                if dates
                else "true"
            )

        def read_layout(flow: IngestFlow, after_load: int, layout: str) -> DataFrame:
            if not flow.sink:
                reader = self._spark.read.schema(flow.layouts[layout])
                df = reader.parquet(flow.folder, recursiveFileLookup=True)
                return df.filter(
                    f"{after_load} < {flow.load} AND {build_date_filter('date(timestamp)')}"
                )
            reader = self._spark.read.schema(
                f"{flow.layouts[layout]}, {PARTITION_SCHEMA}"
            )
            df = reader.parquet((self.location / flow.sink / layout).path)
            predicate = f"{LOAD_COLUMN} BETWEEN {after_load + 1} AND {flow.load} AND {build_date_filter(DATE_COLUMN)}"
            return df.filter(predicate).drop(LOAD_COLUMN, BATCH_COLUMN, DATE_COLUMN)

        return {
            name: union_with_type_widening(
                [
                    read_layout(flow, (after or {}).get(name, 0), layout)
                    for layout in flow.layouts
                ]
            )
            for name, flow in _parse_flows(self.describe()).items()
        }

    def parts(self) -> list[TableSlice]:
        """Return the data locations of completed loads, for readers outside this library."""
        slices = []
        for flow in _parse_flows(self.describe()).values():
            for layout, schema_ddl in flow.layouts.items():
                columns = StructType.fromDDL(schema_ddl).names
                if not flow.sink:
                    options = ("mergeSchema", "recursiveFileLookup")
                    slices.append(TableSlice(flow.folder, columns, options=options))
                elif (folder := self.location / flow.sink / layout).last_name(
                    "*=*/*=*/*=*"
                ):
                    slices.append(
                        TableSlice(
                            folder.path, columns, f"{LOAD_COLUMN} <= {flow.load}"
                        )
                    )
        return slices

    def _run(
        self,
        flows: Iterable[IngestFlow],
        stored_schemas: list[StructType],
        files_per_batch: int,
    ) -> None:
        """Run the flows until all have caught up. Validation errors are re-raised unwrapped."""
        validation_errors: list[ValueError] = []

        def append_batch(flow: IngestFlow, paths_df: DataFrame, batch_id: int) -> None:
            try:
                self._append(flow, paths_df, batch_id, stored_schemas)
            except ValueError as error:
                validation_errors.append(error)
                raise

        def start_query(flow: IngestFlow) -> StreamingQuery:
            return (
                read_path_stream(self._spark, flow.folder, files_per_batch)
                .writeStream.queryName(f"{flow.sink} into {self.location.path}")
                .foreachBatch(partial(append_batch, flow))
                .option(
                    "checkpointLocation", (self.location / flow.sink / "_progress").path
                )
                .trigger(availableNow=True)
                .start()
            )

        with ExitStack() as stack, tuned(self._spark, COPY_CONF):
            queries = []
            for flow in flows:
                queries.append(start_query(flow))
                stack.callback(queries[-1].stop)
            try:
                for query in queries:
                    query.awaitTermination()
            except StreamingQueryException as query_error:
                raise (
                    validation_errors[0] if validation_errors else query_error
                ) from None

    def _append(
        self,
        flow: IngestFlow,
        paths_df: DataFrame,
        batch_id: int,
        stored_schemas: list[StructType],
    ) -> None:
        """Write a batch atomically to its own folder, unless an earlier attempt already did."""
        sink = self.location / flow.sink
        batch_partition = f"{LOAD_COLUMN}={flow.load + 1}/{BATCH_COLUMN}={batch_id}"
        if sink.last_name(f"layout-*/{batch_partition}"):
            return
        df = _read_existing_files(
            paths_df.sparkSession, [row.path for row in paths_df.collect()]
        )
        if df is None:
            return
        validate_schema_compatibility(
            [*stored_schemas, require_record_columns(df).schema]
        )
        schema_ddl = df.schema.toDDL()
        layout_dir = (
            sink / f"layout-{hashlib.sha256(schema_ddl.encode()).hexdigest()[:16]}"
        )
        if not (layout_dir / "_schema.json").exists():
            (layout_dir / "_schema.json").create_json(
                {"batch": batch_id, "schema": schema_ddl}
            )
        dated_df = df.withColumn(DATE_COLUMN, expr("date(timestamp)"))
        writers = (
            group.write.partitionBy(DATE_COLUMN)
            for group in _split_by_date_groups(dated_df)
        )
        (layout_dir / batch_partition).write_once(*writers)

    def _loaded(self, flow: IngestFlow) -> IngestFlow | None:
        """Return the flow advanced to its next load, or None if that load wrote nothing."""
        sink = self.location / flow.sink
        next_load = flow.load + 1
        layout_metadata = {
            layout: (sink / layout / "_schema.json").read_json()
            for layout in sink.names("layout-*")
            if (sink / layout).last_name(f"{LOAD_COLUMN}={next_load}/{BATCH_COLUMN}=*")
        }
        sorted_layouts = sorted(
            layout_metadata, key=lambda layout: layout_metadata[layout]["batch"]
        )
        layouts = flow.layouts | {
            layout: layout_metadata[layout]["schema"] for layout in sorted_layouts
        }
        return (
            replace(flow, load=next_load, layouts=layouts) if layout_metadata else None
        )

    def _record(
        self,
        metadata: Mapping[str, Any],
        flows: Mapping[str, IngestFlow],
        reset: bool = False,
    ) -> None:
        serialized_flows = {name: asdict(flow) for name, flow in flows.items()}
        resets = metadata.get("resets", 0) + reset
        self._revisions.add(metadata, BRONZE, flows=serialized_flows, resets=resets)


def _read_existing_files(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read the files that still exist, so a batch can be retried after bad files are removed."""
    try:
        return read_with_merged_schema(spark, paths) if paths else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    existing_paths = [path for path in paths if HadoopPath(spark, path).exists()]
    return read_with_merged_schema(spark, existing_paths) if existing_paths else None


def _split_by_date_groups(df: DataFrame) -> list[DataFrame]:
    """Split the rows by date if any task has more dates than it can keep writers open for.

    Otherwise a few readings with bad timestamps would force the task to sort all its rows. The
    dates with the most rows come first, in groups small enough to write without a sort. The last
    group holds the remaining sparse dates.
    """
    epoch_day = expr(f"coalesce(unix_date({DATE_COLUMN}), {-(2**31)})")
    remaining = sorted(
        df.groupBy(epoch_day).count().collect(), key=lambda row: -row["count"]
    )
    if len(remaining) <= MAX_UNSORTED_DATES:
        return [df]
    task_dates = df.select(spark_partition_id().alias("task"), DATE_COLUMN).distinct()
    if (
        task_dates.groupBy("task")
        .count()
        .filter(f"count > {MAX_UNSORTED_DATES}")
        .isEmpty()
    ):
        return [df]
    groups = []
    max_sorted_rows = SORTED_ROW_FRACTION * sum(count for _, count in remaining)
    while sum(count for _, count in remaining) > max_sorted_rows:
        groups.append(remaining[:MAX_UNSORTED_DATES])
        remaining = remaining[MAX_UNSORTED_DATES:]
    return [
        df.filter(epoch_day.isin([day for day, _ in group]))
        for group in (*groups, remaining)
        if group
    ]


def _parse_flows(metadata: Mapping[str, Any]) -> dict[str, IngestFlow]:
    return {
        name: IngestFlow(**flow) for name, flow in metadata.get("flows", {}).items()
    }


def _get_or_create_flow(
    name: str, folder: str, known_flows: Mapping[str, IngestFlow]
) -> IngestFlow:
    """Return the flow with this name and folder, or create one if neither is in use."""
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"flow name {name!r} may hold only letters, digits, '_' and '-'"
        )
    folder, existing = str(folder).rstrip("/"), known_flows.get(name)
    if existing and existing.folder != folder:
        raise ValueError(
            f"flow {name} reads {existing.folder}; use a new name for {folder}"
        )
    if not existing and (
        conflicts := [
            other for other in known_flows if known_flows[other].folder == folder
        ]
    ):
        raise ValueError(f"{folder} is already read by flow {conflicts[0]}")
    return existing or IngestFlow(folder, f"flow-{name}")
