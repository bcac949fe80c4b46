"""Helpers for starting, resuming and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.session import tuned
from roadtally.sources.tables import StoredTable

# By default Spark ignores a file that is a week older than the newest it has seen. Late files
# copied in with their original modification time must still be read.
MAX_FILE_AGE = "36500d"
# Cap the batch size so a failure reprocesses at most this much input, however large the backlog.
BYTES_PER_BATCH = 64 << 30
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_file_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder and its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxBytesPerTrigger=BYTES_PER_BATCH,
    )
    return reader.parquet(folder)


def read_path_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Like ``read_file_stream``, but return only each file's ``path`` without opening the file."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).options(
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.load(folder, "binaryFile").select("path")


def start_table_stream(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the query that maintains ``table``, checkpointing in the table's folder.

    It stops once it has caught up, unless ``every`` sets a trigger interval like ``"5 minutes"``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with tuned(stream.sparkSession):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", (table.location / "_progress").path)
            .trigger(**trigger)
            .start()
        )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Check if the table already committed this batch, as Spark may replay it after a restart."""
    return batch_id <= table.notes().get("batch", -1)


def await_query(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
