"""Apply vectorized functions to text columns in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from roadtally.llm.words import MAX_TEXTS
from roadtally.workers import distribute_package

CHUNK_BYTES = 1 << 19
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and set a small Arrow batch size unless one is configured.

    Each batch has several copies in off-heap memory. The setting must stay on the session, since
    Spark only reads it when the caller executes the plan.
    """
    distribute_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_chunks(
    columns: Sequence[pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = MAX_TEXTS,
) -> Iterator[list[list[bytes]]]:
    """Yield chunks of the text columns as UTF-8 bytes, treating nulls as empty.

    A row larger than ``chunk_bytes`` is yielded intact as its own chunk.
    """
    columns = [column.cast(pa.large_binary()).fill_null(b"") for column in columns]
    sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        max_rows = (
            np.searchsorted(ends, ends[start] - sizes[start] + chunk_bytes, "right")
            - start
        )
        num_rows = min(max(max_rows, 1), chunk_rows)
        yield [column.slice(start, num_rows).to_pylist() for column in columns]
        start += num_rows
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps lists of texts to an Arrow array.

    ``func`` is broadcast with its captured state, so the caller must bound its size. The UDF is
    marked nondeterministic only to stop Spark from duplicating the call during filter pushdown.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(*chunk) for chunk in text_chunks(columns)]
        )

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
