"""Spark performance settings for these jobs. They do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BASE_CONF = {
    # 1 MB of Parquet holds well over 100,000 readings, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Use hash aggregation for sketches and short lists, up to this many groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Listing a year of date partitions is faster on the driver than with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Let AQE coalesce small cached batches to avoid writing hundreds of tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Concurrent writers let a task skip the sort when it writes to only a few partitions.
WRITE_CONF = {**BASE_CONF, "spark.sql.maxConcurrentOutputFileWriters": "4"}

# Covers four months. A task that writes more dates falls back to sorting and may spill.
MAX_UNSORTED_DATES = 127

PARTITIONED_WRITE_CONF = {
    **BASE_CONF,
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_UNSORTED_DATES + 1),
    # Opening a file per date costs more than writing a few rows, so parallelize small writes too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Outlier rows produce tiny files. A high open cost would pack all other files into one task.
    "spark.sql.files.openCostInBytes": "64k",
    # Each open writer buffers a row group and one page per column in memory.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size": str(64 << 10),
}

# For file-to-file copies of raw readings, which make up nearly all warehouse write volume.
COPY_CONF = {
    **PARTITIONED_WRITE_CONF,
    # Cap each task at about three million readings, so larger inputs produce more tasks.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings that only take effect at application startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise retain the checkpoint files of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    config = {**STARTUP_CONF, **(extra_conf or {})}
    builder = SparkSession.builder.appName("roadtally").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_conf_defaults(spark, BASE_CONF)
    return spark


@contextmanager
def tuned(spark: SparkSession, tuning: Mapping[str, str] = BASE_CONF) -> Iterator[None]:
    """Temporarily apply config defaults for actions and streams started inside the block."""
    applied_keys = _apply_conf_defaults(spark, tuning)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_conf_defaults(spark: SparkSession, tuning: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in tuning if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, tuning[key])
    return unset_keys
