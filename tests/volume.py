"""Helpers for collecting a job's shuffle and spill metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.rows import (
    HOLIDAY_FIELDS,
    READING_FIELDS,
    Row,
    at,
    deliver,
    make_full_day,
    reading,
)

READINGS = [row for day in range(1, 13) for row in make_full_day(f"2025-10-{day:02d}")]
# Synthetic readings from an October file, with timestamps on 130 dates outside that month.
OUT_OF_RANGE_READINGS = [
    reading("2025-10-04 12:00") | {"timestamp": at(f"2024-{month:02d}-{day:02d} 12:00")}
    for month in range(1, 6)
    for day in range(1, 27)
]
SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


def measure_shuffle_and_spill(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    folder: Path,
    leading_rows: Sequence[Row] = (),
) -> Counter[str]:
    """Run a job on ``leading_rows`` followed by ``READINGS`` and return its summed task metrics.

    The result holds ``shuffled_rows``, ``spilled_bytes`` and ``written_rows``. To simulate a large
    archive, automatic broadcast joins are disabled and sorting more than a day of readings spills.
    """
    late_rows = [
        row | {"total_flow": 11.0, "delivered_at": at("2025-11-15")}
        for row in READINGS[::300]
    ]
    holiday = dict(zip(HOLIDAY_FIELDS, ("2025-10-03", "Made-up Day", "Residual")))
    evolved_fields = READING_FIELDS | {"truck_flow": pa.float64()}
    deliver(
        folder / "station_readings.parquet", [*leading_rows, *READINGS, READINGS[0]]
    )
    deliver(folder / "late_readings.parquet", late_rows)
    deliver(
        folder / "november_readings.parquet",
        make_full_day("2025-11-01"),
        evolved_fields,
    )
    deliver(folder / "holiday_list.parquet", [holiday], HOLIDAY_FIELDS)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with _log_events_with_forced_spills(spark, folder / "events"):
        job(session, str(folder)).write.format("noop").mode("overwrite").save()
    metrics = Counter()
    for line in (folder / "events" / "job").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["spilled_bytes"] += task_metrics["Disk Bytes Spilled"]
            metrics["written_rows"] += task_metrics["Output Metrics"]["Records Written"]
    assert metrics["written_rows"] >= len(READINGS)
    return metrics


@contextmanager
def _log_events_with_forced_spills(spark: SparkSession, folder: Path) -> Iterator[None]:
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_conf = sc.getConf()
    log_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    sc.conf().set(SPILL_THRESHOLD_KEY, "300")
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.conf().remove(SPILL_THRESHOLD_KEY)
        sc.removeSparkListener(listener)
        listener.stop()
