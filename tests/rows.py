"""Builders for synthetic input rows. Each row is a dict, and omitted fields are null."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadtally.columns import SITE_COLUMNS
from roadtally.operators.calendar import parse_holidays
from roadtally.study import STANDARD_DAY

Row = dict[str, Any]
SLOT_DURATION = timedelta(minutes=5)

SITE_FIELDS = {
    "station": pa.int64(),
    "district": pa.int32(),
    "freeway": pa.int32(),
    "direction_of_travel": pa.string(),
    "lane_type": pa.string(),
    "station_length": pa.float64(),
}
READING_FIELDS = {
    "timestamp": pa.timestamp("us"),
    **SITE_FIELDS,
    "samples": pa.int64(),
    "percent_observed": pa.float64(),
    "total_flow": pa.float64(),
    "avg_occupancy": pa.float64(),
    "avg_speed": pa.float64(),
    **{f"lane_{lane}_flow": pa.int32() for lane in range(1, 6)},
    "source_folder": pa.string(),
    "source_file": pa.string(),
    "delivered_at": pa.timestamp("us"),
}
INVENTORY_FIELDS = {
    "entry_id": pa.int64(),
    "station": pa.int64(),
    "valid_from": pa.date32(),
    **SITE_FIELDS,
    "postmile": pa.float64(),
    "lanes": pa.int32(),
    "station_name": pa.string(),
    "remarks": pa.string(),
}
HOLIDAY_FIELDS = dict.fromkeys(
    ("holiday_date_string", "holiday_name", "holiday_type"), pa.string()
)
DEFAULT_SITE = dict(zip(SITE_COLUMNS, (1, 4, 80, "N", "ML", 0.5)))


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def on(text: str) -> date:
    return date.fromisoformat(text)


def reading(timestamp: datetime | str | None, **changes: Any) -> Row:
    """Build a valid reading of ten vehicles, delivered the next morning to its monthly folder."""
    timestamp = at(timestamp) if isinstance(timestamp, str) else timestamp
    event_time = timestamp or at("2025-09-15")
    defaults = {
        "timestamp": timestamp,
        **DEFAULT_SITE,
        "samples": 20,
        "percent_observed": 100.0,
        "total_flow": 10.0,
        "avg_speed": 60.0,
        "source_folder": f"{event_time:%Y/%m}",
        "source_file": f"{event_time:%Y-%m-%d}.parquet",
        "delivered_at": datetime.combine(
            event_time.date() + timedelta(days=1), time(4)
        ),
    }
    return defaults | changes


def make_series(
    start: datetime | str, flows: Iterable[float | None], **changes: Any
) -> list[Row]:
    """Build readings for consecutive slots, skipping any slot whose flow is ``None``."""
    start = at(start) if isinstance(start, str) else start
    return [
        reading(start + n * SLOT_DURATION, total_flow=float(flow), **changes)
        for n, flow in enumerate(flows)
        if flow is not None
    ]


def make_full_day(
    service_date: date | str, flow: float = 10, **changes: Any
) -> list[Row]:
    """Build all 288 readings for a service date."""
    return make_series(f"{service_date} 03:00", [flow] * 288, **changes)


def make_kept_day(
    service_date: date | str, counts: float | Sequence[float], **changes: Any
) -> Row:
    """Build a complete site-day row from five period counts or a single daily total."""
    counts = counts if isinstance(counts, Sequence) else (counts, 0, 0, 0, 0)
    row = {"service_date": on(str(service_date)), **DEFAULT_SITE}
    for span, count in zip(STANDARD_DAY.spans, (sum(counts), *counts)):
        slots = len(span.slots)
        row |= {span.count: float(count), span.samples: 20 * slots, span.periods: slots}
    return row | changes


def table(
    rows: Iterable[Row], fields: Mapping[str, pa.DataType] = READING_FIELDS
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession,
    rows: Iterable[Row],
    fields: Mapping[str, pa.DataType] = READING_FIELDS,
) -> DataFrame:
    """Create a DataFrame from rows, using the readings schema unless ``fields`` is given."""
    sql_types = {"int64": "bigint", "int32": "int", "timestamp[us]": "timestamp_ntz"}
    sql_types["date32[day]"] = "date"
    schema = ", ".join(
        f"{name} {sql_types.get(str(dtype), dtype)}" for name, dtype in fields.items()
    )
    return spark.createDataFrame(table(rows, fields), schema)


def make_kept_days_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    fields = {"service_date": pa.date32(), **SITE_FIELDS}
    for span in STANDARD_DAY.spans:
        fields |= {
            span.count: pa.float64(),
            span.samples: pa.int64(),
            span.periods: pa.int64(),
        }
    return make_df(spark, rows, fields)


def holiday_list(
    spark: SparkSession, *dates: str, holiday_type: str = "Actual"
) -> DataFrame:
    entries = (
        dict(zip(HOLIDAY_FIELDS, (day, "Made-up Day", holiday_type))) for day in dates
    )
    return make_df(spark, entries, HOLIDAY_FIELDS)


def holidays(spark: SparkSession, *dates: str) -> DataFrame:
    return parse_holidays(holiday_list(spark, *dates))


def deliver(
    folder: Path,
    rows: Iterable[Row],
    fields: Mapping[str, pa.DataType] = READING_FIELDS,
) -> Path:
    """Write the rows to a new Parquet file in ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table(rows, fields), path)
    return path


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the columns as sorted tuples (nulls first), or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows
