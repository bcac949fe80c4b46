"""Record-level operations: validate the schema, filter out unusable rows and assign time slots."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from roadtally.columns import RECORD_COLUMNS
from roadtally.functions import clock
from roadtally.functions.expressions import alias_columns
from roadtally.functions.validity import is_usable, reject_reason
from roadtally.study import STANDARD_DAY, ServiceDay


def require_record_columns(readings: DataFrame) -> DataFrame:
    """Return the readings unchanged, or raise ``ValueError`` if their schema is invalid.

    Zoned timestamps are rejected because their service date would depend on the session time zone.
    """
    schema = readings.schema
    missing = [name for name in RECORD_COLUMNS if name not in schema.names]
    if missing:
        raise ValueError(f"readings lack the columns {', '.join(missing)}")
    timestamp_type = schema["timestamp"].dataType
    if not isinstance(timestamp_type, TimestampNTZType):
        raise ValueError(
            f"timestamp must be timestamp_ntz, not {timestamp_type.simpleString()}"
        )
    return readings


def with_reject_reason(readings: DataFrame) -> DataFrame:
    """Select ``RECORD_COLUMNS`` and add ``reject_reason``, keeping all rows."""
    return require_record_columns(readings).select(
        *RECORD_COLUMNS, *alias_columns(reject_reason=reject_reason())
    )


def with_slots(readings: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Add ``service_date``, ``slot`` and ``slot_offset`` to timestamped readings.

    The three columns identify the timestamp exactly; it is not rounded to a slot boundary.
    """
    slot_start = clock.floor_minutes("timestamp", day.slot_minutes)
    slot_columns = alias_columns(
        service_date=clock.service_date("slot_start", day),
        slot=clock.slot_of_day("slot_start", day),
        slot_offset=clock.slot_offset("timestamp", "slot_start"),
    )
    return (
        readings.withColumn("slot_start", slot_start)
        .select("*", *slot_columns)
        .drop("slot_start")
    )


def usable_records(
    readings: DataFrame,
    day: ServiceDay = STANDARD_DAY,
    ignored_reasons: Collection[str] = (),
) -> DataFrame:
    """Filter to usable readings and add their service date and slot columns."""
    return with_slots(readings.filter(is_usable(ignored_reasons)), day)


def with_labels(readings: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Add slot columns, dates, calendar labels and the time period to timestamped readings."""
    return with_slots(readings, day).select(
        "*",
        *clock.calendar_labels(),
        *alias_columns(
            calendar_date="date(timestamp)",
            minute_of_day="hour(timestamp) * 60 + minute(timestamp)",
            time_period=clock.time_period(day),
        ),
    )
