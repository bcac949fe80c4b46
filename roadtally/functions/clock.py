"""Wall-clock arithmetic on ``timestamp_ntz`` columns, independent of session time zone and locale.

Arguments are column names or SQL expressions. Expressions evaluated for every record use integer
arithmetic, which is several times cheaper than calendar arithmetic on timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadtally.functions.expressions import alias_columns
from roadtally.study import DAY_NAMES, MONTH_NAMES, ServiceDay

SECONDS_PER_DAY = 86_400
NO_OFFSET = "INTERVAL '0 00:00:00' DAY TO SECOND"


def floor_minutes(timestamp: str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``. Selecting it drops null timestamps."""
    return expr(f"window({timestamp}, '{minutes} minutes').start")


def service_date(slot_start: str, day: ServiceDay) -> Column:
    """Return the start date of the service day containing the slot."""
    days = f"floor({_seconds_since_service_epoch(slot_start, day)} / {SECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(int({days}))")


def slot_of_day(slot_start: str, day: ServiceDay) -> Column:
    """Return the slot's index within its service day."""
    seconds = (
        f"pmod({_seconds_since_service_epoch(slot_start, day)}, {SECONDS_PER_DAY})"
    )
    return expr(f"int({seconds} div {day.slot_minutes * 60})")


def slot_offset(timestamp: str, slot_start: str) -> Column:
    """Return the interval from the slot start to the timestamp, or zero if they are aligned."""
    return expr(
        f"if({timestamp} = {slot_start}, {NO_OFFSET}, {timestamp} - {slot_start})"
    )


def in_seconds(interval: str) -> str:
    """Return SQL that converts an interval to fractional seconds."""
    return f"double(cast({interval} AS decimal(18, 6)))"


def slot_time(
    day: ServiceDay,
    slot: str = "slot",
    offset: str = NO_OFFSET,
    date: str = "service_date",
) -> Column:
    """Return the slot's start time plus ``offset``. Slot indices may extend into later days."""
    minutes = f"({day.opening_minute} + {day.slot_minutes}L * ({slot}))"
    return expr(
        f"cast({date} AS timestamp_ntz) + ({minutes} * INTERVAL 1 MINUTE + {offset})"
    )


def time_period(day: ServiceDay, slot: str = "slot") -> Column:
    """Return the name of the period containing the slot."""
    branches = " ".join(
        f"WHEN {slot} < {p.slots.stop} THEN '{p.name}'" for p in day.periods
    )
    return expr(f"CASE {branches} END")


def weekday(date: str) -> str:
    """Return SQL for the day of the week, with Monday as 0. 1970-01-01 was a Thursday."""
    return f"pmod(unix_date({date}) + 3, 7)"


def day_name(date: str) -> Column:
    """Return the full English name of the day of the week."""
    return expr(f"elt({weekday(date)} + 1, {', '.join(map(repr, DAY_NAMES))})")


def month_name(date: str) -> Column:
    """Return the full English name of the month."""
    return expr(f"elt(month({date}), {', '.join(map(repr, MONTH_NAMES))})")


def calendar_labels(date: str = "service_date") -> list[Column]:
    """Derive the ``year``, ``month``, ``month_number`` and ``day_of_week`` columns from a date."""
    return alias_columns(
        year=f"year({date})",
        month=month_name(date),
        month_number=f"month({date})",
        day_of_week=day_name(date),
    )


def _seconds_since_service_epoch(timestamp: str, day: ServiceDay) -> str:
    """Return SQL for the seconds since the start of the 1970-01-01 service day.

    No time zone conversion applies to ``timestamp_ntz``.
    """
    return f"(unix_timestamp({timestamp}) - {day.opening_minute * 60})"
