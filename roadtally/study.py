"""Study configuration: the slots and periods of a service day, and the dates to include."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

MINUTES_PER_DAY = 24 * 60
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class SlotSpan:
    """A named range of consecutive slots, and the names of its metric columns."""

    name: str
    slots: range

    @property
    def suffix(self) -> str:
        return self.name.lower()

    @property
    def count(self) -> str:
        """Name of the column with the span's vehicle count."""
        return f"count_{self.suffix}"

    @property
    def samples(self) -> str:
        """Name of the column with the span's detector sample count."""
        return f"samples_{self.suffix}"

    @property
    def periods(self) -> str:
        """Name of the column with the span's distinct timestamp count."""
        return f"periods_{self.suffix}"

    @property
    def is_complete(self) -> str:
        """SQL predicate that checks the span has exactly as many distinct timestamps as slots."""
        return f"{self.periods} = {len(self.slots)}"

    def contains(self, slot_expr: str) -> str:
        """Return a SQL predicate that checks the slot number ``slot_expr`` is in the span."""
        return f"{slot_expr} >= {self.slots.start} AND {slot_expr} < {self.slots.stop}"


@dataclass(frozen=True)
class ServiceDay:
    """A reporting day that starts with its first period and lasts 24 wall-clock hours.

    Detectors report once per slot of ``slot_minutes``. Slots are numbered from 0 at the start of
    the service day, so a period that crosses midnight is still one contiguous range.
    """

    period_starts: tuple[tuple[str, time], ...] = (
        ("EA", time(3, 0)),
        ("AM", time(6, 0)),
        ("MD", time(9, 0)),
        ("PM", time(15, 30)),
        ("EV", time(19, 0)),
    )
    slot_minutes: int = 5

    def __post_init__(self) -> None:
        if self.slot_minutes <= 0 or 60 % self.slot_minutes:
            raise ValueError("slot_minutes must divide an hour")
        names = [name.lower() for name, _ in self.period_starts]
        if not names or len({"day", *names}) != len(names) + 1:
            raise ValueError("periods need distinct names other than 'day'")
        if not all(name.isascii() and name.isidentifier() for name in names):
            raise ValueError("period names must be usable in column names")
        if self.opens_at.minute:
            raise ValueError("the service day must open on a full hour")
        for name, start in self.period_starts:
            if start.minute % self.slot_minutes or start.second or start.microsecond:
                raise ValueError(f"period {name} does not start on a slot boundary")
        if not all(period.slots for period in self.periods):
            raise ValueError("periods must be listed in the order of the service day")

    @property
    def opens_at(self) -> time:
        return self.period_starts[0][1]

    @property
    def opening_minute(self) -> int:
        return self.opens_at.hour * 60

    @property
    def slots_per_hour(self) -> int:
        return 60 // self.slot_minutes

    @property
    def slots_per_day(self) -> int:
        return MINUTES_PER_DAY // self.slot_minutes

    def slot_at(self, minute_of_day: int) -> int:
        """Return the slot number for the given minute after midnight."""
        return (
            (minute_of_day - self.opening_minute) % MINUTES_PER_DAY // self.slot_minutes
        )

    @property
    def periods(self) -> tuple[SlotSpan, ...]:
        """The time-of-day periods, which cover the day without gaps or overlaps."""
        starts = [
            self.slot_at(start.hour * 60 + start.minute)
            for _, start in self.period_starts
        ]
        stops = [*starts[1:], self.slots_per_day]
        return tuple(
            SlotSpan(name, range(start, stop))
            for (name, _), start, stop in zip(self.period_starts, starts, stops)
        )

    @property
    def whole(self) -> SlotSpan:
        return SlotSpan("DAY", range(self.slots_per_day))

    @property
    def spans(self) -> tuple[SlotSpan, ...]:
        """All spans with a published count: the whole day followed by its periods."""
        return (self.whole, *self.periods)


STANDARD_DAY = ServiceDay()


@dataclass(frozen=True)
class Study:
    """The service dates to average over, before holidays are excluded."""

    label: str
    first_date: date
    last_date: date
    days_of_week: tuple[str, ...] = DAY_NAMES[:5]
    day: ServiceDay = STANDARD_DAY

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError("the study ends before it begins")
        if not self.days_of_week or not set(self.days_of_week) <= set(DAY_NAMES):
            raise ValueError(f"days_of_week must be some of {', '.join(DAY_NAMES)}")

    @property
    def opens_at(self) -> datetime:
        """Start of the first service date (inclusive)."""
        return datetime.combine(self.first_date, self.day.opens_at)

    @property
    def closes_at(self) -> datetime:
        """End of the last service date (exclusive)."""
        return datetime.combine(self.last_date + timedelta(days=1), self.day.opens_at)

    @property
    def dates(self) -> list[date]:
        """The dates in range that fall on one of the study's days of the week."""
        return [
            day
            for day in self._calendar()
            if DAY_NAMES[day.weekday()] in self.days_of_week
        ]

    @property
    def month_folders(self) -> list[str]:
        """The ``yyyy/MM`` source folders for the study's months."""
        return sorted({f"{day:%Y/%m}" for day in self._calendar()})

    @property
    def next_month_folder(self) -> str:
        """The next month's folder, needed because a month's last service date extends into it."""
        return f"{self.last_date.replace(day=1) + timedelta(days=31):%Y/%m}"

    def _calendar(self) -> list[date]:
        num_days = (self.last_date - self.first_date).days + 1
        return [self.first_date + timedelta(days=offset) for offset in range(num_days)]


AUTUMN_2025 = Study("September-October 2025", date(2025, 9, 1), date(2025, 10, 31))
