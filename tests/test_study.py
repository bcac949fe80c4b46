"""Tests for service day periods and study date ranges."""

from __future__ import annotations

from datetime import time

import pytest

from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study
from tests.rows import at, on


def test_standard_day_slot_counts():
    slot_counts = {span.name: len(span.slots) for span in STANDARD_DAY.spans}
    assert slot_counts == {"DAY": 288, "EA": 36, "AM": 36, "MD": 78, "PM": 42, "EV": 96}


def test_slot_counts_are_derived_from_slot_length():
    assert [len(span.slots) for span in ServiceDay(slot_minutes=30).spans] == [
        48,
        6,
        6,
        13,
        7,
        16,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"slot_minutes": 7},
        {"slot_minutes": 0},
        {"slot_minutes": 60},
        {"period_starts": ()},
        {"period_starts": (("day", time(3)),)},
        {"period_starts": (("A", time(3)), ("a", time(6)))},
        {"period_starts": (("early morning", time(3)),)},
        {"period_starts": (("A", time(3, 30)),)},
        {"period_starts": (("A", time(3)), ("B", time(9)), ("C", time(6)))},
    ],
)
def test_service_day_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ServiceDay(**settings)


def test_autumn_study():
    assert len(AUTUMN_2025.dates) == 45
    assert AUTUMN_2025.opens_at == at("2025-09-01 03:00")
    assert AUTUMN_2025.closes_at == at("2025-11-01 03:00")
    assert AUTUMN_2025.month_folders == ["2025/09", "2025/10"]
    assert AUTUMN_2025.next_month_folder == "2025/11"


def test_study_across_year_boundary():
    study = Study("winter weekends", on("2025-12-27"), on("2026-01-03"), ("Saturday",))
    assert study.dates == [on("2025-12-27"), on("2026-01-03")]
    assert study.month_folders == ["2025/12", "2026/01"]
    assert study.next_month_folder == "2026/02"


def test_study_rejects_invalid_settings():
    with pytest.raises(ValueError, match="ends before"):
        Study("backwards", on("2025-10-01"), on("2025-09-01"))
    with pytest.raises(ValueError, match="days_of_week"):
        Study("typo", on("2025-09-01"), on("2025-10-01"), ("monday",))
