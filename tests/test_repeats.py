"""Tests that deduplication compares only relevant rows and leaves unaffected stored rows intact."""

from __future__ import annotations

from roadtally import datasets
from roadtally.columns import RECORD_COLUMNS
from roadtally.current import CurrentReadings
from roadtally.operators.records import usable_records
from roadtally.operators.versions import get_deduplicated_complete_days
from roadtally.sources.folders import ScratchSpace
from roadtally.sources.tables import StoredTable
from roadtally.streaming.resends import deduplicate_new_readings
from tests.rows import at, make_df, make_full_day, reading, values

DAY = "2025-09-04"
LATER = {"delivered_at": at("2025-11-15")}


def test_sites_with_colliding_hashes_stay_distinct(spark):
    """Spark's hash skips nulls, so these two site keys collide. -0.0 must compare equal to 0.0."""
    site_rows = make_full_day(DAY, district=None, freeway=4, station_length=-0.0)
    colliding_rows = make_full_day(
        DAY, 20, district=4, freeway=None, station_length=0.0
    )
    correction = site_rows[0] | {"total_flow": 0.0, "station_length": 0.0} | LATER
    rows = [*site_rows, *colliding_rows, correction]
    days_df = get_deduplicated_complete_days(usable_records(make_df(spark, rows)))
    assert values(days_df, "district", "count_day") == [(None, 2870), (4, 5760)]


def test_late_batch_writes_only_new_or_changed_rows(spark, root, capsys):
    current = CurrentReadings(root)
    day_rows = make_full_day(DAY)
    current.merge(make_df(spark, day_rows))
    initial_metadata = current.first.describe()
    late_rows = [
        day_rows[0],
        day_rows[1] | {"total_flow": 11.0} | LATER,
        reading(f"{DAY} 12:01", total_flow=12.0),
    ]
    current.merge(make_df(spark, late_rows))
    assert current.first.describe() == initial_metadata
    assert values(current.corrections.read(), "total_flow") == [11, 12]
    assert values(current.read(), "total_flow") == [10] * 287 + [11, 12]
    current.read().explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_compares_only_stored_rows_for_incoming_site_days(spark, root, capsys):
    def make_records_df(rows):
        return usable_records(make_df(spark, rows)).select(
            *RECORD_COLUMNS, "service_date"
        )

    table = StoredTable(root, datasets.DISTINCT_READINGS)
    table.append(
        make_records_df(
            [
                *make_full_day(DAY),
                *make_full_day(DAY, station=2),
                *make_full_day("2025-09-05"),
            ]
        )
    )
    incoming_rows = [
        reading(f"{DAY} 12:00"),
        *[reading(f"{DAY} 12:00", total_flow=11.0)] * 2,
    ]
    with ScratchSpace(spark) as scratch:
        new_df = deduplicate_new_readings(
            make_records_df(incoming_rows), table, scratch
        )
        new_df.explain()
        assert values(new_df, "total_flow") == [11]
    plan_above_table_scan = capsys.readouterr().out.split("distinct_readings")[0]
    plan_between_scans = plan_above_table_scan.split("LocalTableScan")[1]
    assert (
        "BroadcastHashJoin" in plan_between_scans
        and "Aggregate" not in plan_between_scans
    )
    assert not any("2025-09-05" in path for path in new_df.inputFiles())
