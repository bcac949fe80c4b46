"""End-to-end tests for warehouse updates: incremental refresh, full refresh and recovery."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace
from datetime import time

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from roadtally.operators.averages import build_gold
from roadtally.operators.site_days import get_valid_site_days, build_silver
from roadtally.plans.definitions import load_sql_definition
from roadtally.plans.registry import JOBS
from roadtally.sources.tables import StoredTable
from roadtally.study import AUTUMN_2025, ServiceDay
from roadtally.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    READING_FIELDS,
    deliver,
    make_full_day,
    holiday_list,
    on,
    reading,
    values,
)

TUESDAY = "2025-09-02"
WEDNESDAY = "2025-09-03"
THURSDAY = "2025-09-04"
FRIDAY = "2025-09-05"


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, root.path)


@pytest.fixture
def flows(tmp_path):
    return {"september": tmp_path / "09"}


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    JOBS["raw_to_gold_update"](spark, awkward_data, target=str(root))
    shutil.copy(f"{awkward_data}/station_inventory.parquet", root)
    return str(root)


def get_table_revisions(warehouse):
    tables = (warehouse.holidays, warehouse.bronze, warehouse.silver, warehouse.gold)
    return [table.describe().get("revision") for table in tables]


def assert_matches_full_rebuild(warehouse):
    valid_df = get_valid_site_days(
        warehouse.bronze.read(), warehouse.holidays.read(), warehouse.study
    )
    silver_df = build_silver(valid_df, warehouse.study.day)
    assert_same_rows(warehouse.silver.read(), silver_df)
    assert_same_rows(warehouse.gold.read(), build_gold(silver_df, warehouse.study))


def test_every_update_refreshes_views_and_expectation_counts(
    spark, root, warehouse, flows
):
    *partial_day, last_row = make_full_day(WEDNESDAY)
    deliver(
        flows["september"],
        [*partial_day, *make_full_day(THURSDAY), *make_full_day(FRIDAY)[1:]],
    )
    warehouse.register("following")
    warehouse.update(flows)
    deliver(flows["september"], [last_row])
    for _ in range(2):
        Warehouse(spark, root.path).update(flows)
    for table in (warehouse.bronze, warehouse.silver, warehouse.gold):
        assert_same_rows(spark.table(f"following.{table.dataset.name}"), table.read())
    history_df = warehouse.expectation_history.read().filter(
        "expectation = 'complete_day'"
    )
    counts = values(history_df, "update_number", "passed", "failed", "stored_rows")
    assert counts == [(1, 1, 2, 1), (2, 2, 1, 2), (3, 2, 1, 2)]
    incremental_counts_df = warehouse.expectation_counts()
    warehouse.update(flows, rebuild=True)
    assert_same_rows(incremental_counts_df, warehouse.expectation_counts())


def test_full_refresh_drops_rows_from_withdrawn_files_even_if_interrupted(
    warehouse, flows, tmp_path
):
    deliver(flows["september"], make_full_day(WEDNESDAY))
    withdrawn_file = deliver(
        flows["september"], [*make_full_day(THURSDAY), reading(f"{WEDNESDAY} 12:00")]
    )
    warehouse.update(flows)
    withdrawn_file.rename(tmp_path / "withdrawn.parquet")
    warehouse.bronze.ingest({}, reset=True)
    assert values(warehouse.update(flows), "count_day", "number_of_weekdays") == [
        (2880, 1)
    ]
    assert_matches_full_rebuild(warehouse)
    revisions_before = get_table_revisions(warehouse)
    warehouse.update(flows)
    assert get_table_revisions(warehouse) == revisions_before


def test_study_outside_built_in_holiday_range_requires_holiday_list(
    spark, root, warehouse, flows
):
    deliver(flows["september"], make_full_day("2026-01-01"))
    warehouse.update(flows)
    extended_warehouse = Warehouse(
        spark, root.path, replace(AUTUMN_2025, last_date=on("2026-01-31"))
    )
    with pytest.raises(ValueError, match="needs a holiday list"):
        extended_warehouse.update(flows)
    assert extended_warehouse.update(flows, holiday_list(spark, "2026-01-01")).isEmpty()


def test_study_weekday_records_prunes_bronze_partitions(
    spark, awkward_warehouse, capsys
):
    JOBS["study_weekday_records"](spark, awkward_warehouse).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: [^]]*bronze_date#\d+ >= 2025-08-31", plan)


def test_late_files_insert_update_and_delete_days(spark, warehouse, flows):
    *partial_day, last_row = make_full_day(WEDNESDAY)
    unchanged_day = make_full_day("2025-09-08")
    deliver(
        flows["september"],
        [
            *partial_day,
            *make_full_day(THURSDAY),
            *make_full_day(FRIDAY),
            *unchanged_day,
        ],
    )
    warehouse.update(flows, holiday_list(spark))
    assert values(warehouse.expectation_counts(), "dropped_rows") == [1] * 7

    deliver(
        flows["september"],
        [last_row, reading(f"{THURSDAY} 12:00"), reading(f"{FRIDAY} 12:01")],
    )
    warehouse.bronze.ingest(flows)
    assert warehouse.refresh_silver() == set(map(on, (WEDNESDAY, THURSDAY, FRIDAY)))
    warehouse.refresh_gold()
    assert values(warehouse.silver.read(), "day_of_week", "count_day") == [
        ("Monday", 2880),
        ("Thursday", 2890),
        ("Wednesday", 2880),
    ]
    assert_matches_full_rebuild(warehouse)

    revisions_before = get_table_revisions(warehouse)
    warehouse.update(flows, holiday_list(spark))
    assert get_table_revisions(warehouse) == revisions_before


def test_november_flow_completes_last_service_day(warehouse, tmp_path):
    full_day = make_full_day("2025-10-31")
    flows = {"october": tmp_path / "10"}
    deliver(flows["october"], full_day[:252])
    assert warehouse.update(flows).isEmpty()
    flows["november"] = tmp_path / "11"
    deliver(
        flows["november"], full_day[252:], READING_FIELDS | {"truck_flow": pa.float64()}
    )
    assert values(warehouse.update(flows), "last_service_date") == [on("2025-10-31")]


def test_holiday_changes_do_not_rewrite_bronze_or_site_day_aggregates(
    spark, warehouse, flows
):
    deliver(
        flows["september"], [*make_full_day(TUESDAY, 20), *make_full_day(WEDNESDAY)]
    )
    assert values(warehouse.update(flows), "count_day") == [2880]
    aggregates_metadata = warehouse.silver_layer.tallies.describe()
    bronze_metadata = warehouse.bronze.describe()
    assert values(
        warehouse.update({}, holiday_list(spark, WEDNESDAY)), "count_day"
    ) == [5760]
    assert values(warehouse.update({}), "count_day") == [5760]
    assert warehouse.silver_layer.tallies.describe() == aggregates_metadata
    assert warehouse.bronze.describe() == bronze_metadata


def test_invalid_holiday_list_fails_update_before_any_commit(spark, warehouse, flows):
    deliver(flows["september"], make_full_day(WEDNESDAY))
    with pytest.raises(SparkRuntimeException):
        warehouse.update(flows, holiday_list(spark, "2025-13-01"))
    assert get_table_revisions(warehouse) == [None] * 4


@pytest.mark.parametrize("failing", ["site_day_tallies", "silver", "gold"])
def test_interrupted_update_completes_on_restart(
    spark, root, flows, monkeypatch, failing
):
    deliver(flows["september"], make_full_day(WEDNESDAY))
    Warehouse(spark, root.path).update(flows)
    deliver(
        flows["september"], [*make_full_day(THURSDAY), reading(f"{WEDNESDAY} 12:00")]
    )
    original_replace = StoredTable.replace

    def fail_on_target_table(table, *args, **kwargs):
        if table.dataset.name == failing:
            raise InterruptedError
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_target_table)
        Warehouse(spark, root.path).update(flows)
    restarted_warehouse = Warehouse(spark, root.path)
    assert values(restarted_warehouse.gold.read(), "count_day") == [2880]
    assert values(
        restarted_warehouse.update(flows), "count_day", "number_of_weekdays"
    ) == [(2885, 2)]


def test_changing_filter_or_periods_reaggregates_bronze(spark, root, warehouse, flows):
    day_with_nan = [
        *make_full_day(THURSDAY),
        reading(f"{THURSDAY} 12:01", total_flow=float("nan")),
    ]
    deliver(flows["september"], [*make_full_day(WEDNESDAY), *day_with_nan])
    assert values(warehouse.update(flows), "number_of_weekdays") == [1]
    filtered_warehouse = Warehouse(
        spark, root.path, record_filter="NOT isnan(total_flow)"
    )
    assert values(filtered_warehouse.update(flows), "number_of_weekdays") == [2]
    assert values(filtered_warehouse.update(flows, rebuild=True), "count_day") == [2880]

    two_period_study = replace(
        AUTUMN_2025, day=ServiceDay((("EARLY", time(3)), ("LATE", time(9))))
    )
    two_period_warehouse = Warehouse(spark, root.path, two_period_study)
    assert values(two_period_warehouse.update(flows), "count_early", "count_late") == [
        (720, 2160)
    ]
    assert_matches_full_rebuild(two_period_warehouse)
    two_period_warehouse.register("recut")
    assert_same_rows(spark.table("recut.silver"), two_period_warehouse.silver.read())


def test_refresh_restores_silver_table_overwritten_by_job(
    spark, root, warehouse, flows
):
    deliver(
        flows["september"], [*make_full_day(WEDNESDAY), *make_full_day("2025-09-06")]
    )
    warehouse.update(flows)
    saturday_study = replace(AUTUMN_2025, days_of_week=("Saturday",))
    overwritten_df = JOBS["silver_weekday_counts"](
        spark, root.path, study=saturday_study, target=root.path
    )
    assert values(overwritten_df, "day_of_week") == ["Saturday"]
    warehouse.refresh_silver()
    assert values(warehouse.silver.read(), "day_of_week") == ["Wednesday"]


def test_sql_reads_registered_datasets(spark, warehouse, flows, tmp_path):
    deliver(tmp_path / "archive" / "2025", make_full_day(WEDNESDAY))
    warehouse.bronze.adopt("archive", tmp_path / "archive")
    deliver(flows["september"], make_full_day(THURSDAY))
    warehouse.update(flows)
    evolved_fields = READING_FIELDS | {"truck_flow": pa.float64()}
    deliver(
        flows["september"],
        [reading(f"{THURSDAY} 12:00", truck_flow=2.0)],
        evolved_fields,
    )
    warehouse.update(flows)
    listing_df = warehouse.register("registered").listing()
    for table in (
        warehouse.holidays,
        warehouse.bronze,
        warehouse.silver,
        warehouse.gold,
    ):
        assert_same_rows(spark.table(f"registered.{table.dataset.name}"), table.read())
        assert table.dataset.comment in values(listing_df, "description")
    assert values(
        listing_df, "dataset", "kind", "quality", "column_count", "row_count"
    ) == [
        ("bronze", "streaming_table", None, 21, 577),
        ("gold", "materialized_view", "gold", 17, 1),
        ("holidays", "materialized_view", None, 3, 42),
        ("silver", "materialized_view", "silver", 33, 2),
    ]


@pytest.mark.parametrize(
    ("job", "reads_bronze"),
    [
        ("site_day_counts", False),
        ("daily_completeness", False),
        ("gold_with_inventory", False),
        ("holiday_traffic_effect", False),
        ("record_attrition", True),
    ],
)
def test_jobs_accept_warehouse_as_input(
    spark, awkward_data, awkward_warehouse, job, reads_bronze
):
    result_df = JOBS[job](spark, awkward_warehouse)
    assert_same_rows(result_df, run_sql(awkward_data, load_sql_definition(job)))
    assert any("/bronze/" in path for path in result_df.inputFiles()) == reads_bronze


def test_rejects_aggregates_built_with_different_periods(spark, awkward_warehouse):
    two_period_study = replace(
        AUTUMN_2025, day=ServiceDay((("EARLY", time(3)), ("LATE", time(9))))
    )
    with pytest.raises(ValueError, match="other rules"):
        JOBS["site_day_counts"](spark, awkward_warehouse, study=two_period_study)
