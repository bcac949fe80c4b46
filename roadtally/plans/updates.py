"""Jobs that replay archived deliveries into a warehouse: initial loads, late files, new months."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.current import CurrentReadings
from roadtally.functions.expressions import date_in, alias_columns, over
from roadtally.operators.versions import join_old_and_new
from roadtally.plans.inputs import resolve_output_folder
from roadtally.quality.deliveries import profile_nulls_by_folder
from roadtally.sources.archive import (
    LATE_READINGS,
    NOVEMBER_READINGS,
    STATION_READINGS,
    Archive,
)
from roadtally.sources.folders import HadoopPath
from roadtally.sources.literals import create_local_df
from roadtally.sources.replay import LandingZone, DataFrameTransform
from roadtally.streaming.bronze import BronzeTable
from roadtally.study import AUTUMN_2025, Study
from roadtally.warehouse import Warehouse

FLOW_BY_DATASET = {
    "holidays": "double(NULL)",
    "bronze": "total_flow",
    "silver": "count_day",
    "gold": "double(count_day)",
}


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Stream each month folder as a separate ingestion flow into one append-only bronze table."""
    root = resolve_output_folder(spark, target)
    bronze = BronzeTable(root)
    bronze.ingest(
        _deliver_to_landing(
            Archive(spark, data_dir), STATION_READINGS, root, study.month_folders
        )
    )
    return bronze.read()


def bronze_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
    stop_at: datetime = datetime(2025, 10, 3),
) -> DataFrame:
    """Stop and resume ingestion, reporting bronze totals to show no rows are lost or duplicated.

    The first run ingests data delivered before ``stop_at``, the second ingests the rest, and the
    third has no new data. Each run resumes using only checkpointed state.
    """
    root = resolve_output_folder(spark, target)
    before_cutoff = f"delivered_at < TIMESTAMP_NTZ '{stop_at}'"
    landing = LandingZone(root, Archive(spark, data_dir))
    snapshots = []
    for run, condition in enumerate(
        (before_cutoff, f"NOT ({before_cutoff})", None), start=1
    ):
        if condition:
            landing.deliver(
                STATION_READINGS,
                study.month_folders,
                f"run_{run}",
                _make_filter(condition),
            )
        bronze = BronzeTable(root)
        bronze.ingest(landing.flows)
        snapshot_exprs = (
            f"{run} AS run_number",
            "source_folder",
            "1L AS row",
            "total_flow",
        )
        snapshots.append(bronze.read().selectExpr(*snapshot_exprs))
    zero_counts = create_local_df(
        spark,
        [
            (run + 1, folder, 0, 0.0)
            for run in range(len(snapshots))
            for folder in landing.folders
        ],
        "run_number int, source_folder string, row bigint, total_flow double",
    )
    grouped = reduce(DataFrame.unionByName, snapshots, zero_counts).groupBy(
        "run_number", "source_folder"
    )
    previous_row_count = (
        f"lag(rows_stored, 1, 0) {over(['source_folder'], 'run_number')}"
    )
    return grouped.agg(
        *alias_columns(rows_stored="sum(row)", flow_stored="sum(total_flow)")
    ).selectExpr(
        "run_number",
        "source_folder",
        f"rows_stored - {previous_row_count} AS rows_added",
        "rows_stored",
        "flow_stored",
    )


def bronze_schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Ingest a later month whose files add a column, and profile nulls by source folder."""
    archive = Archive(spark, data_dir)
    root = resolve_output_folder(spark, target)
    bronze = BronzeTable(root)
    bronze.ingest(
        _deliver_to_landing(archive, STATION_READINGS, root, study.month_folders)
    )
    bronze.ingest(
        _deliver_to_landing(archive, NOVEMBER_READINGS, root, [study.next_month_folder])
    )
    return profile_nulls_by_folder(list(bronze.read_flows().values()))


def raw_to_gold_update(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Update all four tables from the month folders and the holiday list, and return gold.

    The job is idempotent: rerunning it on the same ``target`` only completes unfinished work.
    """
    return _run_initial_load(Archive(spark, data_dir), _warehouse(spark, study, target))


def add_month_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Add November to a loaded warehouse. Its first hours complete the 31 October service day."""
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    _run_initial_load(archive, warehouse)
    return warehouse.update(
        _deliver_to_landing(archive, NOVEMBER_READINGS, warehouse.location)
    )


def dataset_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
    namespace: str = "roadtally",
) -> DataFrame:
    """Register the four datasets in one namespace and list their comments, properties and sizes."""
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    warehouse.update(archive.flows(STATION_READINGS), archive.holiday_list())
    return warehouse.register(namespace).listing()


def silver_refresh_late_files(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Refresh silver with late-arriving files and list inserted, updated and deleted site-days.

    Changes are detected on ``samples_day``. Every usable record has samples, so the total changes
    if and only if a usable record is added to that day.
    """
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    warehouse.publish_holidays(archive.holiday_list())
    warehouse.bronze.adopt(STATION_READINGS, archive.path(STATION_READINGS))
    warehouse.refresh_silver()
    old = warehouse.silver.read()
    warehouse.bronze.ingest(archive.flows(LATE_READINGS))
    refreshed_dates = warehouse.refresh_silver()
    old = old.filter(date_in("service_date", refreshed_dates))
    new = warehouse.silver.read(refreshed_dates)
    joined = join_old_and_new(old, new, SITE_DAY_COLUMNS, ("count_day", "samples_day"))
    return joined.filter("NOT (old_samples_day <=> new_samples_day)").selectExpr(
        *SITE_DAY_COLUMNS,
        "if(NOT in_old, 'insert', if(in_new, 'update', 'delete')) AS change_type",
        "old_count_day",
        "new_count_day",
        "old_samples_day",
        "new_samples_day",
    )


def gold_refresh_late_files(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Ingest late files through the monthly flows and compare site averages before and after."""
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    old = _run_initial_load(archive, warehouse)
    new = warehouse.update(
        _deliver_to_landing(archive, LATE_READINGS, warehouse.location)
    )
    return _compare_gold_revisions(old, new, [span.count for span in study.day.spans])


def gold_refresh_holiday_edit(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
    dropped_type: str = "Residual",
) -> DataFrame:
    """Stop excluding one holiday type and compare site averages before and after.

    Readings are aggregated once. The edit reuses those aggregates to recompute only the dates
    that are no longer excluded.
    """
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    warehouse.bronze.adopt(STATION_READINGS, archive.path(STATION_READINGS))
    all_holidays = archive.holiday_list()
    old = warehouse.update({}, all_holidays)
    new = warehouse.update({}, all_holidays.filter(col("holiday_type") != dropped_type))
    return _compare_gold_revisions(old, new, ["count_day"])


def full_refresh_withdrawn_files(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
    recalled: date = date(2025, 10, 1),
) -> DataFrame:
    """Remove a recalled delivery from a loaded warehouse and compare averages before and after.

    Bronze is append-only, so after the files delivered on ``recalled`` are removed from their
    month folders, a full refresh is required to purge their data from all tables.
    """
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    landing = LandingZone(warehouse.location, archive)
    is_recalled = f"date(delivered_at) = '{recalled}'"
    for delivery, condition in (
        ("sound", f"NOT ({is_recalled})"),
        ("recalled", is_recalled),
    ):
        landing.deliver(
            STATION_READINGS, study.month_folders, delivery, _make_filter(condition)
        )
    old = warehouse.update(landing.flows, archive.holiday_list())
    landing.withdraw("recalled")
    new = warehouse.update(landing.flows, full_refresh=True)
    return _compare_gold_revisions(old, new, [span.count for span in study.day.spans])


def expectation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
) -> DataFrame:
    """Log expectation results over all candidate silver rows after each update.

    The updates cover the initial load, the late files, November, and a run with no new data.
    """
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    for flows in _simulate_deliveries(archive, warehouse):
        warehouse.update(flows, archive.holiday_list())
    warehouse.update(flows)
    return warehouse.expectation_history.read()


def named_tables_stay_current(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = AUTUMN_2025,
    target: str | None = None,
    namespace: str = "roadtally_live",
    dropped_type: str = "Residual",
) -> DataFrame:
    """Report row counts and flow totals for the four catalog tables after each of four updates.

    The updates cover the initial load, the late files, November, and the removal of one holiday
    type. The tables are registered once, before the first update.
    """
    archive = Archive(spark, data_dir)
    warehouse = _warehouse(spark, study, target)
    catalog = warehouse.register(namespace)
    holiday_list = archive.holiday_list()
    snapshots = []

    def record_snapshot() -> None:
        update_expr = f"{len(snapshots) + 1} AS update_number"
        table_stats = (
            catalog.table(name).selectExpr(
                update_expr,
                f"'{name}' AS dataset",
                "count(*) AS row_count",
                f"sum({flow_expr}) AS flow",
            )
            for name, flow_expr in FLOW_BY_DATASET.items()
        )
        snapshots.append(reduce(DataFrame.unionByName, table_stats))

    for flows in _simulate_deliveries(archive, warehouse):
        warehouse.update(flows, holiday_list)
        record_snapshot()
    warehouse.update({}, holiday_list.filter(col("holiday_type") != dropped_type))
    record_snapshot()
    return reduce(DataFrame.unionByName, snapshots)


def latest_record_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the latest version of each reading, then upsert the late deliveries."""
    archive = Archive(spark, data_dir)
    current = CurrentReadings(resolve_output_folder(spark, target))
    for table in (STATION_READINGS, LATE_READINGS):
        current.merge(archive.readings(table))
    return current.read()


def _warehouse(spark: SparkSession, study: Study, target: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, target).path, study)


def _deliver_to_landing(
    archive: Archive, table: str, root: HadoopPath, expected_folders: Sequence[str] = ()
) -> dict[str, str]:
    """Write an archived table to monthly landing folders and return the flows for all folders."""
    return LandingZone(root, archive).deliver(table, expected_folders)


def _make_filter(condition: str) -> DataFrameTransform:
    return lambda df: df.filter(condition)


def _simulate_deliveries(
    archive: Archive, warehouse: Warehouse
) -> Iterator[dict[str, str]]:
    """Deliver the initial, late and November files in order, yielding the flows after each."""
    yield _deliver_to_landing(
        archive, STATION_READINGS, warehouse.location, warehouse.study.month_folders
    )
    for table in (LATE_READINGS, NOVEMBER_READINGS):
        yield _deliver_to_landing(archive, table, warehouse.location)


def _run_initial_load(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Load the initial deliveries and the holiday list into the warehouse, and return gold."""
    flows = _deliver_to_landing(
        archive, STATION_READINGS, warehouse.location, warehouse.study.month_folders
    )
    return warehouse.update(flows, archive.holiday_list())


def _compare_gold_revisions(
    old: DataFrame, new: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Join two gold revisions. A site missing from one gets a weekday count of 0 on that side."""
    joined = join_old_and_new(
        old, new, ("year", *SITE_COLUMNS), (*count_columns, "number_of_weekdays")
    )
    return joined.selectExpr(
        *SITE_COLUMNS,
        *(f"new_{column} AS {column}" for column in count_columns),
        "coalesce(new_number_of_weekdays, 0) AS number_of_weekdays",
        "old_count_day",
        "coalesce(old_number_of_weekdays, 0) AS old_number_of_weekdays",
    )
