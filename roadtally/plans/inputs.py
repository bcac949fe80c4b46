"""Shared input and output helpers for jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import site_days
from roadtally.operators.averages import site_averages
from roadtally.operators.calendar import exclude_holidays
from roadtally.operators.records import usable_records
from roadtally.sources.archive import STATION_READINGS, Archive
from roadtally.sources.folders import HadoopPath, new_tables_folder
from roadtally.sources.tables import Dataset, StoredTable
from roadtally.study import AUTUMN_2025, Study
from roadtally.warehouse import Warehouse


class StudyInputs:
    """Lazily evaluated pipeline stages, from an archive's raw readings to site averages."""

    def __init__(self, spark: SparkSession, data_dir: str, study: Study) -> None:
        self.archive = Archive(spark, data_dir)
        self.study = study

    def readings(self, *table_names: str) -> DataFrame:
        """Return the union of raw records from the named tables (default ``STATION_READINGS``)."""
        dfs = map(self.archive.readings, table_names or [STATION_READINGS])
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def readings_near_study(self, *table_names: str) -> DataFrame:
        """Return at least the raw records within a day of the study, pruning others if possible."""
        return self.readings(*table_names)

    def holidays(self) -> DataFrame:
        return self.archive.holidays()

    def usable_records(self) -> DataFrame:
        """Return usable records for all dates."""
        return usable_records(self.readings(), self.study.day)

    def study_records(self, ignored_reasons: Collection[str] = ()) -> DataFrame:
        """Return usable records on study dates."""
        readings = self.readings_near_study()
        return site_days.study_records(
            readings, self.holidays(), self.study, ignored_reasons
        )

    def all_days(self) -> DataFrame:
        """Return site-days for all dates, including incomplete days."""
        return site_days.aggregate_site_days(self.usable_records(), self.study.day)

    def study_days(self) -> DataFrame:
        """Return site-days on study dates, including incomplete days."""
        return site_days.aggregate_site_days(self.study_records(), self.study.day)

    def complete_days(self) -> DataFrame:
        """Return complete site-days for all dates."""
        return self.all_days().filter(site_days.is_complete(self.study.day))

    def kept_days(self) -> DataFrame:
        """Return complete site-days on study dates."""
        return self.study_days().filter(site_days.is_complete(self.study.day))

    def averages(self) -> DataFrame:
        """Return weighted average counts per site over its complete study days."""
        return site_averages(self.kept_days(), self.study.day)


class WarehouseInputs(StudyInputs):
    """Pipeline stages backed by a warehouse. Site-days come from stored aggregates, not records."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.location.path, warehouse.study)
        self._warehouse = warehouse
        self._silver = warehouse.silver_layer

    def readings(self, *table_names: str) -> DataFrame:
        """Return all bronze rows that pass the record filter. ``table_names`` is ignored."""
        return self._warehouse.bronze.read().filter(self._silver.record_filter)

    def readings_near_study(self, *table_names: str) -> DataFrame:
        margin = timedelta(days=1)
        date_range = (self.study.opens_at - margin).date(), (
            self.study.closes_at + margin
        ).date()
        return self._warehouse.bronze.read(dates=date_range).filter(
            self._silver.record_filter
        )

    def holidays(self) -> DataFrame:
        return self._warehouse.holidays.read()

    def all_days(self) -> DataFrame:
        return self._silver.site_days()

    def study_days(self) -> DataFrame:
        weekdays = self._silver.site_days(self.study.dates)
        return exclude_holidays(weekdays, self.holidays(), self.study)


def open_inputs(
    spark: SparkSession, data_dir: str, study: Study = AUTUMN_2025
) -> StudyInputs:
    """Open ``data_dir`` as a warehouse if it is a warehouse root, otherwise as an archive."""
    warehouse = Warehouse.existing(spark, data_dir, study)
    return (
        WarehouseInputs(warehouse) if warehouse else StudyInputs(spark, data_dir, study)
    )


def resolve_output_folder(spark: SparkSession, target: str | None) -> HadoopPath:
    return HadoopPath(spark, str(target)) if target else new_tables_folder(spark)


def store(df: DataFrame, dataset: Dataset, target: str | None) -> DataFrame:
    """Overwrite the dataset's table with ``df`` and read it back."""
    table = StoredTable(resolve_output_folder(df.sparkSession, target), dataset)
    table.replace(df)
    return table.read()
