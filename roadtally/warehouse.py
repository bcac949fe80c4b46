"""A warehouse of holiday, bronze, silver and gold tables under one root folder."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtally.catalog import Namespace, PublishedDataset
from roadtally.datasets import (
    EXPECTATION_HISTORY,
    GOLD,
    HOLIDAYS,
    NAMESPACE,
    SITE_DAY_AGGREGATES,
)
from roadtally.operators.averages import build_gold
from roadtally.operators.calendar import distinct_dates, study_dates, parse_holidays
from roadtally.operators.site_days import silver_expectations
from roadtally.silver import SilverLayer
from roadtally.sources.folders import HadoopPath
from roadtally.sources.holidays import built_in_holiday_list
from roadtally.sources.tables import RevisionLog, StoredTable
from roadtally.streaming.bronze import FILES_PER_BATCH, BronzeTable
from roadtally.study import AUTUMN_2025, Study


class Warehouse:
    """The four published datasets of a study, stored under ``root``.

    Each step reads the previous step's stored output and skips its write if that is unchanged, so
    an interrupted update can be completed by rerunning it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        study: Study = AUTUMN_2025,
        record_filter: str = "true",
    ) -> None:
        self.spark = spark
        self.study = study
        self.location = HadoopPath(spark, str(root))
        self.holidays = StoredTable(self.location, HOLIDAYS)
        self.bronze = BronzeTable(self.location)
        self.silver_layer = SilverLayer(self.location, study.day, record_filter)
        self.silver = self.silver_layer.table
        self.gold = StoredTable(self.location, GOLD)
        self.expectation_history = StoredTable(self.location, EXPECTATION_HISTORY)
        self._namespace = RevisionLog(self.location / NAMESPACE.name)

    @classmethod
    def existing(cls, spark: SparkSession, root: str, study: Study) -> Warehouse | None:
        """Open the warehouse at ``root`` with its stored record filter. Return None if absent."""
        rules = (
            StoredTable(HadoopPath(spark, str(root)), SITE_DAY_AGGREGATES)
            .notes()
            .get("rules")
        )
        return cls(spark, root, study, rules["record_filter"]) if rules else None

    def update(
        self,
        flows: Mapping[str, str],
        holiday_list: DataFrame | None = None,
        rebuild: bool = False,
        files_per_batch: int = FILES_PER_BATCH,
        full_refresh: bool = False,
    ) -> DataFrame:
        """Run the pipeline on new raw files and return gold. A failing step aborts the update.

        ``flows`` maps names to folders of raw Parquet files. If ``holiday_list`` is omitted, the
        stored list is kept, and a new warehouse uses the built-in list if it covers the study.
        ``rebuild`` recomputes silver and gold from all of bronze instead of incrementally.
        ``full_refresh`` also reloads bronze from the files currently in the source folders.
        """
        if holiday_list is not None:
            self.publish_holidays(holiday_list)
        elif self.holidays.notes().get("built_in", True):
            default_holidays = built_in_holiday_list(self.spark, covering=self.study)
            self.publish_holidays(default_holidays, built_in=True)
        self.bronze.ingest(flows, files_per_batch, reset=full_refresh)
        self.refresh_silver(rebuild)
        self.refresh_gold()
        self._log_expectations()
        return self.gold.read()

    def publish_holidays(self, holiday_list: DataFrame, built_in: bool = False) -> None:
        """Validate the list and overwrite the holiday table. An invalid list changes nothing."""
        parsed_df = parse_holidays(holiday_list)
        metadata = {"built_in": built_in}
        if self.holidays.notes() != metadata or _rows_differ(
            parsed_df, self.holidays.read()
        ):
            self.holidays.replace(parsed_df, notes=metadata)
        self._show(self.holidays)

    def refresh_silver(self, rebuild: bool = False) -> set[date]:
        """Update silver from bronze and the holiday table, and return the recomputed dates.

        Changing the periods or the record filter, or resetting bronze, forces a ``rebuild``.
        """
        layer = self.silver_layer
        loads = self.bronze.loads()
        resets = self.bronze.resets()
        metadata = layer.tallies.notes()
        needs_rebuild = (
            rebuild or layer.rules_changed() or metadata.get("bronze_resets") != resets
        )
        processed_loads = {} if needs_rebuild else metadata["bronze_loads"]
        if needs_rebuild or loads != processed_loads:
            progress = {"bronze_loads": loads, "bronze_resets": resets}
            layer.absorb(
                self.bronze.read(after=processed_loads), progress, needs_rebuild
            )
        refreshed_dates = layer.refresh(
            distinct_dates(study_dates(self.holidays.read(), self.study))
        )
        self._show(self.bronze, self.silver)
        return refreshed_dates

    def refresh_gold(self) -> None:
        """Fully rebuild gold if silver changed, as a new day affects almost every site average."""
        lineage = {
            "silver": self.silver.describe().get("revision"),
            "label": self.study.label,
        }
        if self.gold.notes() != lineage:
            self.gold.replace(build_gold(self.silver.read(), self.study), notes=lineage)
        self._show(self.gold)

    def expectation_counts(self) -> DataFrame:
        """Return the counts per expectation for all silver candidate rows, across all updates."""
        counts = self.silver.notes().get("expectations", {})
        return silver_expectations(self.study.day).report(self.spark, counts)

    def register(self, namespace: str) -> Namespace:
        """Register the four datasets as SQL views, such as ``namespace.gold``.

        The namespace is stored with the tables, and every later update refreshes its views.
        """
        settings = self._namespace.latest()
        if settings.get("name") != namespace:
            self._namespace.add(settings, NAMESPACE, name=namespace)
        self._show(self.holidays, self.bronze, self.silver, self.gold)
        return Namespace(self.spark, namespace)

    def _show(self, *tables: PublishedDataset) -> None:
        """Refresh the views of the given tables that exist, if a namespace is registered."""
        if name := self._namespace.latest().get("name"):
            namespace = Namespace(self.spark, name)
            namespace.create((self.location / NAMESPACE.name / "database").path)
            for table in tables:
                if table.describe():
                    namespace.register(table)

    def _log_expectations(self) -> None:
        """Append this update's expectation counts to the history, even if there was no new data."""
        update_number = self.expectation_history.notes().get("updates", 0) + 1
        row_count_expr = f"{self.silver.read().count()}L AS stored_rows"
        entry = self.expectation_counts().selectExpr(
            f"{update_number} AS update_number", "*", row_count_expr
        )
        self.expectation_history.append(entry.coalesce(1), {"updates": update_number})


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
