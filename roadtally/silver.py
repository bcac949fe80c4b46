"""Incremental maintenance of the silver table, reading each raw record only once.

Records are merged into stored site-day aggregates for every date, complete or not, and silver is
derived from those aggregates. Processing a late file reads only its own records and the aggregates
for the affected dates. Changing the holiday list or study reads no raw records.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import struct

from roadtally.datasets import SILVER, SILVER_BY_MONTH, SITE_DAY_AGGREGATES
from roadtally.operators.calendar import distinct_dates
from roadtally.operators.records import usable_records
from roadtally.operators.site_days import (
    DEFERRED_REJECT_REASONS,
    finalize_site_days,
    silver_expectations,
    build_silver,
    site_day_aggregator,
)
from roadtally.sources.folders import HadoopPath, cached
from roadtally.sources.tables import StoredTable
from roadtally.study import STANDARD_DAY, ServiceDay


def rebuild_silver(
    root: HadoopPath, site_days_df: DataFrame, day: ServiceDay
) -> StoredTable:
    """Rebuild the silver table, counting failures per expectation in the same pass."""
    table = StoredTable(root, SILVER_BY_MONTH)
    observation = Observation()
    notes = {"tallies": None, "expectations": observation}
    table.replace(build_silver(site_days_df, day, observation), notes=notes)
    return table


class SilverLayer:
    """Manages the silver ``table`` and its source site-day aggregates (``tallies``).

    ``record_filter`` is a SQL predicate applied in addition to the record validity checks, such as
    ``NOT isnan(total_flow)``.
    """

    def __init__(
        self,
        root: HadoopPath,
        day: ServiceDay = STANDARD_DAY,
        record_filter: str = "true",
    ) -> None:
        self.day = day
        self.record_filter = record_filter
        self.tallies = StoredTable(root, SITE_DAY_AGGREGATES)
        self.table = StoredTable(root, SILVER)
        self._rules = {
            "slot_minutes": day.slot_minutes,
            "periods": [[name, start.isoformat()] for name, start in day.period_starts],
            "record_filter": record_filter,
        }

    def rules_changed(self) -> bool:
        """Return whether the stored aggregates used different slots, periods or record filter."""
        return self.tallies.notes().get("rules", self._rules) != self._rules

    def site_days(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return aggregated site-days, complete or not, optionally limited to ``dates``."""
        self._require_same_rules()
        return finalize_site_days(
            self.tallies.read(dates).filter("station IS NOT NULL"), self.day
        )

    def absorb(
        self,
        readings_df: DataFrame,
        progress: Mapping[str, Any],
        full_refresh: bool = False,
    ) -> None:
        """Merge raw readings into the aggregates and record ``progress`` in the same commit.

        With ``full_refresh``, rebuild the aggregates from these readings alone.
        """
        if not full_refresh:
            self._require_same_rules()
        aggregator = site_day_aggregator(self.day)
        filtered_df = readings_df.filter(self.record_filter)
        with cached(
            aggregator.partial(
                usable_records(filtered_df, self.day, DEFERRED_REJECT_REASONS)
            )
        ) as partial_df:
            dates = None if full_refresh else distinct_dates(partial_df)
            merged_df = (
                partial_df
                if full_refresh
                else aggregator.merge(self.tallies.with_stored(partial_df, dates))
            )
            notes = {"rules": self._rules, **progress}
            self.tallies.replace(self.tallies.gathered(merged_df), dates, notes)

    def refresh(self, study_dates: Collection[date]) -> set[date]:
        """Sync silver with the aggregates for ``study_dates`` and return the refreshed dates.

        A date is refreshed if its aggregates changed or it was added to or removed from the study.
        """
        self._require_same_rules()
        source_versions = self.tallies.date_versions()
        target_versions = {
            day.isoformat(): source_versions[day]
            for day in study_dates
            if day in source_versions
        }
        notes = self.table.notes()
        published_versions = notes.get("tallies") or {}
        unchanged_dates = [
            day for day, _ in target_versions.items() & published_versions.items()
        ]
        stale_dates = {
            date.fromisoformat(day)
            for day, _ in target_versions.items() ^ published_versions.items()
        }
        if stale_dates or notes.get("tallies") is None:
            site_days_df = finalize_site_days(
                self.tallies.read(stale_dates & set(study_dates)), self.day
            )
            retained_counts = {day: notes["by_date"][day] for day in unchanged_dates}
            self._publish(
                site_days_df,
                stale_dates if unchanged_dates else None,
                target_versions,
                retained_counts,
            )
        return stale_dates

    def _publish(
        self,
        site_days_df: DataFrame,
        dates: Collection[date] | None,
        aggregate_versions: Mapping[str, str],
        retained_counts: Mapping[str, Mapping[str, int]],
    ) -> None:
        """Replace ``dates`` and merge their expectation counts with ``retained_counts``."""
        counts_expr = struct(*silver_expectations(self.day).counts())
        with cached(site_days_df):
            count_rows = site_days_df.groupBy("service_date").agg(counts_expr).collect()
            counts_by_date = {
                **retained_counts,
                **{str(day): counts.asDict() for day, counts in count_rows},
            }
            totals = sum(map(Counter, counts_by_date.values()), Counter())
            notes = {
                "tallies": aggregate_versions,
                "by_date": counts_by_date,
                "expectations": totals,
            }
            self.table.replace(
                self.table.gathered(build_silver(site_days_df, self.day)), dates, notes
            )

    def _require_same_rules(self) -> None:
        if self.rules_changed():
            raise ValueError(
                f"{self.tallies.location.path} was tallied under other rules"
            )
