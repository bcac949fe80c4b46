"""Maintain the current version of each reading with merge-on-read upserts.

A late-arriving batch is small but touches nearly every date, so rewriting its partitions would
rewrite the table. Instead, the first batch for a date is left unchanged in the base table. Later
inserts and updates are stored separately as corrections and override base rows at read time. They
are compacted into the base table only when there would be too many for a reader to broadcast.

In both cases, stored rows with no conflicting later reading are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from roadtally.columns import RECORD_COLUMNS, SITE_COLUMNS
from roadtally.datasets import CORRECTED_READINGS, BASE_READINGS, UNIDENTIFIED_READINGS
from roadtally.functions.expressions import date_in
from roadtally.functions.validity import is_identified
from roadtally.operators.joins import BROADCAST_ROWS, broadcast_if_small, null_safe_join
from roadtally.operators.portions import batch_dates, count_rows_per_date
from roadtally.operators.records import with_slots
from roadtally.operators.versions import get_latest_records
from roadtally.sources.folders import HadoopPath, ScratchSpace
from roadtally.sources.tables import StoredTable

VERSION_COLUMNS = (*RECORD_COLUMNS, "delivered_at")
DEDUP_KEY = ("timestamp", *SITE_COLUMNS)
# Every read broadcasts the full keys of the corrections, at about 250 bytes each.
MAX_CORRECTIONS = 100_000


class CurrentReadings:
    """Readings deduplicated by site and timestamp. Rows missing either go to ``quarantine``."""

    def __init__(
        self, root: HadoopPath, most_corrections: int = MAX_CORRECTIONS
    ) -> None:
        self._most_corrections = most_corrections
        self.first = StoredTable(root, BASE_READINGS)
        self.corrections = StoredTable(root, CORRECTED_READINGS)
        self.quarantine = StoredTable(root, UNIDENTIFIED_READINGS)

    def merge(self, readings_df: DataFrame) -> None:
        """Upsert readings, inserting new ones and replacing older versions.

        Merges are idempotent and order-independent, so an interrupted merge can be completed by
        rerunning it.
        """
        incoming_df = with_slots(
            readings_df.filter(is_identified()).select(*VERSION_COLUMNS)
        )
        row_counts = count_rows_per_date(incoming_df)
        stored_dates = self.first.date_versions()
        late_counts = Counter(
            {day: n for day, n in row_counts.items() if day in stored_dates}
        )
        if late_counts:
            self._merge_known(incoming_df, late_counts)
        if (
            new_dates := row_counts.keys() - late_counts.keys()
        ) or not self.first.exists():
            with ScratchSpace(readings_df.sparkSession) as scratch:
                self.first.append(
                    _resolve_versions(_filter_by_dates(incoming_df, new_dates), scratch)
                )

        unidentified_df = readings_df.filter(~is_identified()).select(*VERSION_COLUMNS)
        if self.quarantine.exists():
            unidentified_df = unidentified_df.exceptAll(self.quarantine.read())
        self.quarantine.append(unidentified_df)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given service dates."""
        df = self.first.read(dates)
        if self.corrections.exists():
            corrections_df = self.corrections.read(dates)
            keys_df = broadcast_if_small(
                corrections_df.select(*DEDUP_KEY), self._most_corrections
            )
            df = null_safe_join(df, keys_df, DEDUP_KEY, "anti").unionByName(
                corrections_df
            )
        return df.select(*VERSION_COLUMNS)

    def _merge_known(self, incoming_df: DataFrame, late_counts: Counter[date]) -> None:
        """Merge rows into existing dates. ``late_counts`` is the incoming row count per date."""
        correction_counts = (
            count_rows_per_date(self.corrections.read())
            if self.corrections.exists()
            else Counter()
        )
        if (late_counts + correction_counts).total() <= self._most_corrections:
            self._correct(_filter_by_dates(incoming_df, late_counts), late_counts)
        else:
            with ScratchSpace(incoming_df.sparkSession) as scratch:
                repartitioned_df = self.first.gathered(
                    _filter_by_dates(incoming_df, late_counts)
                )
                late_df = scratch.store(repartitioned_df, partition_by=["service_date"])
                for dates in batch_dates(
                    late_counts + correction_counts, BROADCAST_ROWS
                ):
                    self._fold_in(_filter_by_dates(late_df, dates), dates)

    def _correct(self, incoming_df: DataFrame, dates: Collection[date]) -> None:
        """Upsert into the corrections table, comparing only base rows with an incoming key."""
        with ScratchSpace(incoming_df.sparkSession) as scratch:
            matched_df, _ = _split_by_key_conflict(
                self.first.read(dates), incoming_df, scratch
            )
            candidates_df = self.corrections.with_stored(
                matched_df.unionByName(incoming_df), dates
            )
            base_df = broadcast_if_small(matched_df, self._most_corrections)
            changed_df = null_safe_join(
                _resolve_versions(candidates_df, scratch),
                base_df,
                VERSION_COLUMNS,
                "anti",
            )
            self.corrections.replace(self.corrections.gathered(changed_df), dates)

    def _fold_in(self, incoming_df: DataFrame, dates: Collection[date]) -> None:
        """Compact the latest versions for ``dates`` into the base table and clear corrections."""
        with ScratchSpace(incoming_df.sparkSession) as scratch:
            updates_df = self.corrections.with_stored(incoming_df, dates)
            matched_df, unmatched_df = _split_by_key_conflict(
                self.first.read(dates), updates_df, scratch
            )
            latest_df = self.first.gathered(
                _resolve_versions(matched_df.unionByName(updates_df), scratch)
            )
            self.first.replace(unmatched_df.unionByName(latest_df), dates)
        if self.corrections.date_versions().keys() & set(dates):
            self.corrections.replace(self.corrections.read([]), dates)


def _split_by_key_conflict(
    stored_df: DataFrame, updates_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those whose key may match an update and those with no match.

    Only key hashes are compared. Hash collisions are harmless: a falsely matched row has no other
    version, so deduplication keeps it.
    """
    union_schema = stored_df.unionByName(updates_df).schema
    key_hash = xxhash64(
        *(col(name).cast(union_schema[name].dataType) for name in DEDUP_KEY)
    )
    hashes_df = broadcast_if_small(
        scratch.store(updates_df.select(key_hash.alias("key_hash")).distinct())
    )
    join_condition = key_hash == col("key_hash")
    matched_df = scratch.store(stored_df.join(hashes_df, join_condition, "semi"))
    return matched_df, stored_df.join(hashes_df, join_condition, "anti")


def _filter_by_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    return df.filter(date_in("service_date", dates)).select(
        *VERSION_COLUMNS, "service_date"
    )


def _resolve_versions(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    latest_df = get_latest_records(with_slots(df.select(*VERSION_COLUMNS)), scratch)
    return latest_df.select(*VERSION_COLUMNS, "service_date")
