"""A folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.calendar import parse_holidays
from roadtally.operators.records import require_record_columns
from roadtally.sources.holidays import read_holiday_list

STATION_READINGS = "station_readings"
LATE_READINGS = "late_readings"
NOVEMBER_READINGS = "november_readings"


@dataclass(frozen=True)
class Archive:
    """Reader for archived readings and manually maintained reference tables.

    Readings carry ingestion metadata: ``source_folder``, ``source_file`` and ``delivered_at``.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def stream_path(self, table: str) -> str:
        """Return a glob for the table, since file streams only accept a single file as a glob."""
        return self.path(f"{{{table}}}")

    def flows(self, table: str) -> dict[str, str]:
        """Return a flow that streams the table directly from the archive into bronze."""
        return {table: self.stream_path(table)}

    def file_sizes(self, table: str) -> dict[str, int]:
        """Return the table's file sizes in bytes, keyed by path, without opening the files."""
        files_df = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        return dict(files_df.select("path", "length").collect())

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def readings(self, table: str = STATION_READINGS) -> DataFrame:
        """Read raw five-minute records, checking required columns and keeping any extras."""
        return require_record_columns(self.table(table))

    def holiday_list(self) -> DataFrame:
        return read_holiday_list(self.spark, self.path("holiday_list"))

    def holidays(self) -> DataFrame:
        return parse_holidays(self.holiday_list())

    def inventory(self) -> DataFrame:
        """Read the dated station inventory records."""
        return self.table("station_inventory")
