"""An installation's settings, read from a TOML file. ``examples/pipeline.toml`` shows them all."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from roadtally.sources.holidays import read_holiday_list
from roadtally.streaming.bronze import FILES_PER_BATCH
from roadtally.study import AUTUMN_2025, STANDARD_DAY, ServiceDay, Study
from roadtally.warehouse import Warehouse


@dataclass(frozen=True)
class Pipeline:
    """Configuration of a pipeline's source paths, table location and study."""

    root: str
    flows: Mapping[str, str] = field(default_factory=dict)
    archives: Mapping[str, str] = field(default_factory=dict)
    holidays: str | None = None
    namespace: str | None = None
    record_filter: str = "true"
    files_per_batch: int = FILES_PER_BATCH
    study: Study = AUTUMN_2025

    @classmethod
    def from_file(cls, path: str | Path) -> Pipeline:
        """Load settings from a TOML file. Unknown or missing keys raise an error to catch typos."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            if "study" in settings:
                settings["study"] = _build_study(**settings["study"])
            return cls(**settings)
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.root, self.study, self.record_filter)

    def update(
        self, spark: SparkSession, rebuild: bool = False, full_refresh: bool = False
    ) -> Warehouse:
        """Update all tables, along with their views if a namespace is configured."""
        warehouse = self.warehouse(spark)
        if self.namespace:
            warehouse.register(self.namespace)
        for name, folder in self.archives.items():
            warehouse.bronze.adopt(name, folder)
        holiday_list = (
            read_holiday_list(spark, self.holidays) if self.holidays else None
        )
        warehouse.update(
            self.flows, holiday_list, rebuild, self.files_per_batch, full_refresh
        )
        return warehouse


def _build_study(
    periods: Mapping[str, Any] | None = None,
    slot_minutes: int = STANDARD_DAY.slot_minutes,
    days_of_week: list[str] | tuple[str, ...] = AUTUMN_2025.days_of_week,
    **study_kwargs: Any,
) -> Study:
    period_starts = tuple(periods.items()) if periods else STANDARD_DAY.period_starts
    day = ServiceDay(period_starts, slot_minutes)
    return Study(days_of_week=tuple(days_of_week), day=day, **study_kwargs)
