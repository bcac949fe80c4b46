"""Named row-level data quality rules that drop invalid rows and report failure counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from roadtally.functions.expressions import alias_columns
from roadtally.sources.literals import create_local_df


@dataclass(frozen=True)
class Expectations:
    """Named SQL predicates. A row passes a rule only if it evaluates to true; null is a failure."""

    rules: Mapping[str, str]

    @property
    def all_met(self) -> str:
        """Non-nullable SQL predicate that is true when the row passes every rule."""
        return " AND ".join(f"({rule}) IS TRUE" for rule in self.rules.values())

    def failed_rules(self) -> Column:
        """Return the comma-separated names of the rules that the row fails, in rule order."""
        failure_exprs = (
            f"if(({rule}) IS TRUE, NULL, '{name}')" for name, rule in self.rules.items()
        )
        return expr(f"concat_ws(',', {', '.join(failure_exprs)})")

    def enforce(
        self, df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Keep the rows that pass every rule.

        If given, ``observation`` collects the counts during the action that consumes the result,
        without an extra scan. Write the result without another shuffle: only in the final stage
        does Spark count retried tasks exactly once.
        """
        if observation is not None:
            df = df.observe(observation, *self.counts())
        return df.filter(self.all_met)

    def counts(self) -> list[Column]:
        """Return aggregate expressions for total rows, dropped rows and failures per rule."""
        failure_counts = {
            f"failed_{name}": f"count_if(({rule}) IS NOT TRUE)"
            for name, rule in self.rules.items()
        }
        return alias_columns(
            rows="count(*)", dropped=f"count_if(NOT ({self.all_met}))", **failure_counts
        )

    def report(self, spark: SparkSession, metrics: Mapping[str, int]) -> DataFrame:
        """Build a report with one row per rule from the metrics defined by ``counts``."""
        total_rows = metrics.get("rows", 0)
        dropped_rows = metrics.get("dropped", 0)
        failure_counts = {name: metrics.get(f"failed_{name}", 0) for name in self.rules}
        return create_local_df(
            spark,
            [
                (name, total_rows - failed, failed, dropped_rows)
                for name, failed in failure_counts.items()
            ],
            "expectation string, passed bigint, failed bigint, dropped_rows bigint",
        )
