"""Sample-weighted averages, which give more weight to days with more detector samples.

These are aggregate expressions. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadtally.study import SlotSpan


def weighted_mean(value: str, weight: str, where: str = "true") -> Column:
    """Return the weighted mean of non-null values with a positive weight, or null if none exist."""
    filter_sql = (
        f"FILTER (WHERE ({where}) AND ({value}) IS NOT NULL AND ({weight}) > 0)"
    )
    return expr(
        f"sum(double({value}) * ({weight})) {filter_sql} / sum({weight}) {filter_sql}"
    )


def round_count(count: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(count).cast("bigint")


def weighted_count(span: SlotSpan, where: str = "true") -> Column:
    """Return a span's rounded, sample-weighted mean count over the days when it is complete."""
    condition = f"{span.is_complete} AND ({where})"
    return round_count(weighted_mean(span.count, span.samples, condition))
