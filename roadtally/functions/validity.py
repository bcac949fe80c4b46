"""Validation rules that determine whether a raw record is included in the counts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each rejection reason to the condition a record must meet. The first failure is reported.
VALIDATION_RULES = {
    "no_timestamp": "timestamp IS NOT NULL",
    "no_station": "station IS NOT NULL",
    "no_samples": "samples > 0",
    "no_flow": "total_flow IS NOT NULL",
}


def is_identified() -> Column:
    """Check that the record has a non-null timestamp and station."""
    return expr(
        f"{VALIDATION_RULES['no_timestamp']} AND {VALIDATION_RULES['no_station']}"
    )


def is_usable(skip_rules: Collection[str] = ()) -> Column:
    """Check that the record passes every validation rule not listed in ``skip_rules``."""
    return expr(
        " AND ".join(
            rule for name, rule in VALIDATION_RULES.items() if name not in skip_rules
        )
    )


def reject_reason() -> Column:
    """Return the name of the first rule the record fails, or null if it is valid."""
    branches = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDATION_RULES.items()
    )
    return expr(f"CASE {' '.join(branches)} END")
