"""SQL expressions for statistics that are robust to outlier days."""

from __future__ import annotations


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return f"if({value} < {low}, {low}D, if({value} > {high}, {high}D, {value}))"


def log_count(count: str) -> str:
    """Apply ``log1p`` to a count so differences represent ratios. Negatives are treated as zero."""
    return f"log1p(greatest({count}, 0))"


def binned_median(log_ratio: str) -> str:
    """Build a median aggregate with 0.1% precision that scales to groups of any size.

    An exact median keeps a count per distinct value. Rounding logarithms to three decimals keeps
    cardinality low, so the state stays small, is partially aggregated before the shuffle and gives
    a deterministic result.
    """
    return f"median(rint(({log_ratio}) * 1000)) / 1000"
