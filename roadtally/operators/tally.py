"""Compute sums and exact distinct timestamp counts in one pass with map-side aggregation.

``count(DISTINCT timestamp)`` shuffles every record. ``SlotAggregator`` instead splits each
timestamp into a slot and an offset within that slot, and keeps a bitmap of slots for each offset
that occurs. On-grid records all have offset zero, so a group's records, including any duplicates,
reduce to one fixed-width row in the task that reads them. Off-grid timestamps get separate rows.
The number of set bits is the distinct timestamp count.

Partial aggregates can be merged in any order, so they can be stored and updated incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadtally.functions.expressions import alias_columns
from roadtally.study import SlotSpan

WORD_BITS = 64


@dataclass(frozen=True)
class Measure:
    """The aggregate ``combine(value)``, where ``combine`` can also merge its partial results."""

    name: str
    combine: str
    value: str
    where: str = "true"


RECORD_COUNT = Measure("records", "sum", "1L")


@dataclass(frozen=True)
class SlotAggregator:
    """Counts vehicles, samples and distinct timestamps per group of ``keys`` and span of slots.

    Spans may overlap. ``slot`` is the SQL expression for the slot index that the spans refer to.
    """

    keys: Sequence[str]
    spans: Sequence[SlotSpan]
    extras: Sequence[Measure] = ()
    slot: str = "slot"

    def of(self, records: DataFrame) -> DataFrame:
        """Aggregate to one row per group, with each span's three counts and the extra measures."""
        return self.total(self.partial(records))

    def partial(self, records: DataFrame) -> DataFrame:
        """Partially aggregate records into one row per group and ``slot_offset``."""
        agg_exprs = {
            m.name: f"{m.combine}({m.value}) FILTER (WHERE {m.where})"
            for m in self._measures()
        }
        return records.groupBy(*self.keys, "slot_offset").agg(
            *alias_columns(**agg_exprs)
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint sets of records into one partial aggregate."""
        agg_exprs = {m.name: f"{m.combine}({m.name})" for m in self._measures()}
        return partials_df.groupBy(*self.keys, "slot_offset").agg(
            *alias_columns(**agg_exprs)
        )

    def total(self, partial_df: DataFrame) -> DataFrame:
        """Finalize a partial aggregate, which must have only one row per group and offset."""
        agg_exprs = {m.name: f"{m.combine}({m.name})" for m in self.extras}
        for span in self.spans:
            agg_exprs[span.count] = f"coalesce(sum({span.count}), 0)"
            agg_exprs[span.samples] = f"coalesce(sum({span.samples}), 0)"
            agg_exprs[span.periods] = f"sum({distinct_timestamp_count_sql(span)})"
        return partial_df.groupBy(*self.keys).agg(*alias_columns(**agg_exprs))

    def _measures(self) -> list[Measure]:
        measures = list(self.extras)
        for span in self.spans:
            measures.append(
                Measure(span.count, "sum", "total_flow", span.contains(self.slot))
            )
            measures.append(
                Measure(span.samples, "sum", "samples", span.contains(self.slot))
            )
        slot_bit = f"shiftleft(1L, ({self.slot}) % {WORD_BITS})"
        for word in sorted(
            {slot // WORD_BITS for span in self.spans for slot in span.slots}
        ):
            in_word = f"({self.slot}) div {WORD_BITS} = {word}"
            measures.append(Measure(f"seen_{word}", "bit_or", slot_bit, in_word))
        return measures


def distinct_timestamp_count_sql(span: SlotSpan) -> str:
    """Return SQL that counts the bits set for the span's slots in a partial aggregate row."""
    slots, terms = span.slots, []
    for word in range(slots[0] // WORD_BITS, slots[-1] // WORD_BITS + 1):
        mask = sum(1 << slot % WORD_BITS for slot in slots if slot // WORD_BITS == word)
        signed_mask = mask - (1 << WORD_BITS) if mask >> (WORD_BITS - 1) else mask
        terms.append(f"bit_count(coalesce(seen_{word}, 0) & {signed_mask}L)")
    return " + ".join(terms)
