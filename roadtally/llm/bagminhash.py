"""Vectorized BagMinHash (Ertl, 2018) signatures for weighted sets.

Each unit of an element's weight generates points at rate one. Each point is assigned to a random
signature slot, which keeps the minimum arrival time. The points depend only on the element and the
unit, so two bags match in a slot exactly when the first point of their union comes from a shared
unit. The probability of that is their weighted Jaccard similarity.

Units are not enumerated individually. Those above the first form the ranges (1, 2], (2, 4],
(4, 8], ... and each range is one Poisson process with a rate equal to its width. A range is split
only if its first point is within the time limit: one half inherits that point, and the other
samples a later one. A bag therefore costs one sample per element and about ``size * log(size)``
points, regardless of its weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadtally.llm.words import GOLDEN_RATIO, Bags, expand_counts, mix64

# Times are integer ticks, so sums do not depend on batching and each time identifies its point.
TICKS_PER_UNIT = 2.0**40
EMPTY_SLOT = np.iinfo(np.int64).max
SLOT_BITS = 20


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return a row of ``size`` minimum arrival times per bag, all ``EMPTY_SLOT`` for an empty bag.

    Points are sampled up to a time limit that fills 95% of signatures. The rest are retried with
    the limit doubled until they are full.
    """
    signatures = np.full((bags.size, size), EMPTY_SLOT)
    totals = bags.totals()
    rows = bags.rows
    keys = mix64(bags.keys.view(np.uint64) + GOLDEN_RATIO)
    time_limits = TICKS_PER_UNIT * size * (np.log(size) + 3) / np.maximum(totals, 1)
    unfilled = totals > 0
    while unfilled.any():
        pending_idx = np.flatnonzero(unfilled[rows])
        builder = _SignatureBuilder(signatures, time_limits.astype(np.int64))
        builder.run(rows[pending_idx], keys[pending_idx], bags.counts[pending_idx])
        unfilled &= signatures.max(axis=1) == EMPTY_SLOT
        time_limits *= 2
    return signatures


class _SignatureBuilder:
    """Updates each bag's row of ``earliest`` in place with all points within its time limit."""

    def __init__(self, earliest: np.ndarray, time_limits: np.ndarray) -> None:
        self._size = earliest.shape[1]
        self._earliest = earliest.reshape(-1)
        self._horizons = time_limits

    def run(self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> None:
        first_units = rows, keys, np.zeros(len(rows), np.int64)
        units = zip(first_units, *self._split_ranges(rows, keys, weights))
        self._follow_units(*map(np.concatenate, units))

    def _split_ranges(
        self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bisect weight ranges into units and yield their bag indices, seeds and first times.

        Covers only the units above the first that have a point within the time limit.
        """

        def derive_seeds(
            elements: np.ndarray, low: np.ndarray, width: np.ndarray
        ) -> np.ndarray:
            return mix64(keys[elements] ^ (2 * low + width).view(np.uint64))

        elements, exponents = expand_counts(np.frexp(weights - 1)[1])
        low = width = 1 << exponents
        times, slots = self._draw(derive_seeds(elements, low, width), width)
        while len(elements):
            is_active = (low < weights[elements]) & (
                times <= self._horizons[rows[elements]]
            )
            range_seeds = derive_seeds(elements, low, width)
            is_unit = is_active & (width == 1)
            self._offer(rows[elements[is_unit]], slots[is_unit], times[is_unit])
            yield rows[elements[is_unit]], range_seeds[is_unit], times[is_unit]

            to_split = is_active & (width > 1)
            elements, low, times, slots = (
                elements[to_split],
                low[to_split],
                times[to_split],
                slots[to_split],
            )
            half = width[to_split] // 2
            in_upper = (mix64(range_seeds[to_split] + GOLDEN_RATIO) & 1).view(np.int64)
            child_low = low + in_upper * half
            sibling_low = low + (1 - in_upper) * half
            delays, sibling_slots = self._draw(
                derive_seeds(elements, sibling_low, half), half
            )
            elements, low, width = (
                np.tile(elements, 2),
                np.append(child_low, sibling_low),
                np.tile(half, 2),
            )
            times = np.append(times, times + delays)
            slots = np.append(slots, sibling_slots)

    def _follow_units(
        self, rows: np.ndarray, seeds: np.ndarray, times: np.ndarray
    ) -> None:
        """Sample each unit's points after ``times``, doubling the sample count per iteration."""
        count = 1
        while len(rows):
            counters = np.arange(count, 2 * count, dtype=np.uint64)[:, None]
            arrivals, slots = self._draw(seeds + counters * GOLDEN_RATIO, 1)
            arrivals[0] += times
            np.cumsum(arrivals, axis=0, out=arrivals)
            within_limit = arrivals <= self._horizons[rows]
            indices = np.flatnonzero(within_limit)
            self._offer(
                np.tile(rows, count)[indices],
                slots.take(indices),
                arrivals.take(indices),
            )
            active = np.flatnonzero(within_limit[-1])
            rows = rows[active]
            seeds = seeds[active]
            times = arrivals[-1, active]
            count = 2 * count

    def _draw(
        self, seeds: np.ndarray, rates: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample an exponential inter-arrival time and a uniform slot from each seed."""
        bits = mix64(seeds)
        uniform = ((bits >> SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (SLOT_BITS - 64)
        slots = (bits.view(np.int64) & (1 << SLOT_BITS) - 1) * self._size >> SLOT_BITS
        return (np.log(uniform) * (-TICKS_PER_UNIT / rates)).astype(np.int64), slots

    def _offer(self, rows: np.ndarray, slots: np.ndarray, times: np.ndarray) -> None:
        np.minimum.at(self._earliest, rows * self._size + slots, times)
