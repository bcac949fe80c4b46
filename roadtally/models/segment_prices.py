"""Executor-side corridor balancing: solve for prices (Lagrange multipliers) in and between blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd

# An uncounted ramp is modelled as a zero count with a very large variance.
UNCOUNTED_VARIANCE = 1e12
TOLERANCE = 1e-10
BOUNDARY_TOLERANCE = 1e-8
FULL_STEPS = 30
MAX_STEPS = 2000

# Columns set on a solved block's last row: its inflow and outflow, the sensitivity of through flow
# to the boundary price difference, and the sensitivity of ramp flow to each boundary price.
RESPONSE = ("inflow", "outflow", "through", "start_leak", "end_leak")


def solve_block(block: pd.DataFrame) -> pd.DataFrame:
    """Balance the segments that end within the block, keeping both boundary prices fixed.

    The flow residual is piecewise linear in the prices, so Newton's method terminates once it finds
    the active set (the counts clipped to zero). Full steps can cycle, so after ``FULL_STEPS``
    iterations a bisection line search is used to guarantee convergence.
    """
    block = block.sort_values("segment", ignore_index=True)
    mainline_counts = block["mainline_count"].to_numpy()
    variance = np.maximum(mainline_counts, 1)
    on_counts = block["on_count"].to_numpy()
    off_counts = block["off_count"].to_numpy()
    uncounted_variances = (
        UNCOUNTED_VARIANCE * block[["on_uncounted", "off_uncounted"]].to_numpy().T
    )
    ramp_counts = np.array([on_counts, off_counts, 0 * on_counts, 0 * off_counts])
    ramp_variances = np.array([on_counts, off_counts, *uncounted_variances])
    direction = np.array([[1], [-1], [1], [-1]])

    def compute_unclipped_flows(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ramp_flows = ramp_counts + ramp_variances * direction * prices[1:]
        return mainline_counts + variance * np.diff(prices), ramp_flows

    def compute_outflows(prices: np.ndarray) -> np.ndarray:
        flows, ramp_flows = compute_unclipped_flows(prices)
        return flows.clip(0) + (direction * ramp_flows.clip(0)).sum(axis=0)

    def compute_residuals(prices: np.ndarray) -> np.ndarray:
        return compute_outflows(prices)[:-1] - compute_unclipped_flows(prices)[0][
            1:
        ].clip(0)

    prices = np.array(
        [block["start_price"][0], *block["price"][:-1], block["end_price"][0]]
    )
    abs_tolerance = TOLERANCE * max(variance.max(), ramp_counts.max())
    for iteration in range(MAX_STEPS):
        flows, ramp_flows = compute_unclipped_flows(prices)
        coupling = variance * np.where(flows >= 0, 1, 1e-9)
        ramp_sensitivities = (ramp_variances * (ramp_flows >= 0)).sum(axis=0)
        if np.abs(compute_residuals(prices)).max(initial=0) <= abs_tolerance:
            response = (
                max(flows[0], 0),
                compute_outflows(prices)[-1],
                *_eliminate_interior_prices(coupling, ramp_sensitivities),
            )
            response_row = pd.DataFrame([response], block.index[-1:], RESPONSE)
            return block.assign(price=prices[1:], flow=flows.clip(0), **response_row)
        diagonal = coupling[:-1] + coupling[1:] + ramp_sensitivities[:-1]
        step = np.pad(
            _solve_tridiagonal(diagonal, -coupling[1:-1], -compute_residuals(prices)), 1
        )
        low, high = 0.0, 1.0
        while iteration >= FULL_STEPS and high - low > 1e-15:
            mid = (low + high) / 2
            overshoots = compute_residuals(prices + mid * step) @ step[1:-1] > 0
            low, high = (low, mid) if overshoots else (mid, high)
        prices = prices + high * step
    raise RuntimeError(f"segments from {block['segment'][0]} on could not be balanced")


def move_boundaries(ends: pd.DataFrame) -> pd.DataFrame:
    """Apply one Newton step to a road's block boundary prices, or mark them as converged.

    As in ``solve_block``, steps that overshoot after ``FULL_STEPS`` iterations are damped, here by
    backtracking halfway to ``last_price``.
    """
    ends = ends.sort_values("block", ignore_index=True).assign(last=ends["last"].max())
    inflow, outflow, coupling, start_sensitivity, end_sensitivity = (
        ends[list(RESPONSE)].to_numpy().T
    )
    prices = ends["end_price"].to_numpy()
    prev_prices = ends["last_price"].to_numpy()
    residuals = outflow[:-1] - inflow[1:]
    if np.abs(residuals).max(initial=0) <= BOUNDARY_TOLERANCE * max(inflow.max(), 1e4):
        return ends.assign(settled=True)
    if ends["passes"][0] >= FULL_STEPS and residuals @ (prices - prev_prices)[:-1] > 0:
        prices = (prices + prev_prices) / 2
    else:
        diagonal = (coupling + end_sensitivity)[:-1] + (coupling + start_sensitivity)[
            1:
        ]
        step = np.append(_solve_tridiagonal(diagonal, -coupling[1:-1], -residuals), 0)
        prices, prev_prices = prices + step, prices
    start_prices = np.append(0, prices[:-1])
    return ends.assign(
        start_price=start_prices, end_price=prices, last_price=prev_prices
    )


def _eliminate_interior_prices(
    coupling: np.ndarray, ramp_sensitivities: np.ndarray
) -> tuple[float, float, float]:
    """Return a block's boundary sensitivities by eliminating its interior prices (Kron reduction)."""
    net_coupling = coupling[0]
    start_sensitivity = 0.0
    end_sensitivity = ramp_sensitivities[0]
    for next_coupling, sensitivity in zip(
        coupling[1:].tolist(), ramp_sensitivities[1:].tolist()
    ):
        pivot = net_coupling + next_coupling + end_sensitivity
        start_sensitivity += net_coupling * end_sensitivity / pivot
        net_coupling = net_coupling * next_coupling / pivot
        end_sensitivity = next_coupling * end_sensitivity / pivot + sensitivity
    return net_coupling, start_sensitivity, end_sensitivity


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric, diagonally dominant system by the Thomas algorithm."""
    pivots = diagonal.tolist()
    coeffs = off_diagonal.tolist()
    values = rhs.tolist()
    for row, coeff in enumerate(coeffs):
        pivots[row + 1] -= coeff * coeff / pivots[row]
        values[row + 1] -= coeff * values[row] / pivots[row]
    values[-1] /= pivots[-1]
    for row in reversed(range(len(coeffs))):
        values[row] = (values[row] - coeffs[row] * values[row + 1]) / pivots[row]
    return np.array(values)
