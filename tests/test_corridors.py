"""Tests for upstream count comparison and corridor flow balancing."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadtally.models.corridors import balance_counts
from roadtally.operators.sequences import with_running_aggregates
from roadtally.plans.estimates import balance_corridor_counts
from roadtally.reports.network import compare_with_upstream
from roadtally.sources.literals import create_local_df
from tests.rows import values

STATION_SCHEMA = (
    "station bigint, freeway int, direction_of_travel string, lane_type string, postmile double, "
    "position double, count double"
)


def make_road_df(spark, *stations):
    """Build a DataFrame of stations a mile apart on one road from (lane type, count) pairs."""
    rows = [
        (i, 80, "N", lane_type, i, i, count)
        for i, (lane_type, count) in enumerate(stations)
    ]
    return create_local_df(spark, rows, STATION_SCHEMA)


def get_balanced_counts(stations_df, **options):
    rows = balance_counts(stations_df, **options).orderBy("station").collect()
    return [row.balanced_count for row in rows]


def solve_least_squares(stations):
    """Balance counts by closed-form weighted least squares, assuming they all stay positive."""
    counts = np.array([count for _, count in stations])
    mainline = [i for i, (lane_type, _) in enumerate(stations) if lane_type == "ML"]
    constraints = np.zeros((len(mainline) - 1, len(stations)))
    for constraint, (start, end) in zip(constraints, zip(mainline, mainline[1:])):
        constraint[start:end] = [
            -1 if lane_type == "FR" else 1 for lane_type, _ in stations[start:end]
        ]
        constraint[end] = -1
    return counts - counts * (
        constraints.T
        @ np.linalg.solve(constraints * counts @ constraints.T, constraints @ counts)
    )


@pytest.mark.parametrize("block_segments", [10_000, 6])
def test_balanced_counts_match_least_squares_solution(spark, block_segments):
    rng, stations = random.Random(2), []
    for _ in range(8):
        stations += [("ML", rng.uniform(900, 1100)), ("OR", rng.uniform(400, 600))]
        stations += [("FR", rng.uniform(200, 300))] * rng.randint(1, 3)
    actual = get_balanced_counts(
        make_road_df(spark, *stations), block_segments=block_segments
    )
    assert actual == pytest.approx(solve_least_squares(stations), abs=0.01)


def test_multi_block_road_without_ramps_balances_to_harmonic_mean(spark):
    counts = np.linspace(20_000, 90_000, 200)
    actual = get_balanced_counts(
        make_road_df(spark, *(("ML", count) for count in counts)), block_segments=10
    )
    assert actual == pytest.approx(
        [len(counts) / (1 / counts).sum()] * len(counts), abs=1e-3
    )


def test_block_size_does_not_affect_result_with_null_ramp_counts(spark):
    rng, stations = random.Random(3), []
    for _ in range(30):
        ramp = (rng.choice(("OR", "FR")), rng.choice((None, 50.0, 300.0)))
        stations += [("ML", rng.uniform(500, 1500)), ramp]
    expected = get_balanced_counts(make_road_df(spark, *stations))
    assert get_balanced_counts(
        make_road_df(spark, *stations), block_segments=7
    ) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("stations", "expected"),
    [
        ([("ML", 100.0), ("OR", None), ("ML", 130.0)], [100, 30, 130]),
        ([("ML", 100.0), ("OR", None), ("FR", None), ("ML", 70.0)], [100, 0, 30, 70]),
        ([("ML", 120.0), ("OR", None), ("ML", 60.0)], [80, 0, 80]),
        ([("OR", None), ("ML", 100.0), ("FR", 7.0)], [None, 100, 7]),
        ([("ML", 0.0), ("FR", 0.0), ("ML", -5.0)], [0, 0, 0]),
    ],
    ids=[
        "uncounted ramp",
        "the one that fits",
        "none that fits",
        "open ends",
        "no traffic",
    ],
)
def test_ramps_with_null_counts_absorb_feasible_imbalance(spark, stations, expected):
    assert get_balanced_counts(make_road_df(spark, *stations)) == pytest.approx(
        expected, abs=1e-4
    )


def test_balanced_counts_conserve_flow(spark, full_study_data):
    pdf = balance_corridor_counts(spark, full_study_data).toPandas()
    assert (pdf["balanced_count"].dropna() >= 0).all()
    pdf["signed"] = pdf["balanced_count"] * np.where(pdf["lane_type"] == "FR", -1, 1)
    for _, road_pdf in pdf[pdf["segment"] > 0].groupby(
        ["freeway", "direction_of_travel"]
    ):
        outflow = road_pdf.groupby("segment")["signed"].sum()
        inflow = road_pdf[road_pdf["lane_type"] == "ML"].sort_values("segment")[
            "balanced_count"
        ]
        assert outflow.to_numpy()[:-1] == pytest.approx(inflow.to_numpy()[1:], abs=1e-3)


def test_expected_count_includes_only_ramps_strictly_between_stations(spark):
    stations = [
        ("ML", 1.0, 100.0),
        ("OR", 1.0, 1.0),
        ("OR", 1.5, 20.0),
        ("FR", 1.7, None),
    ]
    stations += [("FR", 2.0, 2.0), ("ML", 2.0, 125.0), ("ML", 2.0, 90.0)]
    rows = [
        (i, 80, "N", lane_type, mile, mile, count)
        for i, (lane_type, mile, count) in enumerate(stations)
    ]
    pairs_df = compare_with_upstream(create_local_df(spark, rows, STATION_SCHEMA))
    columns = ("upstream_station", "downstream_station", "expected_count")
    assert values(pairs_df, *columns) == [(0, 5, 120), (5, 6, 125)]


def test_running_aggregates_span_partitions(spark):
    df = spark.range(300).selectExpr(
        "int(id > 9) AS key", "id", "nullif(id % 7, 0) AS value"
    )
    window_clause = (
        "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN 999 PRECEDING AND 1 PRECEDING)"
    )
    functions = ("sum", "min", "max")
    expected_df = df.selectExpr(
        "id", *(f"{f}(value) {window_clause} AS {f}" for f in functions)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual_df = with_running_aggregates(
            df, ["key"], ["id"], **{f: (f, "value") for f in functions}
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert values(actual_df, "id", *functions) == values(expected_df, "id", *functions)
