"""Tests for estimates against brute-force results and for trained models on held-out days."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.models.bootstrap import bootstrap_intervals
from roadtally.models.clusters import cluster_profiles, daily_profiles
from roadtally.models.day_factors import day_adjusted_averages
from roadtally.models.faults import fault_symptoms, get_latest_labels, score_faults
from roadtally.models.forecast import forecast_periods
from roadtally.models.imputation import estimate_period
from roadtally.models.sketches import slot_coverage
from roadtally.operators.joins import null_safe_join
from roadtally.operators.records import usable_records
from roadtally.plans import estimates
from roadtally.plans.definitions import with_shared_ctes
from roadtally.plans.inputs import StudyInputs
from roadtally.sources.folders import materialize
from roadtally.study import AUTUMN_2025
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    make_df,
    make_full_day,
    make_kept_day,
    make_kept_days_df,
    on,
    make_series,
    values,
)

OCTOBER_1, OCTOBER_20, OCTOBER_31 = map(on, ("2025-10-01", "2025-10-20", "2025-10-31"))


@pytest.fixture(scope="module")
def inputs(spark, full_study_data):
    return StudyInputs(spark, full_study_data, AUTUMN_2025)


@pytest.fixture(scope="module")
def kept_days(inputs):
    return materialize(inputs.kept_days())


def error_ratio(df, prediction_col):
    """Return the ratio of the model's total absolute error to the baseline's."""
    error_exprs = (
        f"sum(abs({name} - actual_count))"
        for name in (prediction_col, "baseline_count")
    )
    model_error, baseline_error = df.selectExpr(*error_exprs).first()
    return model_error / baseline_error


@pytest.mark.parametrize("archive", ["awkward_data", "sample_data"])
def test_approx_percentiles_are_observed_flows_within_rank_tolerance(
    spark, request, archive
):
    data_dir = request.getfixturevalue(archive)
    query = """
        SELECT station, time_period, list(total_flow ORDER BY total_flow) AS flows
        FROM usable SEMI JOIN study_dates USING (service_date) GROUP BY ALL"""
    exact_rows = run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    flows_by_key = {
        (row["station"], row["time_period"]): row["flows"] for row in exact_rows
    }
    for row in estimates.approx_flow_percentiles(spark, data_dir).collect():
        flows = flows_by_key.pop((row.station, row.time_period))
        assert row.records == len(flows)
        for quantile, estimate in ((0.5, row.p50), (0.85, row.p85), (0.95, row.p95)):
            ranks = np.flatnonzero(np.equal(flows, estimate)) + 1
            assert np.abs(ranks - quantile * len(flows)).min() <= 0.01 * len(flows) + 1
    assert not flows_by_key


@pytest.mark.parametrize("archive", ["awkward_data", "full_study_data"])
def test_approx_coverage_is_close_to_exact_counts(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    query = """
        SELECT
            district, grain, span_start, count(*) AS records, count(DISTINCT station) AS stations,
            count(DISTINCT (station, timestamp)) AS slots
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                unnest([service_date, date_trunc('month', service_date)::DATE, NULL]) AS span_start
            FROM usable
        )
        GROUP BY ALL"""
    exact_rows = (
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    )
    expected = {row[:4]: pytest.approx(row[4:], rel=0.05) for row in exact_rows}
    actual = estimates.approx_slot_coverage(spark, data_dir).collect()
    assert {row[:4]: row[4:] for row in actual} == expected


def test_duplicates_do_not_affect_coverage_estimates(inputs):
    records_df = inputs.usable_records()
    duplicated_df = records_df.union(records_df.where("slot % 3 = 0")).repartition(5)
    assert_same_rows(
        *(slot_coverage(df).drop("records") for df in (records_df, duplicated_df))
    )


def test_bootstrap_bounds_are_close_to_exact_quantiles(spark):
    rng = random.Random(5)
    days_by_station = {
        station: [
            (rng.randint(0, 900), rng.randint(1, 9)) for _ in range(station % 6 + 1)
        ]
        for station in range(30)
    }
    rows = [
        make_kept_day(
            OCTOBER_1 + timedelta(i), count, samples_day=samples, district=None
        )
        | {"station": station}
        for station, days in days_by_station.items()
        for i, (count, samples) in enumerate(days)
    ]
    days_df = make_kept_days_df(spark, rows)
    intervals_df = bootstrap_intervals(days_df)
    assert_same_rows(intervals_df, bootstrap_intervals(days_df.repartition(5)))
    for row in intervals_df.collect():
        days = days_by_station[row.station]
        resamples = np.array(list(itertools.product(days, repeat=len(days))))
        means = np.average(resamples[..., 0], weights=resamples[..., 1], axis=1)
        quantiles = np.quantile(means, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
        assert quantiles[0] <= row.lower_bound <= quantiles[1]
        assert quantiles[2] <= row.upper_bound <= quantiles[3]


def test_day_adjusted_averages_match_numpy_reference(spark):
    rng, iterations = random.Random(1), 20
    stations_by_district = {None: range(8), 1: range(8, 10), 2: range(10, 12)}
    rows, expected = [], {}
    for district, stations in stations_by_district.items():
        observed = np.array(
            [[day == 0 or rng.random() < 0.7 for day in range(6)] for _ in stations]
        )
        observed[0] = True
        counts = observed * np.array(
            [[rng.randint(1, 500) for _ in range(6)] for _ in stations]
        )
        factors = np.ones(6)
        for _ in range(iterations):
            levels = counts.sum(axis=1) / (observed @ factors)
            factors = counts.sum(axis=0) / (levels @ observed)
        scale = 0 if district == 2 else 1
        expected |= dict(zip(stations, scale * levels * factors.mean()))
        rows += [
            make_kept_day(
                OCTOBER_1 + timedelta(int(day)),
                scale * int(counts[site, day]),
                district=district,
            )
            | {"station": stations[site]}
            for site, day in zip(*observed.nonzero())
        ]
    adjusted_df = day_adjusted_averages(make_kept_days_df(spark, rows))
    assert dict(values(adjusted_df, "station", "adjusted_count")) == pytest.approx(
        expected
    )


def test_shuffle_joins_on_district_are_salted(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    day_adjusted_averages(
        make_kept_days_df(session, [make_kept_day(OCTOBER_1, 5)]), 2
    ).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all("salt" in join for join in joins)


def test_clusters_depend_on_profile_shape_not_volume(spark):
    def make_peak_series(hour, volume, station):
        flows = [volume * (9 if slot // 12 == hour else 1) for slot in range(288)]
        return make_series("2025-09-04 03:00", flows, station=station)

    rows = [
        row for i in range(6) for row in make_peak_series(4 + 5 * (i % 3), 1 + i, i)
    ]
    zero_flow_rows = make_full_day("2025-09-04", 0, station=9)
    profiles_df = daily_profiles(usable_records(make_df(spark, rows + zero_flow_rows)))
    actual = values(cluster_profiles(profiles_df), "station", "cluster_id", "distance")
    stations, cluster_ids, distances = zip(*actual)
    assert stations == tuple(range(6))
    assert cluster_ids[:3] == cluster_ids[3:] and len(set(cluster_ids)) == 3
    assert distances == pytest.approx([0] * 6, abs=1e-12)
    assert cluster_profiles(profiles_df.where("false")).isEmpty()


def test_clusters_explain_most_of_the_variance(inputs):
    profiles_df = materialize(daily_profiles(inputs.study_records()))
    pdf = null_safe_join(
        cluster_profiles(profiles_df), profiles_df, SITE_COLUMNS
    ).toPandas()
    points = np.stack(pdf["profile"])
    cluster_ids = pdf["cluster_id"].to_numpy()
    centroids = np.stack(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert pdf["distance"].to_numpy() == pytest.approx(
        distances[range(len(pdf)), cluster_ids]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert (pdf["distance"] ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_imputation_beats_site_mean_without_target_leakage(kept_days):
    imputed_df = materialize(estimate_period(kept_days, "PM", OCTOBER_1))
    assert error_ratio(imputed_df, "estimated_count") <= 0.85
    row = imputed_df.orderBy(*SITE_DAY_COLUMNS).first()
    row_filter = f"station = {row.station} AND service_date = DATE '{row.service_date}'"
    perturbed_count = expr(f"if({row_filter}, 3 * count_pm + 1, count_pm)")
    rerun_df = estimate_period(
        kept_days.withColumn("count_pm", perturbed_count), "PM", OCTOBER_1
    )
    assert_same_rows(
        *(df.where(row_filter).drop("actual_count") for df in (imputed_df, rerun_df))
    )


def test_forecast_beats_site_mean_without_future_data_leakage(kept_days):
    forecast_df = materialize(forecast_periods(kept_days, OCTOBER_20))
    assert error_ratio(forecast_df, "forecast_count") < 1
    measure_cols = [
        name for name in kept_days.columns if name.startswith(("count_", "samples_"))
    ]
    is_future = f"service_date >= DATE '{OCTOBER_20}'"
    perturbed_df = kept_days.withColumns(
        {name: expr(f"if({is_future}, 7, {name})") for name in measure_cols}
    )
    rerun_df = forecast_periods(perturbed_df, OCTOBER_20)
    assert_same_rows(forecast_df.drop("actual_count"), rerun_df.drop("actual_count"))


def test_models_handle_degenerate_and_empty_input(spark):
    site_counts = enumerate([(0, 0, 0, 0, 0), (5, -9, 5, -9, 5)])
    dates = (on("2025-09-30"), OCTOBER_20)
    rows = [
        make_kept_day(day, counts, station=i)
        for i, counts in site_counts
        for day in dates
    ]
    days_df = make_kept_days_df(spark, [*rows, make_kept_day(OCTOBER_20, 5, station=9)])
    imputed_counts = values(
        estimate_period(days_df, "PM", OCTOBER_1), "estimated_count"
    )
    forecast_counts = values(forecast_periods(days_df, OCTOBER_20), "forecast_count")
    assert (len(imputed_counts), len(forecast_counts)) == (2, 10)
    assert all(0 <= count < 10 for count in imputed_counts + forecast_counts)
    assert estimate_period(days_df.where("false"), "PM", OCTOBER_1).isEmpty()
    assert forecast_periods(days_df.where("false"), OCTOBER_20).isEmpty()


def test_fault_scores_meet_holdout_auc_without_label_leakage(inputs):
    features_df = materialize(fault_symptoms(inputs.usable_records()))
    labels_df = get_latest_labels(inputs.archive.table("day_reviews"))
    scored_df = materialize(score_faults(features_df, labels_df, OCTOBER_1, OCTOBER_31))
    positive_scores, negative_scores = (
        values(scored_df.where(f"verdict = {label}"), "fault_score") for label in (1, 0)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= 0.85
    flipped_label = expr(
        f"if(service_date >= DATE '{OCTOBER_1}', 1 - verdict, verdict)"
    )
    rerun_df = score_faults(
        features_df,
        labels_df.withColumn("verdict", flipped_label),
        OCTOBER_1,
        OCTOBER_31,
    )
    assert_same_rows(scored_df.drop("verdict"), rerun_df.drop("verdict"))


def test_fault_score_falls_back_to_max_feature_without_labels(spark):
    normal_flows = [40 + slot % 7 for slot in range(288)]
    flows_by_day = {
        6: normal_flows,
        7: normal_flows,
        8: normal_flows,
        9: normal_flows[:100] + [43] * 40 + normal_flows[140:],
    }
    rows = [
        row
        for day, flows in flows_by_day.items()
        for row in make_series(f"2025-10-0{day} 03:00", flows)
    ]
    empty_labels_df = spark.createDataFrame(
        [], "station long, service_date date, verdict int"
    )
    features_df = fault_symptoms(usable_records(make_df(spark, rows)))
    scored_df = score_faults(features_df, empty_labels_df, OCTOBER_1, OCTOBER_31)
    scores = values(scored_df, "service_date", "fault_score")
    assert [score > 0.5 for _, score in scores] == [False, False, False, True]
