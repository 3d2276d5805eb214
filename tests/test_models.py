"""Tests for the inspection time series models, using brute-force references or held-out data."""

import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from phreatic.functions import fits
from phreatic.operators.learning import predict_leave_one_out
from phreatic.plans.inspections import models
from phreatic.storage.scratch import stage
from tests.support.tables import assert_rows_equal, at, read_rows, write_tables

EPOCH = date(1970, 1, 1)


def _load_daily_series(data_dir, min_days):
    daily_max = defaultdict(dict)
    for code, day, value, _ in read_rows(data_dir, "inspections"):
        if None not in (code, day, value) and math.isfinite(value):
            daily_max[code][day] = max(value, daily_max[code].get(day, value))
    return {
        code: (
            np.array([(day - EPOCH).days for day in sorted(days)]),
            np.array([days[day] for day in sorted(days)]),
        )
        for code, days in daily_max.items()
        if len(days) >= min_days
    }


def _compute_pairwise_trend(days, values):
    lags = range(1, len(days))
    slopes = np.concatenate(
        [(values[lag:] - values[:-lag]) / (days[lag:] - days[:-lag]) for lag in lags]
    )
    return float(365.25 * np.median(slopes)), int(
        (slopes > 0).sum() - (slopes < 0).sum()
    )


def _build_design_matrix(days):
    years = (days - (date(2020, 1, 1) - EPOCH).days) / 365.25
    return np.column_stack(
        [years**0, years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )


def _compute_min_mean_error(days, values):
    """Return the minimum mean absolute error. An optimal fit interpolates four points, so try every such subset."""
    design = _build_design_matrix(days)
    subsets = np.array(list(itertools.combinations(range(len(days)), 4)))
    coefficients = np.einsum(
        "nij,nj->ni", np.linalg.pinv(design[subsets], rcond=1e-11), values[subsets]
    )
    return np.abs(coefficients @ design.T - values).mean(axis=1).min()


def test_trend_matches_median_pairwise_slope(spark, data_dir):
    series = _load_daily_series(data_dir, 10)
    expected = [
        (code, len(days), *_compute_pairwise_trend(days, values))
        for code, (days, values) in series.items()
    ]
    assert_rows_equal(models.reading_trend(spark, data_dir), expected)


@pytest.mark.parametrize(
    "shape",
    ["noisy", "rounded", "falling", "stuck", "constant", "line", "steps", "spiked"],
)
@pytest.mark.parametrize("length", [1025, 1502])
def test_long_series_trend_matches_brute_force(shape, length):
    rng = np.random.default_rng(length)
    days = np.sort(rng.choice(40_000, length, replace=False))
    noise = rng.normal(size=length)
    values = {
        "noisy": noise,
        "rounded": np.round(noise + days / 9000, 1),
        "falling": np.round(700 + noise - days / 900, 2),
        "stuck": np.where(noise > 1, noise, 0.0),
        "constant": np.full(length, 2.5),
        "line": 0.1 * days,
        "steps": (days // 9000).astype(float),
        "spiked": np.where(noise > 2, 1e15, noise + days / 9000),
    }[shape]
    assert fits.median_trend(days, values) == pytest.approx(
        _compute_pairwise_trend(days, values), rel=1e-9
    )


def test_normal_band_matches_reference_sigma_clipping(spark, data_dir):
    expected = []
    for code, (_, values) in _load_daily_series(data_dir, 1).items():
        inliers, passes = values.tolist(), 0
        while len(set(inliers)) > 1:
            mean, limit = statistics.mean(inliers), 3 * statistics.stdev(inliers)
            within_limit = [value for value in inliers if abs(value - mean) <= limit]
            if within_limit == inliers:
                break
            inliers, passes = within_limit, passes + 1
        expected.append(
            (
                code,
                passes,
                len(inliers),
                len(values) - len(inliers),
                min(inliers),
                statistics.mean(inliers),
                max(inliers),
            )
        )
    assert_rows_equal(models.reading_normal_band(spark, data_dir), expected)


def test_sigma_clipping_iterates_until_convergence():
    values = np.array([1.0] * 20 + [100.0**power for power in range(1, 151)])
    assert fits.clipped_band(values) == (150, 20, 150, 1, 1, 1)


@pytest.mark.parametrize("seed", range(40))
def test_seasonal_fit_minimizes_mean_absolute_error(seed):
    rng = np.random.default_rng(seed)
    days = (
        19_000 + np.arange(24),
        np.sort(rng.choice(np.arange(18_000, 20_000), 24, replace=False)),
        np.array([0, *range(19_000, 19_154, 7), 30_000]),
        1461 * np.arange(24),
    )[seed % 4]
    signal = _build_design_matrix(days) @ rng.normal(size=4)
    values = (
        signal + rng.standard_cauchy(24),
        np.where(rng.random(24) < 0.2, -999, signal),
        np.round(rng.normal(size=24)),
        np.where(rng.random(24) < 0.1, 1e4, 3.25),
        signal,
    )[seed % 5]
    *coefficients, error = fits.seasonal_fit(days, values)
    assert error == pytest.approx(
        np.abs(values - _build_design_matrix(days) @ coefficients).mean(), abs=1e-9
    )
    assert error <= 1.001 * _compute_min_mean_error(days, values) + 1e-7


def test_seasonal_model_mae_is_correct_and_no_worse_than_least_squares(spark, data_dir):
    series = _load_daily_series(data_dir, 24)
    rows = models.seasonal_level_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (code, len(days)) for code, (days, _) in series.items()
    )
    for code, _, *coefficients, error in rows:
        design = _build_design_matrix(series[code][0])
        values = series[code][1]
        assert error == pytest.approx(np.abs(values - design @ coefficients).mean())
        assert (
            error
            <= np.abs(values - design @ np.linalg.lstsq(design, values)[0]).mean()
            + 1e-9
        )


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    series = _load_daily_series(sample_dir, 24)
    result = models.next_reading_forecast(spark, sample_dir)
    target_dates = {
        code: EPOCH + timedelta(int(days[-1])) for code, (days, _) in series.items()
    }
    expected = [
        (code, target_dates[code], len(v) - 1, float(v[-1]), float(v[-2]))
        for code, (_, v) in series.items()
    ]
    assert_rows_equal(result.drop("predicted"), expected)
    rows = result.collect()
    model_error = statistics.median(abs(row.predicted - row.actual) for row in rows)
    assert model_error < 0.8 * statistics.median(
        abs(row.baseline - row.actual) for row in rows
    )

    perturbed_rows = [
        (
            code,
            day,
            (
                1e6
                if value is not None and day and day == target_dates.get(code)
                else value
            ),
            loaded_at,
        )
        for code, day, value, loaded_at in reversed(
            read_rows(sample_dir, "inspections")
        )
    ]
    rerun_df = models.next_reading_forecast(
        spark, write_tables(tmp_path, inspections=perturbed_rows)
    )
    assert_rows_equal(
        rerun_df.select("cd_piezometro", "actual", "predicted"),
        [(row[0], 1e6, row.predicted) for row in rows],
    )


def test_forecasts_are_finite_for_edge_case_series(spark, odd_dir):
    predictions = [
        row.predicted for row in models.next_reading_forecast(spark, odd_dir).collect()
    ]
    predictions += fits.forecast(np.arange(23), np.zeros(23), 40_000)
    assert len(predictions) == len(_load_daily_series(odd_dir, 24)) + 1 and all(
        map(math.isfinite, predictions)
    )


def test_type_prediction_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    rows = sorted(models.instrument_type_prediction(spark, sample_dir).collect())
    instruments = read_rows(sample_dir, "instruments")
    assert [row[0] for row in rows] == sorted(
        {row[0] for row in instruments} & set(_load_daily_series(sample_dir, 10))
    )
    type_counts = Counter(row.known_type for row in rows if row.known_type)
    assert all(
        row.predicted_type in type_counts and 0 < row.confidence <= 1 for row in rows
    )
    n_misclassified = sum(
        row.known_type not in (None, row.predicted_type) for row in rows
    )
    assert n_misclassified <= (type_counts.total() - max(type_counts.values())) / 3

    target_row = next(row for row in rows if row.known_type)
    relabeled = [
        (*row[:3], b"ZZ", *row[4:]) if row[0] == target_row[0] else row
        for row in instruments
    ]
    data_dir = write_tables(
        tmp_path,
        instruments=relabeled,
        inspections=read_rows(sample_dir, "inspections"),
    )
    rerun_df = models.instrument_type_prediction(spark, data_dir).filter(
        f"cd_piezometro = {target_row[0]}"
    )
    assert_rows_equal(rerun_df, [(target_row[0], "ZZ", *target_row[2:])])


def test_type_prediction_is_null_with_too_few_labeled_examples(spark, odd_dir):
    result = models.instrument_type_prediction(spark, odd_dir, min_known=1000)
    assert_rows_equal(
        result.select("predicted_type", "confidence").distinct(), [(None, None)]
    )


def _compute_min_cluster_cost(points):
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(200):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == k].mean(axis=0)
                    for k in set(sq_dists.argmin(axis=1))
                ]
            )
        best_cost = min(best_cost, sq_dists.min(axis=1).sum())
    return best_cost


def test_profile_clusters_converge_to_near_optimal_cost(spark, data_dir):
    series = _load_daily_series(data_dir, 12)
    profiles = {}
    for code, (days, values) in series.items():
        months = np.array([(EPOCH + timedelta(int(day))).month for day in days])
        medians = np.array(
            [np.median(values[months == month]) for month in np.unique(months)]
        )
        if len(medians) == 12 and np.ptp(medians) > 0:
            profiles[code] = (medians - medians.mean()) / np.linalg.norm(
                medians - medians.mean()
            )

    rows = sorted(models.seasonal_profile_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (code, len(series[code][0])) for code in sorted(profiles)
    ]
    points = np.array([profiles[row[0]] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[labels == k].mean(axis=0) for k in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.005).all()
    assert (assigned_distances**2).sum() <= 1.05 * _compute_min_cluster_cost(points)


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    days = [date(2024, month, 1) for month in range(1, 13)]
    rows = [
        (code, day, float(day.month == code // 2), at(0))
        for code in range(1, 6)
        for day in days
    ]
    clusters_df = models.seasonal_profile_clusters(
        spark, write_tables(tmp_path, inspections=rows)
    )
    assert_rows_equal(
        clusters_df.filter("distance < 1e-12").groupBy("cluster_id").count(),
        [(0, 2), (1, 2)],
    )


def test_leave_one_out_prediction_does_not_broadcast(spark, capsys):
    examples_df = stage(
        spark.range(200).selectExpr(
            "id", "double(id % 2) AS level", "string(id % 2) AS kind"
        ),
        "examples",
    )
    predictions_df = predict_leave_one_out(examples_df, "id", ["level"], "kind").select(
        "id", "prediction"
    )
    assert_rows_equal(predictions_df, [(i, str(i % 2)) for i in range(200)])
    predictions_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
