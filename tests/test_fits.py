"""Tests for fits with no SQL equivalent, checked against brute force or optimality conditions."""

import numpy as np
import pytest
from pyspark.sql.functions import length, unix_date

from demandflow.operators.iterative_trends import joint_fits, quantile_trends
from demandflow.plans.fitting import fit_fail_safe, store_iterative_fits
from demandflow.queries import fitting
from demandflow.queries.shared_sql import daily_features_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    load_series_points,
    series_rows,
    create_weeks_df,
)
from tests.test_solvers import (
    WEEKLY_SEASONALITY,
    compute_sparse_cost_and_dual_bound,
    pinball_loss,
)

FIRST_FORECAST_DAY = 17532


def collect_by_series(df):
    return {(row.store, row.item): row.asDict() for row in df.collect()}


def ridge_forecast(days, values):
    """Compute reference forecast components by least squares, with one extra row per ridge penalty."""

    def build_design_blocks(d):
        u = (d - days[0]) / (days[-1] - days[0])
        fourier_terms = [
            [
                f(2 * np.pi * k * d / period)
                for k in range(1, order + 1)
                for f in (np.sin, np.cos)
            ]
            for period, order in ((7, 3), (365.25, 10))
        ]
        trend = [u**0, u, *(np.maximum(0, u - 0.032 * j) for j in range(1, 26))]
        return (
            np.array(trend),
            np.array(fourier_terms[0]),
            np.array(fourier_terms[1]) * (np.ptp(days) >= 730),
        )

    penalty_rows = np.diag([0, 0] + [2] * 25 + [0.5] * 26)
    augmented_matrix = np.vstack([np.vstack(build_design_blocks(days)).T, penalty_rows])
    weights = np.linalg.lstsq(augmented_matrix, np.append(values, np.zeros(53)))[0]
    future_days = FIRST_FORECAST_DAY + np.arange(90)
    components = [
        w @ block
        for w, block in zip(
            np.split(weights, [27, 33]), build_design_blocks(future_days)
        )
    ]
    return zip(
        future_days.tolist(),
        *(component.tolist() for component in [*components, sum(components)]),
    )


def test_seasonal_forecast_matches_brute_force(spark, any_dir):
    expected = [
        (*key, *row)
        for key, (days, values) in load_series_points(any_dir).items()
        if len(days) >= 2
        for row in ridge_forecast(days, values)
    ]
    result = fitting.seasonal_model_forecast(spark, any_dir).withColumn(
        "ds", unix_date("ds")
    )
    assert_rows(result, expected, tolerance=1e-6)


def test_sparse_trends_minimize_objective(spark, any_dir):
    series = load_series_points(any_dir)
    fits = collect_by_series(fitting.sparse_changepoint_trend(spark, any_dir))
    assert set(fits) == {
        k for k, (_, y) in series.items() if len(y) >= 30 and np.abs(y).max() > 0
    }
    for key, fit in fits.items():
        cost, dual_bound = compute_sparse_cost_and_dual_bound(*series[key], fit, 0.2)
        assert fit["y_scale"] == pytest.approx(np.abs(series[key][1]).max())
        assert fit["objective"] == pytest.approx(cost)
        assert cost <= dual_bound * (1 + 1e-5) + 1e-10


def test_quantile_trends_minimize_pinball_loss(spark, any_dir):
    series = {
        key: points
        for key, points in load_series_points(any_dir).items()
        if len(points[0]) >= 30
    }
    fits = fitting.quantile_trend_bands(spark, any_dir).collect()
    assert sorted(row[:3] for row in fits) == sorted(
        (*k, p) for k in series for p in (10, 50, 90)
    )
    for fit in fits:
        days, values = series[fit.store, fit.item]
        t, quantile = days - days[0], fit.percent / 100
        assert fit.points == len(t)
        assert fit.loss == pytest.approx(
            pinball_loss(values - fit.intercept - fit.slope * t, quantile)
        )
        for slope_delta in np.outer([-1, 1], 3.0 ** -np.arange(12)).ravel():
            detrended = values - (fit.slope + slope_delta) * t
            perturbed_loss = pinball_loss(
                detrended - np.quantile(detrended, quantile, method="inverted_cdf"),
                quantile,
            )
            assert fit.loss <= perturbed_loss * (1 + 1e-5) + 1e-8


def test_joint_fits_converge(spark, any_dir):
    def least_squares_error(design_matrix, values):
        return np.sum(
            (values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]) ** 2
        )

    series = load_series_points(any_dir)
    fits = collect_by_series(fitting.multiplicative_joint_fit(spark, any_dir))
    assert set(fits) == {
        key
        for key, (days, values) in series.items()
        if np.bincount(days[values > 0] % 7, minlength=7).min() >= 2
    }
    for key, fit in fits.items():
        days, values = series[key]
        t, weekday = days - days[0], (days + 4) % 7
        linear_basis = np.column_stack([t**0, t])
        trend = fit["intercept"] + fit["slope"] * t
        factors = np.array(fit["factors"])[weekday]
        assert (fit["points"], np.mean(fit["factors"])) == (len(t), pytest.approx(1))
        assert fit["sse"] == pytest.approx(
            np.sum((values - trend * factors) ** 2), 1e-9, 1e-9
        )
        for design_matrix in (
            linear_basis,
            linear_basis * factors[:, None],
            np.eye(7)[weekday] * trend[:, None],
        ):
            assert (
                fit["sse"]
                <= least_squares_error(design_matrix, values) * (1 + 1e-7) + 1e-9
            )


def test_joint_fit_recovers_noise_free_series(spark):
    t = np.arange(40)
    weeks_df = create_weeks_df(
        spark, series_rows(1, t, (50 + 2 * t) * (1 + WEEKLY_SEASONALITY[t % 7]))
    )
    fit_df = joint_fits(weeks_df).select(
        "intercept", "slope", "factors", "sse", "converged"
    )
    assert_rows(
        fit_df,
        [(50.0, 2.0, (1 + WEEKLY_SEASONALITY).tolist(), 0.0, True)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("fit", [joint_fits, quantile_trends])
def test_unconverged_series_are_stored_and_reported(spark, workspace, fit):
    t = np.arange(60)
    rows = series_rows(
        1, t, (50 + t**1.5) * (1 + WEEKLY_SEASONALITY[t % 7])
    ) + series_rows(2, t, [5] * 60)
    stored_df = store_iterative_fits(
        fit(create_weeks_df(spark, rows), max_steps=1), workspace, "fits"
    )
    assert {row.item for row in stored_df.collect()} == {1, 2}
    assert {
        row.item for row in workspace.table("fits_unconverged").read().collect()
    } == {1}


def test_fail_safe_line_fit_matches_sql(spark, any_dir):
    result = fitting.fail_safe_training(spark, any_dir).withColumn(
        "error", length("error") > 0
    )
    sql = f"""
        SELECT store, item, count(y) AS points,
            CASE WHEN bool_or(NOT isfinite(y)) THEN 'not_finite'
                WHEN count(y) < 2 THEN 'too_short' ELSE 'trained' END AS status,
            CASE WHEN status = 'trained'
                THEN regr_slope(y, ds - DATE '2017-01-01') FILTER (isfinite(y)) END AS slope,
            CASE WHEN status <> 'trained' THEN true END AS error
        FROM {daily_features_sql("demand_history")} GROUP BY store, item"""
    assert_matches_sql(result, sql, any_dir)


def test_fit_failures_are_isolated_per_series(spark, workspace):
    def fit_peak(days, values):
        failures_by_length = {
            2: lambda: 1 / 0,
            3: lambda: None,
            4: lambda: {"peak": "high"},
        }
        values.sort()
        return failures_by_length.get(
            len(days), lambda: {"peak": values[-1], "tags": ["ok"]}
        )()

    rows = [
        row for n in range(1, 6) for row in series_rows(n, range(n), range(n, 0, -1))
    ]
    schema = "peak double, tags array<string>"
    fits_df = fit_fail_safe(
        create_weeks_df(spark, rows), fit_peak, schema, workspace, "peaks"
    )
    failed_rows = [(item, None, "failed") for item in (2, 3, 4)]
    expected = [(1, 1.0, "trained"), *failed_rows, (5, 5.0, "trained")]
    assert_rows(fits_df.select("item", "fit.peak", "status"), expected)
    errors = {
        row.item: row.error
        for row in workspace.table("peaks_failures").read().collect()
    }
    assert set(errors) == {2, 3, 4}
    assert errors[2] == "ZeroDivisionError: division by zero"
