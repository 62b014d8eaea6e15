"""Tests for the NumPy solvers against brute force and series with known solutions."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from demandflow.solvers.basics import NOT_FINITE, TOO_SHORT, FitError, fit_line
from demandflow.solvers.batches import run_on_batch
from demandflow.solvers.quantile_line import fit_quantile_line
from demandflow.solvers.scale_search import search_prior_scale
from demandflow.solvers.sparse_trend import fit_sparse_trend

FIRST_SUNDAY = 17167
WEEKLY_SEASONALITY = np.array([0.2, -0.2, -0.1, -0.1, 0.0, 0.05, 0.15])

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@st.composite
def ragged_series(draw):
    """Generate irregularly spaced series with few distinct values, so ties and long gaps are common."""
    gap_strategy = st.sampled_from([1, 1, 1, 2, 7, 300])
    value_strategy = st.sampled_from([0.0, 0.0, 1.0, 2.0, 2.5, -3.0, 900.0])
    points = draw(
        st.lists(st.tuples(gap_strategy, value_strategy), min_size=2, max_size=40)
    )
    return np.cumsum([gap for gap, _ in points]) + 16000, np.array(
        [value for _, value in points]
    )


def pinball_loss(residuals, quantile):
    return np.where(
        residuals >= 0, quantile * residuals, (quantile - 1) * residuals
    ).mean()


def compute_sparse_cost_and_dual_bound(days, values, fit, penalty):
    """Return the fit's recomputed objective value and a dual lower bound on the optimum."""
    u = (days - days[0]) / (days[-1] - days[0])
    z = values / np.abs(values).max()
    hinges = np.array([np.maximum(0, u - 0.032 * j) for j in range(1, 26)])
    residuals = (
        z - fit["intercept"] - fit["slope"] * u - np.array(fit["deltas"]) @ hinges
    )
    cost = residuals @ residuals / 2 + penalty * np.abs(fit["deltas"]).sum()
    dual = residuals - np.polyval(np.polyfit(u, residuals, 1), u)
    dual /= max(1.0, np.abs(hinges @ dual).max() / penalty)
    return cost, dual @ z - dual @ dual / 2


@deterministic_settings
@given(ragged_series(), st.sampled_from([10, 50, 90]))
def test_quantile_line_loss_matches_brute_force_minimum(series, percent):
    days, values = series
    t = days - days[0]
    candidate_lines = (
        values[a] + (values[b] - values[a]) / (t[b] - t[a]) * (t - t[a])
        for a, b in combinations(range(len(t)), 2)
    )
    min_loss = min(
        pinball_loss(values - line, percent / 100) for line in candidate_lines
    )
    fit = fit_quantile_line(days, values, percent, max_steps=200)
    assert fit["converged"]
    assert fit["loss"] == pytest.approx(min_loss, rel=1e-5, abs=1e-8)


@deterministic_settings
@given(ragged_series(), st.sampled_from([0.01, 0.2]))
def test_sparse_trend_reaches_dual_bound(series, penalty):
    days, values = series[0], series[1] + 0.5
    fit = fit_sparse_trend(days, values, penalty, max_steps=1000)
    cost, dual_bound = compute_sparse_cost_and_dual_bound(days, values, fit, penalty)
    assert fit["converged"]
    assert fit["objective"] == pytest.approx(cost)
    assert cost <= dual_bound * (1 + 1e-5) + 1e-10


def test_sparse_trend_detects_single_changepoint():
    days = np.arange(1001)
    fit = fit_sparse_trend(
        days, 100 - 0.2 * np.maximum(0, days - 480), 0.2, max_steps=1000
    )
    assert np.argmax(np.abs(fit["deltas"])) == 14
    assert np.count_nonzero(fit["deltas"]) <= 2


def test_solvers_report_non_convergence_at_max_steps():
    days = np.arange(500)
    values = np.abs(days - 200.0) + np.sin(days)
    assert not fit_sparse_trend(days, values, 0.2, max_steps=1)["converged"]
    assert not fit_quantile_line(days, values, 50, max_steps=1)["converged"]


def test_fit_line_matches_polyfit():
    days = np.array([17000, 17001, 17005, 17100])
    values = np.array([3.0, -1.0, 4.0, 9.5])
    slope, intercept = np.polyfit(days - days[0], values, 1)
    assert fit_line(days, values) == pytest.approx(
        {"intercept": intercept, "slope": slope}
    )


@pytest.mark.parametrize(
    "values, status",
    [
        ([], TOO_SHORT),
        ([1.0], TOO_SHORT),
        ([np.nan], NOT_FINITE),
        ([1, np.inf], NOT_FINITE),
    ],
)
def test_fit_line_rejects_short_or_non_finite_series(values, status):
    with pytest.raises(FitError) as exc_info:
        fit_line(np.arange(len(values)), np.array(values))
    assert exc_info.value.status == status


def test_scale_search_recovers_true_prior_scale():
    trend = np.full(7, 50.0)
    lift = 100 * WEEKLY_SEASONALITY
    count = np.full(7, 10.0)
    actual = trend + lift / (count + 0.3**-2)
    trials = search_prior_scale(
        actual, trend, lift, count, 2.0, 10.0, (0.001, 10.0), 20
    )["trials"]
    assert (len(trials), trials[0][0]) == (20, pytest.approx(2.0))
    assert min(trials, key=lambda trial: trial[1])[0] == pytest.approx(0.3, rel=1e-3)


def test_run_on_batch_handles_sliced_arrow_arrays():
    sliced_array = pa.array([[9.0], [1.0, 2.0], [], [4.0]]).slice(1)
    fit_type = pa.struct([("top", pa.float64())])
    result_type = pa.struct(
        [("fit", fit_type), ("status", pa.string()), ("error", pa.string())]
    )
    results = run_on_batch(
        lambda values: {"top": values.max()}, [sliced_array], result_type
    ).to_pylist()
    assert [result["fit"] for result in results] == [{"top": 2.0}, None, {"top": 4.0}]
