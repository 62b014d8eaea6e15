"""Piecewise linear trend with an L1 penalty that keeps the slope changes sparse."""

import numpy as np

from demandflow.solvers.basics import CHANGEPOINT_POSITIONS, trend_basis

# Keeps the Gram matrix nonsingular when several changepoints fall in the same gap of the series.
_JITTER = 1e-9


def fit_sparse_trend(
    days: np.ndarray, values: np.ndarray, penalty: float, max_steps: int
) -> dict:
    """Fit the trend to max-abs scaled values, with time normalized to [0, 1]."""
    y_scale = np.abs(values).max()
    target = values / y_scale
    basis = trend_basis((days - days[0]) / (days[-1] - days[0]), CHANGEPOINT_POSITIONS)
    linear_basis, hinges = basis[:2], basis[2:]

    # The linear terms are unpenalized, so project them out of the hinges before fitting the lasso.
    linear_pinv = np.linalg.solve(linear_basis @ linear_basis.T, linear_basis)
    hinge_residuals = hinges - hinges @ linear_pinv.T @ linear_basis
    deltas, converged = _lasso(
        hinge_residuals @ hinge_residuals.T,
        hinge_residuals @ target,
        penalty,
        max_steps,
    )
    intercept, slope = linear_pinv @ (target - deltas @ hinges)
    residuals = target - intercept - slope * linear_basis[1] - deltas @ hinges
    return {
        "y_scale": y_scale,
        "intercept": intercept,
        "slope": slope,
        "deltas": deltas.tolist(),
        "objective": residuals @ residuals / 2 + penalty * np.abs(deltas).sum(),
        "converged": converged,
    }


def _lasso(
    gram: np.ndarray, moments: np.ndarray, penalty: float, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Run active-set lasso: solve with fixed signs, and drop a weight when it reaches zero."""
    gram = gram + _JITTER * np.eye(len(gram))
    weights = np.zeros(len(gram))
    signs = np.zeros(len(gram))
    signs_consistent = True
    for _ in range(max_steps):
        if signs_consistent:
            correlations = np.where(signs == 0, moments - gram @ weights, 0.0)
            entering_idx = np.abs(correlations).argmax()
            if abs(correlations[entering_idx]) <= penalty * (1 + 1e-7):
                return weights, True
            signs[entering_idx] = np.sign(correlations[entering_idx])
        active = np.flatnonzero(signs)
        candidate = np.zeros(len(gram))
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], moments[active] - penalty * signs[active]
        )
        flipped = np.flatnonzero(candidate * signs < 0)
        signs_consistent = len(flipped) == 0
        if signs_consistent:
            weights = candidate
        else:
            step_sizes = weights[flipped] / (weights[flipped] - candidate[flipped])
            weights = weights + step_sizes.min() * (candidate - weights)
            leaving_idx = flipped[step_sizes.argmin()]
            weights[leaving_idx] = signs[leaving_idx] = 0.0
    return weights, False
