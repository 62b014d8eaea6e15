"""Fit a linear trend and multiplicative weekday factors by alternating least squares."""

import numpy as np

from demandflow.solvers.basics import weekday_index

_RELATIVE_TOLERANCE = 1e-10
_ABSOLUTE_TOLERANCE = 1e-12


def fit_trend_and_factors(days: np.ndarray, values: np.ndarray, max_steps: int) -> dict:
    """Fit (intercept + slope * t) * weekday factor, starting from the ordinary least-squares line.

    Alternates between solving for the factors and the trend until the SSE converges or `max_steps`
    is reached. The factors, ordered from Sunday, are then normalized to a mean of 1.
    """
    time = (days - days[0]).astype(float)
    weekday = weekday_index(days)
    factors, converged = np.ones(7), False
    intercept, slope, sse = _fit_scaled_line(time, values, factors[weekday])
    for _ in range(max_steps):
        trend = intercept + slope * time
        numerator = np.bincount(weekday, trend * values, 7)
        denominator = np.bincount(weekday, trend**2, 7)
        factors = np.divide(
            numerator, denominator, out=np.ones(7), where=denominator > 0
        )
        previous_sse = sse
        intercept, slope, sse = _fit_scaled_line(time, values, factors[weekday])
        converged = (
            previous_sse <= sse * (1 + _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE
        )
        if converged:
            break
    scale = factors.mean()
    return {
        "intercept": intercept * scale,
        "slope": slope * scale,
        "factors": (factors / scale).tolist(),
        "sse": sse,
        "converged": bool(converged),
    }


def _fit_scaled_line(
    time: np.ndarray, values: np.ndarray, factors: np.ndarray
) -> tuple[float, ...]:
    """Return the least-squares intercept, slope and SSE for a line multiplied by `factors`."""
    time_center = factors**2 @ time / (factors @ factors)
    slope_basis = factors * (time - time_center)
    level = factors @ values / (factors @ factors)
    slope = slope_basis @ values / (slope_basis @ slope_basis)
    residuals = values - level * factors - slope * slope_basis
    return level - slope * time_center, slope, residuals @ residuals
