"""Shared solver utilities: the fit exception, input validation and trend basis functions."""

import numpy as np

# Possible fit statuses for a series.
TRAINED = "trained"
TOO_SHORT = "too_short"
NOT_FINITE = "not_finite"
FAILED = "failed"

# Candidate changepoints as fractions of the series' span: 25 evenly spaced over the first 80%.
CHANGEPOINT_POSITIONS = 0.032 * np.arange(1, 26)


class FitError(Exception):
    """Raised when a series cannot be fitted. `status` is the reported reason code."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(message)
        self.status = status


def check_series(values: np.ndarray) -> None:
    if not np.isfinite(values).all():
        raise FitError(
            NOT_FINITE, f"{(~np.isfinite(values)).sum()} days are NaN or infinite"
        )
    if len(values) < 2:
        raise FitError(
            TOO_SHORT, f"a trend needs two days, the series has {len(values)}"
        )


def weekday_index(days: np.ndarray) -> np.ndarray:
    """Convert epoch days to weekdays (Sunday=0, Saturday=6). Day 0, 1970-01-01, was a Thursday."""
    return (days + 4) % 7


def trend_basis(time: np.ndarray, knots: np.ndarray, extra_rows: int = 0) -> np.ndarray:
    """Build a piecewise linear basis with rows for the intercept, the slope and one hinge per knot.

    Allocates `extra_rows` uninitialized rows for the caller to fill, to avoid copying the matrix.
    """
    basis = np.empty((2 + len(knots) + extra_rows, len(time)))
    basis[0], basis[1] = 1.0, time
    hinges = np.subtract(time, knots[:, None], out=basis[2 : 2 + len(knots)])
    np.maximum(hinges, 0.0, out=hinges)
    return basis


def fit_line(days: np.ndarray, values: np.ndarray) -> dict:
    """Fit a least-squares line, with time measured in days since the first observation."""
    check_series(values)
    centered_days = days - days.mean()
    slope = centered_days @ (values - values.mean()) / (centered_days @ centered_days)
    return {"intercept": values.mean() + slope * centered_days[0], "slope": slope}
