"""Linear quantile regression, solved with a cutting-plane method on the slope."""

from typing import NamedTuple

import numpy as np

_RELATIVE_GAP = 1e-6
_ABSOLUTE_GAP = 1e-9


class _CuttingPlane(NamedTuple):
    """A lower bound `offset - tilt * slope` on the loss. `pivot` indexes the point on the line."""

    offset: float
    tilt: float
    pivot: int


def fit_quantile_line(
    days: np.ndarray, values: np.ndarray, percent: int, max_steps: int
) -> dict:
    """Fit the line that minimizes mean pinball loss, with time in days since the first day.

    For a given slope, the optimal intercept is an order statistic, and its loss is convex in the
    slope. Two cutting planes that bracket the optimal slope intersect at a lower bound on the loss.
    Each iteration replaces one with the cut at that slope, until the loss converges to the bound.
    """
    time = (days - days[0]).astype(float)
    quantile = percent / 100
    count = len(values)
    rank = min(int(quantile * count), count - 1)
    weights = np.where(np.arange(count) < rank, quantile - 1, quantile) / count
    weights[rank] -= weights.sum()

    def compute_cut(residuals: np.ndarray) -> _CuttingPlane:
        order = residuals.argpartition(rank)
        return _CuttingPlane(
            weights @ values[order], weights @ time[order], order[rank]
        )

    left_cut = compute_cut(time)
    right_cut = compute_cut(-time)
    converged = False
    for _ in range(max_steps):
        slope = (left_cut.offset - right_cut.offset) / (left_cut.tilt - right_cut.tilt)
        cut = compute_cut(values - slope * time)
        lower_bound = left_cut.offset - left_cut.tilt * slope
        converged = (
            cut.offset - cut.tilt * slope
            <= lower_bound * (1 + _RELATIVE_GAP) + _ABSOLUTE_GAP
        )
        if converged:
            break
        left_cut, right_cut = (cut, right_cut) if cut.tilt > 0 else (left_cut, cut)

    intercept = values[cut.pivot] - slope * time[cut.pivot]
    residuals = values - intercept - slope * time
    loss = np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()
    return {
        "intercept": intercept,
        "slope": slope,
        "loss": loss,
        "converged": bool(converged),
    }
