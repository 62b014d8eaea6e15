"""Golden-section search for the prior scale of a series' weekday effects."""

import math

import numpy as np

_GOLDEN_STEP = (3 - math.sqrt(5)) / 2
_NEAR_ZERO = 1e-8
# Smaller improvements are floating-point noise from summation order and must not affect the search.
_MIN_IMPROVEMENT = 1e-12


def search_prior_scale(
    actual: np.ndarray,
    trend: np.ndarray,
    lift: np.ndarray,
    count: np.ndarray,
    first_scale: float,
    typical_count: float,
    bounds: tuple[float, float],
    trials: int,
) -> dict:
    """Evaluate `trials` scales by test-set sMAPE, predicting trend + lift / (count + scale^-2).

    The search runs over the shrinkage factor: the fraction of a typical effect retained under the
    prior. The error is smooth and unimodal in that factor, but flat almost everywhere in the scale.
    """

    def evaluate(shrinkage: float) -> tuple[float, float | None]:
        scale = min(
            max(math.sqrt(shrinkage / (1 - shrinkage) / typical_count), bounds[0]),
            bounds[1],
        )
        predicted = trend + lift / (count + scale**-2)
        denominator = np.abs(actual) + np.abs(predicted)
        valid_mask = denominator >= _NEAR_ZERO
        errors = 2 * np.abs(actual - predicted)[valid_mask] / denominator[valid_mask]
        return scale, errors.mean() if len(errors) else None

    low = 0.0
    best = typical_count / (typical_count + first_scale**-2)
    high = 1.0
    results = [evaluate(best)]
    best_error = results[0][1]
    while len(results) < trials and best_error is not None:
        shrinkage = best + _GOLDEN_STEP * max(high - best, low - best, key=abs)
        results.append(evaluate(shrinkage))
        error = results[-1][1]
        if error is not None and error < best_error - _MIN_IMPROVEMENT:
            best, best_error, shrinkage = shrinkage, error, best
        low, high = (shrinkage, high) if shrinkage < best else (low, shrinkage)
    return {"trials": results}
