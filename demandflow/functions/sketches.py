"""Fixed-size approximate aggregates for groups too large to count or sort exactly."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

# 2^14 hashes: exact up to 16,384 values, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def distinct_sketch(columns: Sequence[str]) -> Column:
    """Build a theta sketch of distinct value combinations, ignoring row order and duplicates."""
    return theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS)


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count of the union of a group's sketches."""
    return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))


def quantile_estimates(value_col: str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentile columns (p05, p50, ...) from one sketch per group."""
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return [estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)]
