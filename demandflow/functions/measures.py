"""Forecast error metrics, aggregated over the columns y, yhat, yhat_lower and yhat_upper."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from demandflow.config import METRICS
from demandflow.functions.expressions import (
    NEAR_ZERO,
    array_sum_sql,
    named_exprs,
    safe_divide_sql,
)

# Scores within this tolerance are tied: the gap is floating-point noise from summation order.
SCORE_TOLERANCE = 1e-9

# Per-row errors. The relative and symmetric errors are null when the denominator is near zero.
ABSOLUTE_ERROR = "abs(y - yhat)"
RELATIVE_ERROR = safe_divide_sql(ABSOLUTE_ERROR, "abs(y)")
SYMMETRIC_ERROR = safe_divide_sql(f"2 * {ABSOLUTE_ERROR}", "abs(y) + abs(yhat)")


def is_covered_sql(slack: float = 0.0) -> str:
    """Return SQL that checks if y is in the prediction interval widened by `slack` on each side."""
    return f"(y >= yhat_lower - {slack:e} AND y <= yhat_upper + {slack:e})"


def _exact_median_sql(expr: str) -> str:
    # A third of the cost of Spark's median, which counts every value in a hash map first.
    ordered = f"sort_array(collect_list({expr}))"
    count = f"count({expr})"
    return f"(get({ordered}, int(({count} - 1) / 2)) + get({ordered}, int({count} / 2))) / 2"


def error_metrics(
    metric_names: Sequence[str] = METRICS, slack: float = 0.0
) -> list[Column]:
    """Return aggregate columns for the requested metrics: any of METRICS, `pairs` or `bias`.

    Percentage metrics are returned as fractions. A single zero actual makes mape null, whereas
    mdape and smape skip rows with a zero denominator. mdape computes an exact median, so request
    it only for groups of bounded size.
    """
    metric_exprs = {
        "pairs": "count(y)",
        "bias": "avg(yhat - y)",
        "mse": f"avg({ABSOLUTE_ERROR} * {ABSOLUTE_ERROR})",
        "rmse": f"sqrt(avg({ABSOLUTE_ERROR} * {ABSOLUTE_ERROR}))",
        "mae": f"avg({ABSOLUTE_ERROR})",
        "mape": f"if(min(abs(y)) >= {NEAR_ZERO}, avg({RELATIVE_ERROR}), NULL)",
        "mdape": _exact_median_sql(RELATIVE_ERROR),
        "smape": f"avg({SYMMETRIC_ERROR})",
        "coverage": f"avg(double({is_covered_sql(slack)}))",
    }
    return named_exprs(**{name: metric_exprs[name] for name in metric_names})


def validation_metrics() -> list[Column]:
    """Return aggregate columns for all backtest metrics.

    Coverage needs a tolerance: an exact fit has a zero-width interval, so rounding error alone
    would put actuals outside it.
    """
    return error_metrics(["pairs", *METRICS], slack=NEAR_ZERO)


def array_validation_metrics_sql(actual: str, predicted: str, margin: str) -> str:
    """Return SQL for a struct of all METRICS, given a backtest stored as three arrays in a row."""

    def non_null_errors(error_expr: str) -> str:
        return (
            f"array_compact(zip_with({actual}, {predicted}, (y, yhat) -> {error_expr}))"
        )

    def mean(array: str, term: str = "entry") -> str:
        return f"try_divide({array_sum_sql(array, term)}, size({array}))"

    errors = f"""struct({non_null_errors(ABSOLUTE_ERROR)} AS plain, {non_null_errors(SYMMETRIC_ERROR)} AS symmetric,
        sort_array({non_null_errors(RELATIVE_ERROR)}) AS relative)"""
    median_terms = (
        f"get(e.relative, int((size(e.relative) - {offset}) / 2))" for offset in (0, 1)
    )
    covered = f"zip_with(e.plain, {margin}, (miss, room) -> double(miss <= room + {NEAR_ZERO:e}))"
    metric_exprs = {
        "mse": mean("e.plain", "entry * entry"),
        "rmse": f"sqrt({mean('e.plain', 'entry * entry')})",
        "mae": mean("e.plain"),
        "mape": f"if(size(e.relative) = size(e.plain), {mean('e.relative')}, NULL)",
        "mdape": f"({' + '.join(median_terms)}) / 2",
        "smape": mean("e.symmetric"),
        "coverage": mean(covered),
    }
    fields = ", ".join(f"{metric_exprs[name]} AS {name}" for name in METRICS)
    return f"transform(array({errors}), e -> struct({fields}))[0]"


def is_better_score(score: Column, other_score: Column) -> Column:
    """Return true only if both scores are non-null and `score` is lower beyond the tolerance."""
    return coalesce(other_score - score > SCORE_TOLERANCE, lit(False))
