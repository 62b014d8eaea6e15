"""Trends fitted with iterative solvers. Each row reports solver convergence in `converged`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.functions.expressions import NEAR_ZERO, named_exprs
from demandflow.functions.weeks import (
    HAS_FINITE_MEAN_TEMPLATE,
    DAILY_MEAN_TEMPLATE,
    unroll_weekdays_sql,
)
from demandflow.operators.per_series import fit_per_series
from demandflow.operators.series import pack_series
from demandflow.solvers.joint_fit import fit_trend_and_factors
from demandflow.solvers.quantile_line import fit_quantile_line
from demandflow.solvers.sparse_trend import fit_sparse_trend

MIN_POINTS = 30

_POINT_COUNT = "bigint(size(days))"


def sparse_trends(
    weeks: DataFrame,
    penalty: float = 0.2,
    max_steps: int = 1000,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Fit trends with sparse changepoints by applying an L1 `penalty` to slope changes.

    Sales are divided by `y_scale`, their maximum absolute value, and time is scaled to [0, 1].
    """
    max_abs_sql = "greatest(array_max(`values`), -array_min(`values`))"
    return fit_per_series(
        pack_series(weeks, ids).filter(
            f"{_POINT_COUNT} >= {MIN_POINTS} AND {max_abs_sql} > {NEAR_ZERO}"
        ),
        partial(fit_sparse_trend, penalty=penalty, max_steps=max_steps),
        "y_scale double, intercept double, slope double, deltas array<double>, objective double, "
        "converged boolean",
    ).select(*ids, "fit.*")


def quantile_trends(
    weeks: DataFrame,
    percents: Sequence[int] = (10, 50, 90),
    max_steps: int = 200,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Fit a linear quantile regression for each series and each percentile in `percents`."""
    series = pack_series(weeks, ids).filter(f"{_POINT_COUNT} >= {MIN_POINTS}")
    return fit_per_series(
        series.withColumn("percent", explode(lit(list(percents)))),
        partial(fit_quantile_line, max_steps=max_steps),
        "intercept double, slope double, loss double, converged boolean",
        ["days", "values", "percent"],
    ).select(*ids, "percent", *named_exprs(points=_POINT_COUNT), "fit.*")


def joint_fits(
    weeks: DataFrame, max_steps: int = 1000, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Jointly fit a linear trend and weekday factors for each series.

    Only series with at least two days of positive sales for every weekday are fitted.
    """
    sales_day_counts_sql = unroll_weekdays_sql(
        f"count_if({HAS_FINITE_MEAN_TEMPLATE} AND {DAILY_MEAN_TEMPLATE} > 0)"
    )
    series = pack_series(
        weeks, ids, named_exprs(fewest_sales=f"least({sales_day_counts_sql})")
    )
    return fit_per_series(
        series.filter("fewest_sales >= 2"),
        partial(fit_trend_and_factors, max_steps=max_steps),
        "intercept double, slope double, factors array<double>, sse double, converged boolean",
    ).select(*ids, *named_exprs(points=_POINT_COUNT), "fit.*")
