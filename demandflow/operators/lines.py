"""Fit linear trends to daily points and compute their residuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.functions.expressions import finite_or_null, is_finite, named_exprs
from demandflow.operators.series import join_series_summary

# The linear trend evaluated at date ds.
TREND = "(level + slope * datediff(ds, start_day))"

_EPOCH_DAY = "unix_date(ds)"
_SLOPE = f"regr_slope(y, {_EPOCH_DAY})"


def shrunk_mean_sql(total: str, count: str, prior_scale: str) -> str:
    """Return SQL for a mean shrunk towards zero by a normal prior. Smaller samples shrink more."""
    return f"coalesce({total} / ({count} + pow({prior_scale}, -2)), 0D)"


def fit_lines(
    points: DataFrame, group_cols: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Fit a least-squares line to each group with at least two `points`.

    `level` is the fitted value on `start_day`, and `last_day` is the last date used in the fit.
    """
    fit_exprs = named_exprs(
        points="count(y)",
        start_day="min(ds)",
        last_day="max(ds)",
        level=f"avg(y) - {_SLOPE} * (avg({_EPOCH_DAY}) - unix_date(min(ds)))",
        slope=_SLOPE,
    )
    return points.groupBy(*group_cols).agg(*fit_exprs).filter("points >= 2")


def with_trend_residuals(
    points: DataFrame, lines: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Join each point to every fitted line of its series, and add `trend` and `residual`."""
    return join_series_summary(points, lines, ids).select(
        "*", *named_exprs(trend=TREND, residual=f"y - {TREND}")
    )


def fit_trends(points: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS) -> DataFrame:
    """Fit each series' linear trend over the days since its first point, and compute its RMSE.

    The RMSE takes a separate pass: deriving it from sums of squares would suffer catastrophic
    cancellation when the fit is close.
    """
    return (
        with_trend_residuals(points, fit_lines(points, ids), ids)
        .groupBy(*ids)
        .agg(
            *named_exprs(
                first_day="min(ds)",
                points="count(*)",
                intercept="first(level)",
                slope="first(slope)",
                rmse="sqrt(avg(residual * residual))",
            )
        )
    )


def compute_regression_moments(
    features: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's means and centred sums for linear regression, ignoring non-finite y."""
    masked_features = features.withColumns(
        {"ds": when(is_finite("y"), col("ds")), "y": finite_or_null("y")}
    )
    return masked_features.groupBy(*group_cols).agg(
        *named_exprs(
            points="count(y)",
            first_day="min(ds)",
            last_day="max(ds)",
            mean_t=f"avg({_EPOCH_DAY})",
            mean_y="avg(y)",
            sum_tt=f"regr_sxx(y, {_EPOCH_DAY})",
            sum_ty=f"regr_sxy(y, {_EPOCH_DAY})",
        )
    )


def fit_lines_from_moments(
    moments: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Fit each series' line by merging its partial aggregates from `compute_regression_moments`.

    The intercept and slope are null for series with fewer than two points.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(f'`{name}`' for name in ids)})"
    series_means = {
        f"centre_{axis}": f"try_divide(sum(points * mean_{axis}) {over_clause}, sum(points) {over_clause})"
        for axis in "ty"
    }
    sum_tt_sql, sum_ty_sql = (
        f"sum(sum_t{axis} + points * (mean_t - centre_t) * (mean_{axis} - centre_{axis}))"
        for axis in "ty"
    )
    slope_sql = f"try_divide({sum_ty_sql}, {sum_tt_sql})"
    fit_exprs = named_exprs(
        points="sum(points)",
        first_day="min(first_day)",
        last_day="max(last_day)",
        intercept=f"first(centre_y) - {slope_sql} * (first(centre_t) - unix_date(min(first_day)))",
        slope=slope_sql,
    )
    return (
        moments.select("*", *named_exprs(**series_means)).groupBy(*ids).agg(*fit_exprs)
    )


def compare_segment_slopes(
    points: DataFrame, segments: int = 5, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Split each series into equal time segments and compare the slopes of consecutive segments."""
    spans = points.groupBy(*ids).agg(
        *named_exprs(first_day="min(ds)", last_day="max(ds)")
    )
    segment_sql = f"int({segments} * datediff(ds, first_day) div (datediff(last_day, first_day) + 1))"
    slopes = (
        join_series_summary(points, spans, ids)
        .groupBy(*ids, *named_exprs(segment=segment_sql))
        .agg(*named_exprs(start_day="min(ds)", points="count(*)", slope=_SLOPE))
    )
    previous_slope = lag("slope").over(Window.partitionBy(*ids).orderBy("segment"))
    return slopes.withColumn("slope_change", col("slope") - previous_slope)
