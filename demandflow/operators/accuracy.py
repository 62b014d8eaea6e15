"""Query issued forecasts and evaluate their accuracy against actual sales."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
)

from demandflow.config import METRICS, SERIES_ID_COLUMNS
from demandflow.functions.expressions import (
    finite_or_null,
    is_finite,
    named_exprs,
    safe_divide_sql,
    ts_id,
)
from demandflow.functions.measures import (
    ABSOLUTE_ERROR,
    RELATIVE_ERROR,
    error_metrics,
    is_covered_sql,
)
from demandflow.functions.sketches import quantile_estimates
from demandflow.operators.forecast import PREDICTIONS
from demandflow.storage import materialize

DAY_KEY = ["ds", *SERIES_ID_COLUMNS]
FORECAST_KEY = [*DAY_KEY, "origin"]


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.dropDuplicates(FORECAST_KEY)


def has_interval() -> Column:
    """Return a predicate that is true when the forecast and both of its bounds are finite."""
    return is_finite("yhat") & is_finite("yhat_lower") & is_finite("yhat_upper")


def _filter_to_forecast_range(
    actuals: DataFrame, forecasts: DataFrame, look_back: int = 0
) -> DataFrame:
    """Filter actuals to the forecasts' date range, using literal bounds to prune the scan."""
    min_date, max_date = forecasts.agg(
        F.min(least("ds", "origin")), F.max(greatest("ds", "origin"))
    ).first()
    return actuals.filter(
        col("ds").between(min_date and min_date - timedelta(look_back), max_date)
    )


def join_forecasts_to_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Deduplicate forecasts with a finite yhat and bounds, and inner join them to the actual `y`."""
    valid_forecasts = deduplicate_forecasts(forecasts.filter(has_interval()))
    return valid_forecasts.join(_filter_to_forecast_range(actuals, forecasts), DAY_KEY)


def compare_forecasts_to_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join forecasts to actuals, adding the error and coverage where they are defined."""
    has_finite_bounds = is_finite("yhat_lower") & is_finite("yhat_upper")
    joined = deduplicate_forecasts(forecasts).join(
        _filter_to_forecast_range(actuals, forecasts), DAY_KEY, "left"
    )
    return joined.select(
        "origin",
        *SERIES_ID_COLUMNS,
        "ds",
        datediff("ds", "origin").alias("lead_days"),
        "yhat",
        "y",
        when(is_finite("yhat"), col("y") - col("yhat")).alias("error"),
        when(has_finite_bounds, expr(is_covered_sql())).alias("covered"),
    )


def compute_series_accuracy(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("origin", *SERIES_ID_COLUMNS).agg(
        *error_metrics(["pairs", *METRICS])
    )


def compute_error_sums(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute additive error sums per group. A group without a finite y has 0 `pairs`."""
    sum_exprs = named_exprs(
        pairs="count(y)",
        errors=f"sum({ABSOLUTE_ERROR})",
        squares=f"sum({ABSOLUTE_ERROR} * {ABSOLUTE_ERROR})",
        covered=f"count_if({is_covered_sql()})",
    )
    return (
        pairs.withColumn("y", finite_or_null("y")).groupBy(*group_cols).agg(*sum_exprs)
    )


def compute_pooled_accuracy(
    error_sums: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up `compute_error_sums` output into accuracy metrics, omitting groups without pairs."""
    metric_exprs = named_exprs(
        pairs="sum(pairs)",
        mae="sum(errors) / sum(pairs)",
        rmse="sqrt(sum(squares) / sum(pairs))",
        coverage="sum(covered) / sum(pairs)",
    )
    return error_sums.filter("pairs > 0").groupBy(*group_cols).agg(*metric_exprs)


def compute_accuracy_by_horizon(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("origin", datediff("ds", "origin").alias("lead_days")).agg(
        *error_metrics(["pairs", "bias", "mae", "rmse", "smape", "coverage"])
    )


def get_worst_series(pairs: DataFrame, count: int = 3) -> DataFrame:
    """Return each store's top `count` items by total absolute error, with their share of its error.

    Spark applies the rank limit within each partition before the shuffle, and store totals are
    aggregated separately, so no single task receives all the items of a large store.
    """
    series_errors = materialize(
        pairs.groupBy(*SERIES_ID_COLUMNS).agg(
            *named_exprs(pairs="count(*)", total_error=f"sum({ABSOLUTE_ERROR})")
        )
    )
    rank_window = Window.partitionBy("store").orderBy(
        F.round("total_error", 6).desc(), "item"
    )
    worst_series = series_errors.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= count)
    store_totals = series_errors.groupBy("store").agg(
        F.sum("total_error").alias("store_error")
    )
    error_share = try_divide("total_error", "store_error").alias("error_share")
    return worst_series.join(store_totals, "store").select(
        "store", "place", "item", "pairs", "total_error", error_share
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate relative error quantiles per store and chain-wide (rows with a null store)."""
    return (
        pairs.select("origin", "store", *named_exprs(relative=RELATIVE_ERROR))
        .filter("relative IS NOT NULL")
        .groupingSets([["origin", "store"], ["origin"]], "origin", "store")
        .agg(F.count("*").alias("pairs"), *quantile_estimates("relative", [50, 90, 95]))
    )


def compute_skill_vs_naive(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare each series' MAE to a seasonal naive baseline that repeats the last known week."""
    actuals = _filter_to_forecast_range(actuals, forecasts, look_back=6)
    naive_day = date_sub("origin", pmod(datediff("origin", "ds"), 7))
    baseline = actuals.withColumnsRenamed({"ds": "naive_day", "y": "naive"})
    return (
        deduplicate_forecasts(forecasts.filter(is_finite("yhat")))
        .join(actuals, DAY_KEY)
        .withColumn("naive_day", naive_day)
        .join(baseline, ["naive_day", *SERIES_ID_COLUMNS])
        .groupBy("origin", *SERIES_ID_COLUMNS)
        .agg(
            *error_metrics(["pairs", "mae"]),
            *named_exprs(naive_mae="avg(abs(y - naive))"),
        )
        .withColumn("relative_mae", expr(safe_divide_sql("mae", "naive_mae")))
    )


def compute_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize how each origin's forecast differs from the previous forecast for the same days."""
    yhat = col("yhat").cast("double")
    previous_yhat = lag(yhat).over(Window.partitionBy(DAY_KEY).orderBy("origin"))
    return (
        deduplicate_forecasts(forecasts.filter(is_finite("yhat")))
        .withColumn("previous", previous_yhat)
        .filter(col("previous").isNotNull())
        .groupBy("origin", *SERIES_ID_COLUMNS)
        .agg(
            F.count("*").alias("days"),
            F.sum(yhat).alias("total"),
            F.sum("previous").alias("previous_total"),
            F.max(F.abs(yhat - col("previous"))).alias("max_change"),
        )
    )


def get_latest_forecast_tail(forecasts: DataFrame, count: int) -> DataFrame:
    """Return the latest forecast's last `count` rows for display, ordered by day and series."""
    latest_forecasts = forecasts.filter(
        col("origin") == lit(forecasts.agg(F.max("origin")).first()[0])
    )
    tail = (
        deduplicate_forecasts(latest_forecasts)
        .orderBy([col(c).desc() for c in DAY_KEY])
        .limit(count)
    )
    return tail.orderBy(DAY_KEY).select("ds", ts_id(SERIES_ID_COLUMNS), *PREDICTIONS)
