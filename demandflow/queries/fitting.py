"""Per-series trend and seasonality fits with fixed hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.operators import (
    holidays,
    iterative_trends,
    lines,
    seasonal_model,
    weekday_model,
)
from demandflow.operators.forecast import PREDICTIONS, forecast
from demandflow.operators.short_series import forecast_short_series
from demandflow.plans.fitting import (
    fit_fail_safe,
    collect_successful_fits,
    store_iterative_fits,
)
from demandflow.queries.chain import LAST_QUARTER, NEXT_QUARTER, RetailDataset
from demandflow.solvers.basics import fit_line
from demandflow.sources.workspace import Workspace

# Series with fewer points use a pattern pooled from other series instead of their own model.
MIN_OWN_MODEL_POINTS = 60
# Require at least two years of data so that each holiday is observed about twice.
MIN_HOLIDAY_MODEL_POINTS = 730


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear demand trend for each series."""
    return lines.fit_trends(RetailDataset(spark, data_dir).points())


def weekday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additive and multiplicative weekday effects relative to each series' trend."""
    return weekday_model.weekday_effects(RetailDataset(spark, data_dir).points())


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each national holiday on each series."""
    dataset = RetailDataset(spark, data_dir)
    return holidays.estimate_holiday_effects(
        dataset.points(), dataset.holidays(), prior_scale=2.0
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changes by comparing slopes across five equal-length segments of each series."""
    return lines.compare_segment_slopes(
        RetailDataset(spark, data_dir).points(), segments=5
    )


def seasonal_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter with trend, weekly and yearly components from a joint ridge fit."""
    fits = seasonal_model.ridge_models(
        RetailDataset(spark, data_dir).weeks(),
        changepoint_prior_scale=0.5,
        seasonality_prior_scale=2.0,
    )
    predictions = forecast(
        collect_successful_fits(fits, Workspace.scratch(spark), "ridge_fits"),
        NEXT_QUARTER,
    )
    return predictions.select(
        *SERIES_ID_COLUMNS, "ds", "trend", "weekly", "yearly", "yhat"
    )


def fail_safe_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict linear fit per series, reporting failures without aborting the job."""
    weeks = RetailDataset(spark, data_dir).weeks()
    fits = fit_fail_safe(
        weeks, fit_line, "slope double", Workspace.scratch(spark), "line_fits"
    )
    return fits.select(*SERIES_ID_COLUMNS, "points", "status", "fit.slope", "error")


def sparse_changepoint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend with sparse changepoints for each series."""
    fits = iterative_trends.sparse_trends(RetailDataset(spark, data_dir).weeks())
    return store_iterative_fits(fits, Workspace.scratch(spark), "sparse_trends")


def quantile_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust median trend and 80% quantile band for each series."""
    fits = iterative_trends.quantile_trends(RetailDataset(spark, data_dir).weeks())
    return store_iterative_fits(fits, Workspace.scratch(spark), "quantile_trends")


def multiplicative_joint_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' trend and weekday factors by alternating updates until convergence."""
    fits = iterative_trends.joint_fits(RetailDataset(spark, data_dir).weeks())
    return store_iterative_fits(fits, Workspace.scratch(spark), "joint_fits")


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last quarter of the history for out-of-sample evaluation."""
    train_df = RetailDataset(spark, data_dir).weeks(before=LAST_QUARTER)
    fits = seasonal_model.fit_models(train_df, min_points=MIN_OWN_MODEL_POINTS)
    models = collect_successful_fits(fits, Workspace.scratch(spark), "holdout_fits")
    return forecast(models, LAST_QUARTER).select(*SERIES_ID_COLUMNS, "ds", *PREDICTIONS)


def holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last quarter using models with fixed and moving holiday effects."""
    dataset = RetailDataset(spark, data_dir)
    fits = seasonal_model.fit_models(
        dataset.weeks(before=LAST_QUARTER),
        min_points=MIN_HOLIDAY_MODEL_POINTS,
        holidays=dataset.holidays(),
    )
    models = collect_successful_fits(fits, Workspace.scratch(spark), "holiday_fits")
    return holidays.with_holiday_flag(
        forecast(models, LAST_QUARTER), dataset.holidays()
    ).select(*SERIES_ID_COLUMNS, "ds", "is_holiday", "yhat")


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last quarter for short series using patterns from longer ones."""
    train_df = RetailDataset(spark, data_dir).weeks(before=LAST_QUARTER)
    return forecast_short_series(
        train_df, LAST_QUARTER, max_points=MIN_OWN_MODEL_POINTS - 1
    )
