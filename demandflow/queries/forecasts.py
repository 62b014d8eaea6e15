"""Forecasting and scoring with registered models."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.operators import forecast as forecasting
from demandflow.operators import models
from demandflow.operators.features import deduplicate_updates
from demandflow.operators.forecast import PREDICTIONS, forecast
from demandflow.operators.intervals import forecast_with_trend_uncertainty
from demandflow.operators.serving import get_latest_released_models
from demandflow.plans import inference
from demandflow.queries.chain import (
    MODEL_NAME,
    NEXT_QUARTER,
    RetailDataset,
    run_or_empty,
)
from demandflow.sources.workspace import Workspace

_FORECAST_SCHEMA = (
    "store bigint, item bigint, ts_id string, ds timestamp, trend float, weekly float, "
    "yearly float, yhat float, yhat_lower float, yhat_upper float"
)


def forecast_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inference job to forecast next quarter for every series in the production model."""
    dataset = RetailDataset(spark, data_dir)
    workspace = Workspace.scratch(spark)

    def run_inference() -> DataFrame:
        return inference.forecast_production(
            dataset.versions(),
            dataset.stored_models(),
            workspace,
            MODEL_NAME,
            NEXT_QUARTER,
        ).forecast

    return run_or_empty(spark, _FORECAST_SCHEMA, run_inference)


def forecast_all_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter with the production version of every registered model, in one table."""
    dataset = RetailDataset(spark, data_dir)
    return inference.forecast_all_models(
        dataset.versions(),
        dataset.stored_models(),
        Workspace.scratch(spark),
        NEXT_QUARTER,
    )


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter, falling back to earlier releases for series with no production model."""
    dataset = RetailDataset(spark, data_dir)
    released_models = get_latest_released_models(
        dataset.versions(), dataset.stored_models(), MODEL_NAME
    )
    return forecast(released_models, NEXT_QUARTER).select(
        *SERIES_ID_COLUMNS, "ds", "version", *PREDICTIONS
    )


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the production forecast into monthly totals per store, per item and chain-wide."""
    return forecasting.compute_monthly_totals(
        forecast(RetailDataset(spark, data_dir).models(), NEXT_QUARTER)
    )


def forecast_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals, fitted values, trend and future predictions for a forecast plot."""
    dataset = RetailDataset(spark, data_dir)
    plot_df = forecasting.forecast_with_history(
        dataset.models(), dataset.points(), NEXT_QUARTER
    )
    return plot_df.select(*SERIES_ID_COLUMNS, "ds", "y", "trend", *PREDICTIONS)


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production model's weekly and coming-year seasonality for a component plot."""
    return models.compute_seasonal_profiles(
        RetailDataset(spark, data_dir).models(), NEXT_QUARTER.first_day.year
    )


def model_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend changepoints of each production model."""
    return models.changepoints(RetailDataset(spark, data_dir).models())


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the date and series of each update with the production model."""
    dataset = RetailDataset(spark, data_dir)
    requests = deduplicate_updates(dataset.updates().drop("sales"))
    scored_df = forecasting.score_requests(requests, dataset.models())
    return scored_df.select(
        "update_id", "ds", *SERIES_ID_COLUMNS, "status", *PREDICTIONS
    )


def series_forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the forecast of a single series by ts_id for inspection."""
    production_models = RetailDataset(spark, data_dir).models()
    predictions = forecasting.forecast_series(
        production_models,
        forecasting.get_first_series_id(production_models),
        NEXT_QUARTER,
    )
    return predictions.select("ts_id", "ds", "trend", *PREDICTIONS)


def trend_uncertainty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production forecast with 80% intervals that widen as trend uncertainty accumulates."""
    predictions = forecast_with_trend_uncertainty(
        RetailDataset(spark, data_dir).models(), NEXT_QUARTER
    )
    return predictions.select(
        *SERIES_ID_COLUMNS, "ds", "lead_days", *PREDICTIONS, "trend_sigma"
    )
