"""Forecast accuracy and model monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.config import HORIZON
from demandflow.operators import accuracy, intervals, monitoring
from demandflow.operators.registry import PRODUCTION, STAGING
from demandflow.queries.chain import RetailDataset


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = RetailDataset(spark, data_dir)
    return accuracy.join_forecasts_to_actuals(
        dataset.issued_forecasts(), dataset.actuals()
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issued forecast with actual sales for the same day."""
    dataset = RetailDataset(spark, data_dir)
    return accuracy.compare_forecasts_to_actuals(
        dataset.issued_forecasts(), dataset.actuals()
    )


def series_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven error metrics per forecast origin and series."""
    return accuracy.compute_series_accuracy(_load_scored_pairs(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and interval coverage by lead time."""
    return accuracy.compute_accuracy_by_horizon(_load_scored_pairs(spark, data_dir))


def worst_series_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest total forecast error in each store."""
    return accuracy.get_worst_series(_load_scored_pairs(spark, data_dir), count=3)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of relative error, per store and chain-wide."""
    return accuracy.estimate_error_quantiles(_load_scored_pairs(spark, data_dir))


def skill_against_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' forecast with a seasonal naive baseline (the last observed week)."""
    dataset = RetailDataset(spark, data_dir)
    return accuracy.compute_skill_vs_naive(
        dataset.issued_forecasts(), dataset.actuals()
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much forecasts changed between consecutive origins."""
    return accuracy.compute_forecast_revisions(
        RetailDataset(spark, data_dir).issued_forecasts()
    )


def forecast_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last `HORIZON` rows of the latest forecast."""
    return accuracy.get_latest_forecast_tail(
        RetailDataset(spark, data_dir).issued_forecasts(), HORIZON
    )


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast with prediction intervals calibrated to 80% coverage."""
    dataset = RetailDataset(spark, data_dir)
    return intervals.calibrate_intervals(dataset.issued_forecasts(), dataset.actuals())


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production and staging models on out-of-sample sales."""
    dataset = RetailDataset(spark, data_dir)
    return monitoring.compare_models(
        dataset.new_points(), dataset.models(PRODUCTION), dataset.models(STAGING)
    )


def drifted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series whose error on new sales indicates that they need retraining."""
    dataset = RetailDataset(spark, data_dir)
    return monitoring.drift(dataset.new_points(), dataset.models())
