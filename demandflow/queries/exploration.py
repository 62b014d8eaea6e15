"""Exploratory reports on the raw history: trends, data quality and volume."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.config import SeriesConfig
from demandflow.operators import features, quality, trends
from demandflow.queries.chain import RetailDataset


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest readings as a preview of the table."""
    return features.preview(
        RetailDataset(spark, data_dir).history(), SeriesConfig().columns, 5
    )


def scoring_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an input example for model scoring."""
    return features.build_input_example(RetailDataset(spark, data_dir).history())


def trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per year to show demand growth."""
    return trends.yearly_trend(RetailDataset(spark, data_dir).history())


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per month to show yearly seasonality."""
    return trends.monthly_trend(RetailDataset(spark, data_dir).history())


def trend_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily sales total per year and weekday to show weekly seasonality."""
    return trends.weekday_trend(RetailDataset(spark, data_dir).history())


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' date range and gaps, which determine whether it can be trained."""
    return features.compute_series_spans(RetailDataset(spark, data_dir).history())


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per store that would distort features or break training."""
    return quality.count_quality_issues_by_store(
        RetailDataset(spark, data_dir).history()
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active series, store and item counts per month and year, to size training runs."""
    return quality.estimate_active_series(RetailDataset(spark, data_dir).history())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw sales quantiles per store to reveal outliers and data entry errors."""
    return quality.compute_sales_distribution(RetailDataset(spark, data_dir).history())
