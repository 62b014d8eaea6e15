"""Demand forecasting for large tables of daily sales, built on Spark DataFrames."""

from demandflow.config import ForecastWindow, SeriesConfig, TuningConfig

__all__ = ["ForecastWindow", "SeriesConfig", "TuningConfig"]
