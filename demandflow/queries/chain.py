"""Constants and input table readers for the retail dataset."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandflow import schemas
from demandflow.config import HORIZON, ForecastWindow
from demandflow.errors import (
    NoCandidateError,
    NoProductionModelError,
    NoModelsTrainedError,
)
from demandflow.operators.features import build_daily_points, deduplicate_updates
from demandflow.operators.holidays import get_country_holidays
from demandflow.operators.models import load_usable_models
from demandflow.operators.registry import PRODUCTION
from demandflow.operators.series import extract_training_points, aggregate_series_weeks
from demandflow.operators.serving import get_stored_models_in_stage
from demandflow.sources.history import read_history

log = logging.getLogger(__name__)

EXPERIMENT = "/teams/planning/store demand"
MODEL_NAME = "store-demand"
COUNTRY = "XA"
HISTORY_END = date(2017, 12, 31)

NEXT_QUARTER = ForecastWindow(HISTORY_END)
LAST_QUARTER = ForecastWindow(HISTORY_END - timedelta(days=HORIZON))


class RetailDataset:
    """Reader for the input tables in a directory and the derived views shared by reports."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def history(self) -> DataFrame:
        return read_history(self.spark, f"{self.data_dir}/demand_history.parquet")

    def updates(self) -> DataFrame:
        return self._table("demand_updates", schemas.UPDATES)

    def export_lines(self) -> DataFrame:
        return self._table("export_lines", schemas.EXPORT_LINES)

    def messages(self) -> DataFrame:
        return self._table("demand_messages", schemas.MESSAGES)

    def experiments(self) -> DataFrame:
        return self._table("experiments", schemas.EXPERIMENTS)

    def runs(self) -> DataFrame:
        return self._table("training_runs", schemas.RUNS)

    def versions(self) -> DataFrame:
        return self._table("model_versions", schemas.MODEL_VERSIONS)

    def stored_models(self) -> DataFrame:
        return self._table("series_models", schemas.SERIES_MODELS)

    def issued_forecasts(self) -> DataFrame:
        return self._table("issued_forecasts", schemas.ISSUED_FORECASTS)

    def holidays(self) -> DataFrame:
        return get_country_holidays(
            self._table("holiday_calendar", schemas.HOLIDAY_CALENDAR), COUNTRY
        )

    def all_readings(self) -> DataFrame:
        """Return the union of the history and the deduplicated updates."""
        history = self.history()
        return history.union(
            deduplicate_updates(self.updates()).select(history.columns)
        )

    def actuals(self) -> DataFrame:
        """Return daily actuals from the history, for joining by date."""
        return build_daily_points(self.history())

    def weeks(self, before: ForecastWindow | None = None) -> DataFrame:
        """Return the history grouped by series and week, up to the origin of `before` if given."""
        history = self.history()
        return aggregate_series_weeks(
            history.filter(col("date") <= before.origin) if before else history
        )

    def points(self) -> DataFrame:
        """Return training points from the history, for per-series fitting."""
        return extract_training_points(self.weeks())

    def new_points(self) -> DataFrame:
        """Return daily points from updates dated after `HISTORY_END`."""
        return build_daily_points(
            deduplicate_updates(self.updates().filter(col("date") > HISTORY_END))
        )

    def staged_rows(self, stage: str = PRODUCTION) -> DataFrame:
        """Return the stored rows of `MODEL_NAME` in `stage`, including unusable models."""
        return get_stored_models_in_stage(
            self.versions(), self.stored_models(), MODEL_NAME, stage
        )

    def models(self, stage: str = PRODUCTION) -> DataFrame:
        return load_usable_models(self.staged_rows(stage))


def run_or_empty(
    spark: SparkSession, schema: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job` and select the `schema` columns; return no rows if it has no model or candidate."""
    empty_df = schemas.empty_df(spark, schema)
    try:
        return job().select(empty_df.columns)
    except (NoModelsTrainedError, NoCandidateError, NoProductionModelError) as exc:
        log.warning("no result: %s", exc)
        return empty_df
