"""Reports on training runs, stored models and registered model versions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from demandflow.config import METRICS, SERIES_ID_COLUMNS
from demandflow.errors import NoCandidateError
from demandflow.functions.expressions import ts_id
from demandflow.operators import models, registry, runs
from demandflow.operators.features import get_input_series, compute_series_spans
from demandflow.plans.fitting import check_stored_models
from demandflow.queries.chain import EXPERIMENT, MODEL_NAME, RetailDataset
from demandflow.sources.tables import Table
from demandflow.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _load_experiment_runs(dataset: RetailDataset) -> DataFrame:
    experiment_id = runs.find_experiment(dataset.experiments(), EXPERIMENT)
    return runs.filter_runs_by_experiment(dataset.runs(), experiment_id)


def experiment_run_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag, parameter and metric of each run in `EXPERIMENT`, for comparison."""
    return runs.explode_run_entries(
        _load_experiment_runs(RetailDataset(spark, data_dir))
    )


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate runs in `EXPERIMENT` from best to worst, including their parameters."""
    return runs.rank_runs(_load_experiment_runs(RetailDataset(spark, data_dir)))


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run for each experiment."""
    dataset = RetailDataset(spark, data_dir)
    return runs.summarize_experiments(dataset.experiments(), dataset.runs())


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each registered model in each stage."""
    return registry.get_latest_versions(RetailDataset(spark, data_dir).versions())


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's lineage and whether its run and stored models still exist."""
    dataset = RetailDataset(spark, data_dir)
    return registry.trace_lineage(
        dataset.versions(),
        dataset.runs(),
        dataset.experiments(),
        dataset.stored_models(),
    )


def outdated_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each production model, summarize the runs in its experiment that outperform it."""
    dataset = RetailDataset(spark, data_dir)
    return registry.find_outdated_models(dataset.versions(), dataset.runs())


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters and metrics of each series the production model can forecast."""
    models_df = RetailDataset(spark, data_dir).models()
    return models_df.select(
        *SERIES_ID_COLUMNS,
        ts_id(SERIES_ID_COLUMNS),
        "start_day",
        "model_params",
        *METRICS,
    )


def stored_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored models can be loaded, and the structure of those that can."""
    checked_df = check_stored_models(
        RetailDataset(spark, data_dir).stored_models(), Workspace.scratch(spark)
    )
    return checked_df.select(
        "run_id",
        *SERIES_ID_COLUMNS,
        col("model").isNotNull().alias("usable"),
        "model.mode",
        "model.sigma",
        array_size("model.changepoints").alias("changepoints"),
        array_size("model.yearly").alias("yearly_order"),
    )


def run_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the seven metrics across each run's stored models."""
    return models.compute_run_metrics(RetailDataset(spark, data_dir).stored_models())


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs are missing models for series in the history."""
    dataset = RetailDataset(spark, data_dir)
    return models.compute_run_completeness(
        get_input_series(dataset.history()), dataset.stored_models()
    )


def untrained_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series in the history that the production model cannot forecast."""
    dataset = RetailDataset(spark, data_dir)
    untrained_df = models.find_untrained_series(
        compute_series_spans(dataset.history()), dataset.staged_rows()
    )
    return untrained_df.select(
        *SERIES_ID_COLUMNS, "ts_id", "reason", "days", "last_day"
    )


def winning_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the best hyperparameters across each run's series to guide the next search."""
    return models.summarize_best_params(RetailDataset(spark, data_dir).stored_models())
