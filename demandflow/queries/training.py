"""Cross-validation, hyperparameter tuning, and the jobs that log training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandflow.config import METRICS, SERIES_ID_COLUMNS, SeriesConfig, TuningConfig
from demandflow.functions.expressions import is_finite, named_exprs, ts_id
from demandflow.operators import weekday_model
from demandflow.operators.features import get_input_series
from demandflow.operators.folds import fold_sizes
from demandflow.operators.forecast import PREDICTIONS, forecast
from demandflow.operators.models import load_usable_models
from demandflow.operators.runs import explode_run_entries
from demandflow.operators.search import SETTING_FIELDS, series_trials
from demandflow.plans.fitting import tune_adaptively
from demandflow.plans.inference import check_against_training, forecast_by_name
from demandflow.plans.lifecycle import Lifecycle
from demandflow.plans.preparation import get_feature_table, rebuild_features
from demandflow.plans.selection import promote_run
from demandflow.plans.training import KEPT, TREND_WEEKDAY, Trainer
from demandflow.queries.chain import (
    EXPERIMENT,
    HISTORY_END,
    MODEL_NAME,
    NEXT_QUARTER,
    RetailDataset,
    run_or_empty,
)
from demandflow.sources.tracking import Tracker
from demandflow.sources.workspace import Workspace

_MODELS_SCHEMA = (
    "store bigint, item bigint, ts_id string, model_json string, model_params string, "
    "start_time timestamp, " + ", ".join(f"{name} float" for name in METRICS)
)
_RUN_ENTRIES_SCHEMA = "kind string, name string, text_value string, number_value double"
_SERVED_FORECAST_SCHEMA = (
    "store bigint, item bigint, ts_id string, ds timestamp, version string, "
    "yhat float, yhat_lower float, yhat_upper float"
)
_SERIES_DAY_SCHEMA = "store bigint, item bigint, ds date"
_PREDICTION_SCHEMA = "yhat double, yhat_lower double, yhat_upper double"


def _trainer(spark: SparkSession, **trainer_kwargs: object) -> Trainer:
    return Trainer(Tracker(Workspace.scratch(spark)), EXPERIMENT, **trainer_kwargs)


def _train_and_promote(
    trainer: Trainer, history_df: DataFrame, name: str, **train_kwargs: int
) -> DataFrame:
    """Build a feature table, train on it, promote the run as `name`, and return the features."""
    tracker, config = trainer.tracker, trainer.config
    feature_table = get_feature_table(
        tracker.workspace, config, f"{name}_features".replace("-", "_")
    )
    rebuild_features(history_df, feature_table, config)
    run = trainer.train_on_features(
        feature_table.read(), trainer.window_after(HISTORY_END), **train_kwargs
    )
    promote_run(tracker.run(run.run_id), tracker.versions, name, run.run_id)
    return feature_table.read()


def search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded hyperparameter trials that training evaluates for each series."""
    return series_trials(get_input_series(RetailDataset(spark, data_dir).history()))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' three cross-validation cutoffs with their train and test sizes."""
    return fold_sizes(RetailDataset(spark, data_dir).points())


def cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday model's out-of-sample predictions alongside the actuals."""
    predictions_df = weekday_model.backtest(RetailDataset(spark, data_dir).points())
    return predictions_df.select(
        *SERIES_ID_COLUMNS, "mode", "fold", "ds", "y", *PREDICTIONS
    )


def cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven metrics per series in both seasonality modes and flag the better mode."""
    return weekday_model.score_modes(RetailDataset(spark, data_dir).points())


def tuned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter using each series' best seasonality mode, refit on its full history."""
    models_df = weekday_model.tuned_models(RetailDataset(spark, data_dir).points())
    predictions_df = forecast(models_df, NEXT_QUARTER)
    return predictions_df.select(
        *SERIES_ID_COLUMNS, "ds", "mode", "trend", "weekly", *PREDICTIONS
    )


def adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best seasonality mode and prior scale from a 20-trial adaptive search."""
    return tune_adaptively(
        RetailDataset(spark, data_dir).points(), Workspace.scratch(spark), budget=20
    )


def training_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weekday model and return the run's logged tag, parameters and mean metrics."""
    trainer = _trainer(spark, estimator=TREND_WEEKDAY)

    def run_job() -> DataFrame:
        run = trainer.train(RetailDataset(spark, data_dir).history())
        return explode_run_entries(trainer.tracker.run(run.run_id))

    return run_or_empty(spark, _RUN_ENTRIES_SCHEMA, run_job)


def train_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and validate one seasonal model per series and return the stored models."""
    trainer = _trainer(spark)

    def run_job() -> DataFrame:
        run = trainer.train(RetailDataset(spark, data_dir).history(), NEXT_QUARTER)
        return trainer.tracker.models_of(run.run_id).select(
            "*", ts_id(SERIES_ID_COLUMNS)
        )

    return run_or_empty(spark, _MODELS_SCHEMA, run_job)


def train_adaptive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter after tuning four hyperparameters per series over ten trials."""
    dataset = RetailDataset(spark, data_dir)
    num_seeded_trials = TuningConfig.max_eval
    tuning = TuningConfig(max_eval=10, adaptive_trials=10 - num_seeded_trials)
    trainer = _trainer(spark, tuning=tuning, holidays=dataset.holidays())

    def run_job() -> DataFrame:
        run = trainer.train(dataset.history(), NEXT_QUARTER)
        outcomes_df, predictions_df = (
            trainer.tracker.artifact(run.run_id, name).read()
            for name in ("outcomes", "forecast")
        )
        tuning_columns = named_exprs(
            setting=f"from_json(model_params, '{SETTING_FIELDS}')",
            seeded_smape=f"array_min(slice(trials.measures.smape, 1, {num_seeded_trials}))",
        )
        best_params_df = outcomes_df.select(
            *SERIES_ID_COLUMNS, "smape", *tuning_columns
        )
        return predictions_df.join(best_params_df, list(SERIES_ID_COLUMNS)).select(
            "*", "setting.*"
        )

    schema = f"{_SERIES_DAY_SCHEMA}, {SETTING_FIELDS}, smape double, seeded_smape double, {_PREDICTION_SCHEMA}"
    return run_or_empty(spark, schema, run_job)


def training_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data saved during training: forecast components per series and day."""
    trainer = _trainer(spark, charts=True)

    def run_job() -> DataFrame:
        run = trainer.train(RetailDataset(spark, data_dir).history(), NEXT_QUARTER)
        chart_df = trainer.tracker.artifact(run.run_id, "charts/forecast").read()
        return chart_df.filter(col("ds") <= NEXT_QUARTER.last_day)

    component_schema = (
        "mode string, trend double, slope_change double, weekly double, yearly double"
    )
    return run_or_empty(
        spark,
        f"{_SERIES_DAY_SCHEMA}, y double, {component_schema}, {_PREDICTION_SCHEMA}",
        run_job,
    )


def forecast_by_model_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and all components from two differently configured models, loaded by name."""
    dataset = RetailDataset(spark, data_dir)
    tracker = Tracker(Workspace.scratch(spark))
    component_schema = (
        "mode string, trend double, weekly double, yearly double, holidays double"
    )

    def train_and_forecast(name: str, **trainer_kwargs: object) -> DataFrame:
        def run_job() -> DataFrame:
            trainer = Trainer(tracker, f"{EXPERIMENT}/{name}", **trainer_kwargs)
            _train_and_promote(trainer, dataset.history(), name, min_points=2)
            report = forecast_by_name(
                tracker, name, name.replace("-", "_"), precise=True
            )
            check_against_training(tracker, report)
            missing_id_exprs = {
                c: "bigint(NULL)"
                for c in SERIES_ID_COLUMNS
                if c not in report.forecast.columns
            }
            return report.forecast.select(
                "*", lit(name).alias("name"), *named_exprs(**missing_id_exprs)
            )

        return run_or_empty(
            spark,
            f"name string, {_SERIES_DAY_SCHEMA}, {component_schema}, {_PREDICTION_SCHEMA}",
            run_job,
        )

    two_month_tuning = TuningConfig(horizon=60, interval_width=0.95)
    store_forecast_df = train_and_forecast(
        "holiday-demand", tuning=two_month_tuning, holidays=dataset.holidays()
    )
    return store_forecast_df.union(
        train_and_forecast("item-demand", config=SeriesConfig(id_cols=("item",)))
    )


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 13 weeks ahead with features, folds and models at weekly granularity."""
    trainer = _trainer(
        spark, config=SeriesConfig(unit="week"), tuning=TuningConfig(horizon=13)
    )

    def run_job() -> DataFrame:
        features_df = _train_and_promote(
            trainer, RetailDataset(spark, data_dir).history(), MODEL_NAME
        )
        agg_exprs = named_exprs(points="count(*)", mean_y="avg(y)")
        series_stats_df = (
            features_df.filter(is_finite("y"))
            .groupBy(*SERIES_ID_COLUMNS)
            .agg(*agg_exprs)
        )
        report = forecast_by_name(trainer.tracker, MODEL_NAME, precise=True)
        return report.forecast.join(series_stats_df, list(SERIES_ID_COLUMNS))

    return run_or_empty(
        spark,
        f"{_SERIES_DAY_SCHEMA}, points bigint, mean_y double, {_PREDICTION_SCHEMA}",
        run_job,
    )


def complete_partial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter from a new run that adds the missing series to the production models."""
    dataset = RetailDataset(spark, data_dir)
    trainer = _trainer(spark)

    def run_job() -> DataFrame:
        run = trainer.complete(dataset.history(), dataset.staged_rows(), min_points=14)
        models_df = load_usable_models(
            trainer.tracker.artifact(run.run_id, "outcomes").read()
        )
        return forecast(models_df, NEXT_QUARTER).withColumn(
            "retrained", col("status") != KEPT
        )

    return run_or_empty(
        spark, f"{_SERIES_DAY_SCHEMA}, retrained boolean, {_PREDICTION_SCHEMA}", run_job
    )


def retrain_drifted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only drifted and missing series in a new run and return every series' outcome."""
    dataset = RetailDataset(spark, data_dir)
    trainer = _trainer(spark)

    def run_job() -> DataFrame:
        run = trainer.retrain_drifted(
            dataset.all_readings(), dataset.staged_rows(), dataset.new_points()
        )
        return trainer.tracker.artifact(run.run_id, "outcomes").read()

    schema = (
        "store bigint, item bigint, status string, error string, model_params string"
    )
    return run_or_empty(spark, f"{schema}, rmse double, smape double", run_job)


def history_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs end to end in an empty workspace, from raw history to saved forecast."""
    lifecycle = Lifecycle(_trainer(spark), MODEL_NAME)

    def run_job() -> DataFrame:
        history_df = RetailDataset(spark, data_dir).history()
        return lifecycle.from_history(
            history_df, "first_forecast", HISTORY_END
        ).forecast

    return run_or_empty(spark, _SERVED_FORECAST_SCHEMA, run_job)


def scheduled_retraining_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated features, compare against all previous runs and return the forecast.

    The forecast covers the 90 days after the latest valid reading. If a previous run is selected,
    `winner_run` holds its ID and `from_new` flags the series that fall back to the new run.
    """
    dataset = RetailDataset(spark, data_dir)
    trainer = _trainer(spark)
    lifecycle = Lifecycle(trainer, MODEL_NAME, precise=True)

    def run_job() -> DataFrame:
        trainer.tracker.import_records(
            dataset.experiments(),
            dataset.runs(),
            dataset.stored_models(),
            dataset.versions(),
        )
        rebuild_features(dataset.history(), lifecycle.features)
        report = lifecycle.from_updates(dataset.updates(), "first_cycle")
        new_run = trainer.tracker.run(lifecycle.run_id("first_cycle")).first()
        previous_best_run_id = (
            None if report.run_id == new_run.run_id else report.run_id
        )
        return report.forecast.withColumns(
            {
                "winner_run": lit(previous_best_run_id).cast("string"),
                "new_mape": lit(new_run.val_mape).cast("double"),
                "from_new": col("run_id") == new_run.run_id,
            }
        )

    outcome_schema = (
        "version string, winner_run string, new_mape double, from_new boolean"
    )
    return run_or_empty(
        spark, f"{_SERIES_DAY_SCHEMA}, {outcome_schema}, {_PREDICTION_SCHEMA}", run_job
    )
