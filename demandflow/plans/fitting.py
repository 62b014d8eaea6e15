"""Model fitting jobs that persist results and report failed or unconverged fits."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.operators.adaptive_search import select_best_trials, search_prior_scales
from demandflow.operators.models import load_models
from demandflow.operators.per_series import fit_per_series
from demandflow.operators.series import pack_series
from demandflow.solvers.basics import TRAINED
from demandflow.sources.workspace import Workspace
from demandflow.storage import materialize

log = logging.getLogger(__name__)


def fit_fail_safe(
    weekly_df: DataFrame,
    fit_fn: Callable[..., dict],
    result_schema: str,
    workspace: Workspace,
    table_name: str,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Apply `fit_fn` to each series, writing to `<table_name>` and `<table_name>_failures`.

    See `operators.per_series.fit_per_series` for how `fit_fn` is called. It receives every day with
    a non-null value, including NaN, and `points` counts those days.
    """
    series = pack_series(weekly_df, id_cols, finite_only=False)
    series = series.withColumn("points", size("days").cast("bigint"))
    fits = fit_per_series(series, fit_fn, result_schema).drop("days", "values")
    return store_fits(fits, workspace, table_name, id_cols)


def store_fits(
    fits: DataFrame,
    workspace: Workspace,
    table_name: str,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Write all fits to `<table_name>` and the errors of failed fits to `<table_name>_failures`."""
    results_table = workspace.table(table_name, id_cols)
    results_table.overwrite(fits)
    failed_fits = results_table.read().filter(col("status") != TRAINED)
    _report_fit_issues(
        failed_fits.select(*id_cols, "status", "error"),
        workspace,
        f"{table_name}_failures",
        "failed",
    )
    return results_table.read()


def collect_successful_fits(
    fits: DataFrame,
    workspace: Workspace,
    table_name: str,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Store all fits and return those that produced a model, reporting failed and unconverged fits."""
    models = store_fits(fits, workspace, table_name, id_cols).filter(
        col("status") == TRAINED
    )
    if "converged" in models.columns:
        _report_unconverged(models, workspace, table_name)
    return models


def store_iterative_fits(
    fits: DataFrame, workspace: Workspace, table_name: str
) -> DataFrame:
    """Write fits to `<table_name>` and those that hit the iteration limit to `<table_name>_unconverged`."""
    results_table = workspace.table(table_name)
    results_table.overwrite(fits)
    _report_unconverged(results_table.read(), workspace, table_name)
    return results_table.read().drop("converged")


def tune_adaptively(
    points: DataFrame,
    workspace: Workspace,
    budget: int = 20,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Find the best hyperparameters per series, logging every scored trial to `search_log`."""
    trials_table = workspace.table("search_log", [*id_cols, "trial"])
    trials_table.overwrite(search_prior_scales(points, budget, ids=id_cols))
    return select_best_trials(trials_table.read(), id_cols)


def check_stored_models(stored_models: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse all stored models once and split them into `typed_models` and `unusable_models`.

    Returns every row with its parsed `model`, which is null if the model is unusable.
    """
    is_unusable = col("model").isNull()
    parsed_models = materialize(
        load_models(stored_models).withColumn(
            "model_json", when(is_unusable, col("model_json"))
        )
    )
    key_cols = ["run_id", *SERIES_ID_COLUMNS]
    workspace.table("typed_models", key_cols).overwrite(
        parsed_models.filter(~is_unusable).drop("model_json")
    )
    workspace.table("unusable_models", key_cols).overwrite(
        parsed_models.filter(is_unusable).select(stored_models.columns)
    )
    return parsed_models


def _report_unconverged(fits: DataFrame, workspace: Workspace, table_name: str) -> None:
    unconverged_fits = fits.filter(~col("converged").eqNullSafe(True))
    _report_fit_issues(
        unconverged_fits, workspace, f"{table_name}_unconverged", "did not converge"
    )


def _report_fit_issues(
    fits: DataFrame, workspace: Workspace, table_name: str, issue: str
) -> None:
    issues_table = workspace.table(table_name)
    issues_table.overwrite(fits)
    if count := issues_table.read().count():
        log.warning(
            "%d fits %s; they are listed in %s", count, issue, issues_table.path
        )
